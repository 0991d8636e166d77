"""Find the most likely statement line for a booking that has no match by reference.

On a high-volume account a booking has thousands of candidates, too many to score exhaustively. The model is therefore
constrained to be monotonic: on a given day, matching an attribute or being closer in amount never lowers a line's
score. The best line is then the nearest by amount among that day's lines that share some subset of attributes with
the booking, so scoring only that shortlist gives the same top score as scoring every candidate.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import DATE_TOLERANCE_DAYS, HOLDOUT_START, REFERENCE_PATTERN
from tieout.functions.text import ascii_upper
from tieout.learning.common import SCORE_DECIMALS, report_model_metrics
from tieout.operators.groups import top_n_per_group
from tieout.operators.joins import join_aggregate
from tieout.operators.neighbours import join_neighbours
from tieout.schema import BOOKINGS, LINES
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables
from tieout.transactions import IS_BOOKING, IS_LINE, PAIR_ID_COLUMNS, strays

_POOL_KEY = ("account_id", "currency_code")
_MATCH_ATTRIBUTES = ("kind", "embedded_reference")
_ATTRIBUTE_SUBSETS = [
    subset
    for size in range(len(_MATCH_ATTRIBUTES) + 1)
    for subset in combinations(_MATCH_ATTRIBUTES, size)
]

# Features of a (`booking`, `line`) pair whose weights are constrained to be non-negative.
_MONOTONE_FEATURES = (
    *(f"coalesce(booking.{attr} = line.{attr}, false)" for attr in _MATCH_ATTRIBUTES),
    "booking.amount = line.amount",
    "-log10(1e-4 + abs(booking.amount - line.amount) / (1d + abs(booking.amount)))",
)


def pair_scoring_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
    max_days: int = DATE_TOLERANCE_DAYS,
) -> DataFrame:
    """Train on analysts' past pairings to propose a line for each unmatched booking from `holdout_start` onwards.

    Candidates are unmatched lines with the booking's account and currency, dated within `max_days`. A logistic
    regression scores them on type and direction, embedded reference, amount and date difference. The share of
    proposals that analysts confirmed is written to `pair_scoring_quality`.
    """
    tables = open_tables(spark, source)
    bookings, lines = build_unmatched_features(tables)
    confirmed_pairs = materialize(
        _get_confirmed_candidates(tables.results, bookings, lines, max_days)
    )
    resolved_ids = confirmed_pairs.selectExpr(
        BOOKINGS.key, "true AS is_solved"
    ).distinct()
    is_holdout = F.col("booking.business_date") >= holdout_start
    # An earlier booking is only useful for training if one of its candidates was confirmed.
    eligible_bookings = bookings.join(resolved_ids, BOOKINGS.key, "left").filter(
        is_holdout | F.col("is_solved")
    )
    candidates = materialize(
        shortlist_candidates(materialize(eligible_bookings), lines, max_days)
    )

    def label_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter("is_solved")
            .join(confirmed_pairs, list(PAIR_ID_COLUMNS), "left")
            .fillna({"label": 0.0})
        )

    score = fit_pair_scorer(label_pairs(candidates.filter(~is_holdout)), max_days)
    scored = candidates.filter(is_holdout).withColumn(
        "match_score", F.round(score, SCORE_DECIMALS)
    )
    rank_order = [
        F.desc("match_score"),
        F.levenshtein("booking.reference", "line.reference"),
        LINES.key,
    ]
    columns = [BOOKINGS.key, "candidate_count", LINES.key, "match_score"]
    proposals = materialize(
        top_n_per_group(scored, [BOOKINGS.key], rank_order).select(
            *columns, "is_solved"
        )
    )

    metrics = {"held_out_rows": F.count("*"), "share_confirmed": F.avg("label")}
    report_model_metrics(
        Store(spark, target), "pair_scoring", label_pairs(proposals), metrics
    )
    return proposals.select(*columns)


def build_unmatched_features(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched bookings and unmatched lines, each with its account, currency and a struct of features."""
    unmatched = strays(
        tables,
        *_POOL_KEY,
        "amount",
        "transaction_type",
        "direction",
        "raw_reference",
        "matching_reference",
    )
    features = F.struct(
        "business_date",
        "amount",
        F.concat_ws(" ", "direction", "transaction_type").alias("kind"),
        F.regexp_substr(ascii_upper("raw_reference"), F.lit(REFERENCE_PATTERN)).alias(
            "embedded_reference"
        ),
        ascii_upper(F.trim("matching_reference")).alias("reference"),
    )
    with_features = unmatched.withColumn("description", features)
    return (
        with_features.filter(IS_BOOKING).selectExpr(
            f"transaction_id AS {BOOKINGS.key}", *_POOL_KEY, "description AS booking"
        ),
        with_features.filter(IS_LINE).selectExpr(
            f"transaction_id AS {LINES.key}", *_POOL_KEY, "description AS line"
        ),
    )


def shortlist_candidates(
    bookings: DataFrame, lines: DataFrame, max_days: int
) -> DataFrame:
    """Return each booking with its exact `candidate_count` and the candidates that could have the highest score."""
    day_key = [*_POOL_KEY, "value_date"]
    line_features = lines.selectExpr(LINES.key, *_POOL_KEY, "line.*").withColumnRenamed(
        "business_date", "value_date"
    )
    # Discard references that appear on no line, and days with no lines, before they cause row fan-out.
    reference_key = [*_POOL_KEY, "embedded_reference"]
    line_references = line_features.selectExpr(
        *reference_key, "embedded_reference AS quoted"
    ).distinct()
    booking_days = (
        join_aggregate(
            bookings.select(BOOKINGS.key, *_POOL_KEY, "booking.*"),
            line_references,
            reference_key,
            "left",
        )
        .withColumn("embedded_reference", F.col("quoted"))
        .selectExpr(
            "*",
            f"explode(sequence(business_date - {max_days}, business_date + {max_days})) AS value_date",
        )
    )
    booking_days = join_aggregate(
        booking_days,
        line_features.groupBy(*day_key).agg(F.count("*").alias("lines_of_day")),
        day_key,
    )

    blocking_key = [*day_key, "shared_traits"]
    sort_key = ["amount", "reference"]
    probes = _explode_blocking_keys(booking_days).select(
        *blocking_key, *sort_key, BOOKINGS.key, "lines_of_day"
    )
    targets = top_n_per_group(
        _explode_blocking_keys(line_features).select(
            *blocking_key, *sort_key, LINES.key
        ),
        [*blocking_key, *sort_key],
        [LINES.key],
    )
    return (
        join_neighbours(probes, targets, blocking_key, sort_key, reach=1)
        .groupBy(BOOKINGS.key)
        .agg(
            F.expr(
                "collect_set(struct(value_date, lines_of_day)).lines_of_day AS counts"
            ),
            F.expr(f"collect_set(target.{LINES.key}) AS line_ids"),
        )
        .join(bookings, BOOKINGS.key)
        .selectExpr(
            "*",
            "aggregate(counts, 0L, (so_far, count) -> so_far + count) AS candidate_count",
        )
        .selectExpr("* EXCEPT (counts, line_ids)", f"explode(line_ids) AS {LINES.key}")
        .join(lines.select(LINES.key, "line"), LINES.key)
    )


def fit_pair_scorer(labelled_pairs: DataFrame, max_days: int) -> Column:
    """Fit the match probability of `booking` and `line`. Uses default weights unless both classes have examples."""
    day_offsets = range(-max_days, max_days + 1)
    offset_indicators = (
        f"datediff(line.business_date, booking.business_date) = {offset}"
        for offset in day_offsets
    )
    features = [
        f"double({feature})" for feature in (*_MONOTONE_FEATURES, *offset_indicators)
    ]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(features)})")).alias(
        "features"
    )
    train_df = materialize(labelled_pairs.select("label", feature_vector))

    weights, intercept = [1.0] * len(_MONOTONE_FEATURES) + [
        -abs(offset) / 10 for offset in day_offsets
    ], -4.0
    if train_df.select("label").distinct().count() == 2:
        lower_bounds = Matrices.dense(
            1,
            len(features),
            [0.0] * len(_MONOTONE_FEATURES) + [float("-inf")] * len(day_offsets),
        )
        model = LogisticRegression(
            regParam=1e-3, maxIter=50, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
        ).fit(train_df)
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
    log_odds = " + ".join(
        f"{weight!r}d * {feature}"
        for weight, feature in zip(weights, features, strict=True)
    )
    return F.expr(f"1 / (1 + exp(-({intercept!r}d + {log_odds})))")


def _explode_blocking_keys(transactions: DataFrame) -> DataFrame:
    """Emit one row per subset of a transaction's non-null attributes, with the blocking key in `shared_traits`."""
    key_exprs = (
        " || '|' || ".join(
            attr if attr in subset else "''" for attr in _MATCH_ATTRIBUTES
        )
        for subset in _ATTRIBUTE_SUBSETS
    )
    exploded = transactions.selectExpr(
        "*", f"explode(array({', '.join(key_exprs)})) AS shared_traits"
    )
    return exploded.filter("shared_traits IS NOT NULL")


def _get_confirmed_candidates(
    results: DataFrame, bookings: DataFrame, lines: DataFrame, max_days: int
) -> DataFrame:
    return (
        results.select(*PAIR_ID_COLUMNS)
        .join(bookings, BOOKINGS.key)
        .join(lines, [LINES.key, *_POOL_KEY])
        .filter(
            f"abs(datediff(line.business_date, booking.business_date)) <= {max_days}"
        )
        .selectExpr(*PAIR_ID_COLUMNS, "1d AS label")
        .distinct()
    )
