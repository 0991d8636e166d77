"""Detect references that are offset from their amounts, e.g. when a statement column is shifted by a few rows.

This is a sequence alignment problem. A day's bookings, ordered by reference, form one sequence of amounts. Assigning
each line the position of the booking with the same reference forms a second. A slipped run is a contiguous
subsequence common to both, and its offset is the difference between its two positions.

Joining on amount is quadratic when many amounts are equal, so only the first and last *pattern* (n-gram of amounts)
of each run are joined. Groups with many coincidental runs have their patterns extended first.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.frames import union_all
from tieout.operators.groups import SkewAwareGroups, top_n_per_group
from tieout.operators.neighbours import join_neighbours
from tieout.operators.skew import join_lookup, join_salted
from tieout.schema import BOOKINGS, LINES
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, open_tables
from tieout.transactions import EXACT_KEY, IS_BOOKING, IS_LINE, get_all_transactions

_GROUP_KEY = (
    "account_id",
    "transaction_type",
    "direction",
    "currency_code",
    "business_date",
)
_POSITION_KEY = ["day", "place"]
_PATTERN_KEY = ["day", "pattern"]
# Enumerate a group's runs only once it has at most this many per pattern occurrence.
_MAX_RUNS_PER_OCCURRENCE = 4


def slipped_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of statement lines whose references are offset from their amounts, and the booking each line pays.

    Within each account, type, direction, currency and day, exact matches on reference and amount are excluded and the
    remaining bookings are ordered by reference. A booking has slipped by `slip_offset` if a line has its amount but
    the reference of the booking that many positions later (`named_booking_id`). Two or more consecutive bookings with
    the same offset form a run. Returns one row per booking in a run. Where runs overlap, the longest is preferred,
    then the smallest absolute offset, then the positive offset.
    """
    bookings, lines = _build_sequences(get_all_transactions(open_tables(spark, source)))
    rank_order = [F.desc("run_length"), F.abs("slip_offset"), F.desc("slip_offset")]
    runs = _runs(bookings, lines).withColumn("last", F.expr("first + run_length - 1"))
    # A run that shares its start or end with a higher-ranked run is contained in it and can be dropped.
    for boundary in ("first", "last"):
        runs = top_n_per_group(runs, ["day", boundary], rank_order)
    first_ids = bookings.selectExpr(
        "day", "place AS first", "transaction_id AS first_booking_id"
    )
    runs_with_ids = runs.join(first_ids, ["day", "first"])
    best_runs = top_n_per_group(
        runs_with_ids.withColumn("place", F.expr("explode(sequence(first, last))")),
        _POSITION_KEY,
        rank_order,
    )
    slipped = best_runs.join(
        bookings.withColumnRenamed("transaction_id", BOOKINGS.key), _POSITION_KEY
    )
    matched = slipped.withColumn("place", F.expr("place + slip_offset")).join(
        lines, [*_POSITION_KEY, "amount"]
    )
    return matched.select(
        BOOKINGS.key,
        LINES.key,
        "named_booking_id",
        "day.account_id",
        "slip_offset",
        "first_booking_id",
        "run_length",
    )


def _build_sequences(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return unmatched bookings by group (`day`) and position (`place`), and the first line per position and amount."""
    referenced = transactions.filter(~is_blank("matching_reference")).select(
        "side", "transaction_id", *EXACT_KEY
    )
    with_sides = SkewAwareGroups.of(referenced, EXACT_KEY).with_totals(
        referenced, sides=F.expr(f"bit_or(if({IS_BOOKING}, 1, 2))")
    )
    day = F.struct(F.xxhash64(*_GROUP_KEY).alias("hash"), *_GROUP_KEY).alias("day")
    unmatched = stage(
        with_sides.filter("sides <> 3").select(
            day, "side", "transaction_id", "matching_reference", "amount"
        )
    )

    bookings = unmatched.filter(IS_BOOKING)
    reference_key = ["day", "matching_reference"]
    indexed_bookings = SkewAwareGroups.of(bookings, ["day"]).with_position(
        bookings, ["matching_reference", "transaction_id"], "place"
    )
    indexed_bookings = stage(indexed_bookings.drop("side"))
    reference_lookup = indexed_bookings.groupBy(*reference_key).agg(
        F.expr("count(*) AS holders"),
        F.expr("min(place) AS place"),
        F.expr("min(transaction_id) AS named_booking_id"),
    )
    lines = (
        unmatched.filter(IS_LINE)
        .groupBy(*reference_key, "amount")
        .agg(F.min("transaction_id").alias(LINES.key))
    )
    indexed_lines = join_salted(
        stage(lines), reference_lookup.filter("holders = 1"), reference_key, LINES.key
    )
    return indexed_bookings.drop("matching_reference"), stage(
        indexed_lines.drop("matching_reference", "holders")
    )


def _runs(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return candidate runs (`first`, `run_length`, `slip_offset`), always including each booking's best run."""
    amounts = bookings.selectExpr(*_POSITION_KEY, "amount", "true AS is_booking").union(
        lines.selectExpr(*_POSITION_KEY, "amount", "false")
    )
    occurrences = _filter_shared_patterns(
        amounts.selectExpr(*_POSITION_KEY, "is_booking", "array(amount) AS pattern")
    )[0]
    occurrences, totals = _filter_shared_patterns(
        _extend_patterns(occurrences, amounts, 1)
    )
    run_dfs = []
    for length in count(2):
        extended, extended_totals = _filter_shared_patterns(
            _extend_patterns(occurrences, amounts, length)
        )
        # Each run has one more matching pair at this pattern length than at the next, so the difference counts runs.
        pair_counts = totals.join(
            extended_totals.selectExpr("day", "pairs AS longer_pairs"), "day", "left"
        )
        dense_groups = pair_counts.filter(
            f"pairs - coalesce(longer_pairs, 0) > {_MAX_RUNS_PER_OCCURRENCE} * occurrences"
        )
        dense_groups = stage(dense_groups.select("day"))
        if dense_groups.isEmpty():
            return union_all(
                [*run_dfs, _find_maximal_runs(occurrences, bookings, lines, length)]
            )
        sparse_df, dense_df = (
            stage(join_lookup(occurrences, dense_groups, ["day"], "place", how))
            for how in ("anti", "semi")
        )
        run_dfs.append(
            stage(
                _find_maximal_runs(sparse_df, bookings, lines, length).unionByName(
                    _find_nearest_runs(dense_df, length)
                )
            )
        )
        occurrences = stage(
            join_lookup(extended, dense_groups, ["day"], "place", "semi")
        )
        totals = extended_totals.join(dense_groups, "day", "semi")


def _extend_patterns(
    occurrences: DataFrame, amounts: DataFrame, length: int
) -> DataFrame:
    next_amounts = amounts.withColumn("place", F.col("place") - length)
    joined = occurrences.join(next_amounts, [*_POSITION_KEY, "is_booking"])
    return stage(
        joined.withColumn("pattern", F.array_append("pattern", F.col("amount"))).drop(
            "amount"
        )
    )


def _filter_shared_patterns(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return occurrences of patterns present in both sequences, and per-group counts of `occurrences` and `pairs`."""
    side_counts = {
        "of_bookings": F.expr("count_if(is_booking)"),
        "of_lines": F.expr("count_if(NOT is_booking)"),
    }
    with_counts = SkewAwareGroups.of(occurrences, _PATTERN_KEY).with_totals(
        occurrences, **side_counts
    )
    shared = stage(with_counts.filter("least(of_bookings, of_lines) > 0"))
    pair_count = F.expr(
        "sum(CAST(if(is_booking, of_lines, 0) AS decimal(20))) AS pairs"
    )
    return shared.drop(*side_counts), shared.groupBy("day").agg(
        F.count("*").alias("occurrences"), pair_count
    )


def _find_maximal_runs(
    occurrences: DataFrame, bookings: DataFrame, lines: DataFrame, length: int
) -> DataFrame:
    """Return all runs of at least `length` bookings. Equal patterns mark a run boundary if the adjacent amounts differ."""
    expanded = occurrences.selectExpr("*", f"explode(array(-1, {length})) AS step")
    expanded = expanded.withColumn("next_place", F.expr("place + step"))
    adjacent_exprs = ("day", "place AS next_place", "array(amount) AS beyond")
    booking_amounts = bookings.selectExpr(*adjacent_exprs)
    line_amounts = lines.selectExpr(*adjacent_exprs)
    booking_patterns = expanded.filter("is_booking").join(
        booking_amounts, ["day", "next_place"], "left"
    )
    join_key = [*_PATTERN_KEY, "step", "beyond"]
    booking_patterns = stage(
        booking_patterns.withColumn("beyond", F.coalesce("beyond", F.array())).select(
            *join_key, "place"
        )
    )

    # Join lines to the distinct keys first, so only keys that mark a run boundary are expanded into individual pairs.
    candidates = expanded.filter("NOT is_booking").join(
        booking_patterns.select(*join_key).distinct(), [*_PATTERN_KEY, "step"]
    )
    line_boundaries = candidates.join(
        line_amounts, ["day", "next_place", "beyond"], "left_anti"
    ).selectExpr(*join_key, "place AS named_place")
    boundaries = join_salted(booking_patterns, line_boundaries, join_key, "place")
    boundaries = stage(
        boundaries.selectExpr(
            "day", "named_place - place AS slip_offset", "place", "step"
        )
    )
    offset_groups = SkewAwareGroups.of(boundaries, ["day", "slip_offset"])
    with_run_start = offset_groups.with_running(
        boundaries, ["place", "step"], {}, {"first": F.col("place")}
    )
    return with_run_start.filter("step > 0").selectExpr(
        "day", "first", "place + step - first AS run_length", "slip_offset"
    )


def _find_nearest_runs(occurrences: DataFrame, length: int) -> DataFrame:
    """Return the nearest run of this length on each side of a booking. Farther ones can never rank first."""
    probes, targets = (
        occurrences.filter(side).select(*_PATTERN_KEY, "place")
        for side in ("is_booking", "NOT is_booking")
    )
    return join_neighbours(
        probes, targets, _PATTERN_KEY, ["place"], reach=1
    ).selectExpr(
        "day",
        "place AS first",
        f"{length}L AS run_length",
        "target.place - place AS slip_offset",
    )
