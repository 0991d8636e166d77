"""Candidate statement lines for bookings with an unmatched reference. A line may be suggested for several bookings."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import DATE_TOLERANCE_DAYS
from tieout.functions.text import ascii_upper, is_blank
from tieout.operators.groups import top_n_per_group
from tieout.operators.joins import join_aggregate
from tieout.operators.neighbours import join_neighbours
from tieout.operators.similar_text import find_nearest_within_two_edits
from tieout.sources.tables import Source, open_tables
from tieout.transactions import IS_BOOKING, IS_LINE, strays

_CROSS_ACCOUNT_JOIN_KEY = ["matching_reference", "currency_code", "direction", "amount"]
_CASH_JOIN_KEY = ["account_id", "currency_code", "amount"]


def wrong_account_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings whose statement line appears on another account, which suggests a wrong account mapping.

    Candidates are unmatched lines with the booking's reference, currency, direction and amount. The one nearest
    in date is returned.
    """
    return find_wrong_account_lines(
        strays(open_tables(spark, source), "account_id", *_CROSS_ACCOUNT_JOIN_KEY)
    )


def find_wrong_account_lines(unmatched: DataFrame) -> DataFrame:
    referenced = unmatched.filter(~is_blank("matching_reference"))
    candidates = referenced.filter(IS_LINE).withColumn("distance", F.lit(0))
    return _with_best_candidate(
        referenced.filter(IS_BOOKING), candidates, _CROSS_ACCOUNT_JOIN_KEY, "account_id"
    ).selectExpr(
        "transaction_id AS internal_transaction_id",
        "best.transaction_id AS external_transaction_id",
        "matching_reference",
        "account_id AS booked_account_id",
        "best.account_id AS stated_account_id",
        "best.gap AS date_difference_days",
        "offer_count AS candidate_count",
    )


def reference_typo_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find statement lines whose reference is a mistyped or reformatted version of a booking's.

    Candidates are unmatched lines with the booking's account, currency and amount whose trimmed, uppercased reference
    is within edit distance 2 of the booking's. The closest is returned, with ties broken by nearest date.
    """
    return find_mistyped_reference_lines(
        strays(open_tables(spark, source), *_CASH_JOIN_KEY, "matching_reference")
    )


def find_mistyped_reference_lines(unmatched: DataFrame) -> DataFrame:
    blocking_key = _CASH_JOIN_KEY
    normalized = unmatched.filter(~is_blank("matching_reference")).withColumn(
        "text", ascii_upper(F.trim("matching_reference"))
    )
    bookings = normalized.filter(IS_BOOKING)
    lines = normalized.filter(IS_LINE)
    # Deduplicate lines by reference and date, since only the lowest id can be selected.
    deduplicated_lines = top_n_per_group(
        lines, [*blocking_key, "text", "business_date"], ["transaction_id"]
    )
    candidates = (
        find_nearest_within_two_edits(bookings, lines, blocking_key)
        .join(
            deduplicated_lines.withColumnRenamed("text", "right_text"),
            [*blocking_key, "right_text"],
        )
        .withColumnsRenamed({"left_text": "text", "edit_distance": "distance"})
    )
    return _with_best_candidate(
        bookings, candidates, [*blocking_key, "text"], "matching_reference"
    ).selectExpr(
        "transaction_id AS internal_transaction_id",
        "best.transaction_id AS external_transaction_id",
        "matching_reference AS internal_matching_reference",
        "best.matching_reference AS external_matching_reference",
        "best.distance AS edit_distance",
    )


def tolerance_candidates(
    spark: SparkSession,
    source: Source,
    suggestions: int = 3,
    max_days: int = DATE_TOLERANCE_DAYS,
    max_share: Decimal = Decimal("0.01"),
) -> DataFrame:
    """For each unmatched booking, return the top unmatched lines within the amount and date tolerances.

    Lines share the booking's account, currency and direction, and are ranked by amount difference, then by
    date difference. The top n are among the n nearest amounts above and below, so only those are considered.
    """
    blocking_key = ["account_id", "currency_code", "direction"]
    unmatched = strays(open_tables(spark, source), *blocking_key, "amount")
    daily_key = [*blocking_key, "business_date"]
    # Explode each line into one row per settlement date within the date tolerance.
    exploded_lines = (
        unmatched.filter(IS_LINE)
        .selectExpr("*", f"explode(sequence(-{max_days}, {max_days})) AS shift")
        .withColumns(
            {
                "business_date": F.date_add("business_date", F.col("shift")),
                "gap": F.abs("shift"),
            }
        )
    )
    lines_by_amount = (
        top_n_per_group(
            exploded_lines,
            [*daily_key, "amount"],
            ["gap", "transaction_id"],
            suggestions,
        )
        .groupBy(*daily_key, "amount")
        .agg(F.expr("collect_list(struct(transaction_id AS line_id, gap)) AS lines"))
    )
    candidates = (
        join_neighbours(
            unmatched.filter(IS_BOOKING).drop("side"),
            lines_by_amount,
            daily_key,
            ["amount"],
            suggestions,
        )
        .selectExpr("*", "amount - target.amount AS amount_difference")
        .filter(F.abs("amount_difference") <= F.abs("amount") * max_share)
        .selectExpr("transaction_id", "amount_difference", "inline(target.lines)")
    )
    rank_order = [F.abs("amount_difference"), "gap", "line_id"]
    return top_n_per_group(
        candidates, ["transaction_id"], rank_order, suggestions, "candidate_rank"
    ).selectExpr(
        "transaction_id AS internal_transaction_id",
        "candidate_rank",
        "line_id AS external_transaction_id",
        "amount_difference",
        "gap AS date_difference_days",
    )


def _with_best_candidate(
    bookings: DataFrame,
    candidates: DataFrame,
    join_key: Sequence[str],
    extra_column: str,
) -> DataFrame:
    """Add the `best` candidate line for each booking's join key, ranked by distance, date difference and id.

    Candidates are pre-aggregated to the best per day, which bounds each booking's list by the number of distinct
    dates. `offer_count` counts all candidates for the key; `extra_column` is an additional field to keep in `best`.
    """
    best_per_day = candidates.groupBy(*join_key, "business_date").agg(
        F.count("*").alias("offers"),
        F.expr(f"min(struct(distance, transaction_id, {extra_column})) AS line"),
    )
    candidates_by_key = best_per_day.groupBy(*join_key).agg(
        F.sum("offers").alias("offer_count"),
        F.expr("collect_list(struct(business_date AS value_date, line.*)) AS days"),
    )
    best_expr = (
        "array_min(transform(days, offer -> struct(offer.distance AS distance, "
        "abs(datediff(offer.value_date, business_date)) AS gap, "
        f"offer.transaction_id AS transaction_id, offer.{extra_column} AS {extra_column})))"
    )
    return join_aggregate(bookings, candidates_by_key, join_key).selectExpr(
        "* EXCEPT (days)", f"{best_expr} AS best"
    )
