"""Detect one-to-many and many-to-one settlements: instalments and batched payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.skew import join_salted
from tieout.schema import MONEY, MONEY_TOTAL
from tieout.sources.tables import Source, open_tables
from tieout.transactions import (
    IS_BOOKING,
    IS_LINE,
    REFERENCE_KEY,
    get_all_transactions,
    strays,
)

INSTALMENT_KEY = (*REFERENCE_KEY, "currency_code", "direction")
BATCH_KEY = ("account_id", "currency_code", "transaction_type", "direction")
_PAYOUT_WINDOW_DAYS = 2


def partial_settlements(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings settled by several smaller lines with the same reference, along with the remaining amount."""
    return find_instalment_groups(
        get_all_transactions(open_tables(spark, source))
    ).selectExpr(
        "internal_transaction_id",
        "account_id",
        "currency_code",
        "line_count",
        "booked_amount",
        "settled_amount",
        "booked_amount - settled_amount AS remaining_amount",
        "first_value_date",
        "last_value_date",
        "CASE WHEN settled_amount < booked_amount THEN 'SHORT' WHEN settled_amount > booked_amount "
        "THEN 'OVER' ELSE 'FULL' END AS settlement_state",
    )


def find_instalment_groups(transactions: DataFrame) -> DataFrame:
    """Return one row per `INSTALMENT_KEY` that has one booking and several lines, each smaller than the booking."""
    booking_filter = f"FILTER (WHERE {IS_BOOKING})"
    line_filter = f"FILTER (WHERE {IS_LINE})"
    return (
        transactions.filter(~is_blank("matching_reference"))
        .groupBy(*INSTALMENT_KEY)
        .agg(
            F.expr(f"count(*) {booking_filter} AS booking_count"),
            F.expr(f"max(transaction_id) {booking_filter} AS internal_transaction_id"),
            F.expr(f"max(amount) {booking_filter} AS booked_amount"),
            F.expr(f"count(*) {line_filter} AS line_count"),
            F.expr(f"max(amount) {line_filter} AS largest_line"),
            F.expr(
                f"CAST(sum(amount) {line_filter} AS {MONEY_TOTAL}) AS settled_amount"
            ),
            F.expr(f"min(business_date) {line_filter} AS first_value_date"),
            F.expr(f"max(business_date) {line_filter} AS last_value_date"),
        )
        .filter(
            "booking_count = 1 AND line_count >= 2 AND largest_line < booked_amount"
        )
    )


def batched_payouts(
    spark: SparkSession, source: Source, max_days: int = _PAYOUT_WINDOW_DAYS
) -> DataFrame:
    """Find unmatched lines whose amount equals the total of a day's unmatched bookings of one type and direction.

    The line may be dated up to `max_days` after the bookings. All matching combinations are returned, so a batch
    or line can appear more than once.
    """
    return match_payouts_to_batches(
        strays(open_tables(spark, source), *BATCH_KEY, "amount"), max_days
    ).selectExpr(
        "transaction_id AS external_transaction_id",
        "settlement_date",
        "account_id",
        "currency_code",
        "business_date AS value_date",
        "amount",
        "booking_count",
        "first_booking_id",
    )


def match_payouts_to_batches(
    unmatched: DataFrame, max_days: int = _PAYOUT_WINDOW_DAYS
) -> DataFrame:
    """Join each unmatched line to every batch it could settle. `BATCH_KEY` and `settlement_date` identify a batch."""
    batches = (
        unmatched.filter(IS_BOOKING)
        .groupBy(*BATCH_KEY, F.col("business_date").alias("settlement_date"))
        .agg(
            F.sum("amount").try_cast(MONEY).alias("amount"),
            F.count("*").alias("booking_count"),
            F.min("transaction_id").alias("first_booking_id"),
        )
        .filter("booking_count >= 2")
        .selectExpr(
            "*",
            f"explode(sequence(settlement_date, settlement_date + {max_days})) AS business_date",
        )
    )
    return join_salted(
        unmatched.filter(IS_LINE),
        batches,
        [*BATCH_KEY, "amount", "business_date"],
        "transaction_id",
    )
