"""Many-to-many FIFO allocation of statement lines to bookings.

Within a group, each side's running total, oldest first, maps every transaction to an interval of cumulative amount.
A line pays a booking exactly where their intervals overlap. Sorting the endpoints of both sides together yields those
overlaps, so the output size is linear and a booking is never compared with a line that does not pay it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.groups import SkewAwareGroups
from tieout.operators.skew import HotKeys
from tieout.schema import BOOKINGS, LINES, MONEY
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, open_tables
from tieout.transactions import (
    IS_BOOKING,
    IS_LINE,
    PAIR_ID_COLUMNS,
    get_all_transactions,
    outstanding,
    with_unmatched_reference_flag,
)

_GROUP_KEY = ("account_id", "currency_code", "direction")


def oldest_first_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate cash that has no usable reference to the oldest bookings first, to the cent.

    Outstanding transactions with an unmatched reference and a positive amount are grouped by account, currency and
    direction, with each side ordered by date and id. Returns one row per ALLOCATED booking-line pair, with its
    `days_late`, and one row per remainder: UNPAID for a booking, UNAPPLIED for a line. The rows for a transaction sum
    to its amount.
    """
    tables = open_tables(spark, source)
    unmatched = with_unmatched_reference_flag(get_all_transactions(tables)).filter(
        "is_stray AND amount > 0"
    )
    candidates = unmatched.select(
        "side", "transaction_id", "business_date", "amount", *_GROUP_KEY
    )
    return allocate(stage(outstanding(candidates, tables.results)))


def allocate(transactions: DataFrame) -> DataFrame:
    """Compute the FIFO allocation. `transactions` must be materialized and have positive amounts."""
    groups = SkewAwareGroups.of(transactions, _GROUP_KEY)
    endpoints = stage(groups.separately(transactions, _with_interval_ends))
    segments = endpoints.filter("piece > 0").select(
        *_GROUP_KEY, "piece", "booking_no", "line_no", "upto"
    )
    paired = segments
    for side_filter, sequence_column, id_column, date_column in (
        (IS_BOOKING, "booking_no", BOOKINGS.key, "due"),
        (IS_LINE, "line_no", LINES.key, "paid"),
    ):
        # The join key can be skewed: one payout may settle many bookings, and once a side is exhausted, all remaining
        # segments share one sequence number.
        hot_keys = (
            HotKeys.of(segments, [*_GROUP_KEY, sequence_column])
            if groups.hot
            else HotKeys((*_GROUP_KEY, sequence_column), {})
        )
        side_rows = endpoints.filter(side_filter).selectExpr(
            *_GROUP_KEY,
            sequence_column,
            f"transaction_id AS {id_column}",
            f"business_date AS {date_column}",
        )
        paired = hot_keys.join(paired, side_rows, "upto", "left")
    return paired.selectExpr(
        *PAIR_ID_COLUMNS,
        *_GROUP_KEY,
        f"CASE WHEN {LINES.key} IS NULL THEN 'UNPAID' WHEN {BOOKINGS.key} IS NULL THEN 'UNAPPLIED' "
        "ELSE 'ALLOCATED' END AS state",
        f"CAST(piece AS {MONEY}) AS amount",
        "datediff(paid, due) AS days_late",
    )


def _with_interval_ends(transactions: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    """Add each interval's endpoint (`upto`) and the length of the segment since the previous endpoint (`piece`).

    `booking_no` and `line_no` are the sequence numbers of the booking and line whose intervals contain that segment.
    """
    side_amounts = {
        "booked": F.expr(f"if({IS_BOOKING}, amount, 0)"),
        "stated": F.expr(f"if({IS_LINE}, amount, 0)"),
    }
    running_totals = groups.with_running(
        transactions, ["business_date", "transaction_id", "side"], side_amounts
    )
    endpoints = groups.prepare(
        running_totals.selectExpr(
            *transactions.columns, f"if({IS_BOOKING}, booked, stated) AS upto"
        )
    )
    side_counts = {
        "bookings": F.expr(f"int({IS_BOOKING})"),
        "lines": F.expr(f"int({IS_LINE})"),
    }
    return groups.with_running(
        endpoints, ["upto", "side"], side_counts, {"since": F.col("upto")}
    ).selectExpr(
        *endpoints.columns,
        "upto - coalesce(since, 0) AS piece",
        f"bookings + int({IS_LINE}) AS booking_no",
        f"lines + int({IS_BOOKING}) AS line_no",
    )
