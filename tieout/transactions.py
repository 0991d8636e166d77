"""The common transaction schema for bookings and statement lines, with helpers to filter and pair them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.codes import EXTERNAL, INTERNAL
from tieout.functions.breaks import is_open
from tieout.functions.text import is_blank
from tieout.operators.bitmaps import Bitmap, prefilter_by_keys
from tieout.operators.frames import union_all
from tieout.operators.groups import SkewAwareGroups
from tieout.schema import TRANSACTIONS
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables

IS_BOOKING = f"side = '{INTERNAL}'"
IS_LINE = f"side = '{EXTERNAL}'"

PAIR_ID_COLUMNS = ("internal_transaction_id", "external_transaction_id")

# Sorting is faster when the leading column has high cardinality. Account ids repeat and references share prefixes,
# so keys that contain both start with their hash.
REFERENCE_KEY = ("reference_hash", "account_id", "matching_reference")
EXACT_KEY = (
    *REFERENCE_KEY,
    "transaction_type",
    "direction",
    "currency_code",
    "amount",
    "business_date",
)
DUPLICATE_KEY = (*EXACT_KEY, "side", "raw_reference", "origin")

# Maps each booking column used for matching to the statement line column it must equal.
COMPARED_COLUMNS = {
    "account_id": "account_id",
    "amount": "amount",
    "currency_code": "currency_code",
    "direction": "direction",
    "matching_reference": "matching_reference",
    "settlement_date": "value_date",
    "transaction_type": "transaction_type",
}
# Columns that `union_transactions` reads in addition to `COMPARED_COLUMNS` and the ids.
NON_COMPARED_COLUMNS = (
    "transaction_reference",
    "external_reference",
    "fund_id",
    "statement_reference",
    "created_at",
)

_COMMON_SELECT_EXPRS = (
    "xxhash64(account_id, matching_reference) AS reference_hash",
    "account_id",
    "matching_reference",
    "transaction_type",
    "direction",
    "currency_code",
    "amount",
    "created_at",
)


def is_exact_match(booking: Column | str, line: Column | str) -> Column:
    """Return whether a booking and a line, each a struct with its `COMPARED_COLUMNS`, match exactly. Never null."""
    booking, line = (
        F.col(side) if isinstance(side, str) else side for side in (booking, line)
    )
    all_equal = reduce(
        and_, (booking[left] == line[right] for left, right in COMPARED_COLUMNS.items())
    )
    return F.coalesce(
        all_equal & ~is_blank(booking["matching_reference"]), F.lit(False)
    )


def bookings_to_transactions(bookings: DataFrame) -> DataFrame:
    """Convert bookings to transactions, with the settlement date as `business_date` and the fund as `origin`."""
    return bookings.selectExpr(
        f"'{INTERNAL}' AS side",
        "internal_transaction_id AS transaction_id",
        "transaction_reference AS raw_reference",
        "settlement_date AS business_date",
        "CAST(fund_id AS string) AS origin",
        *_COMMON_SELECT_EXPRS,
    )


def lines_to_transactions(lines: DataFrame) -> DataFrame:
    """Convert lines to transactions, with the value date as `business_date` and the statement as `origin`."""
    return lines.selectExpr(
        f"'{EXTERNAL}' AS side",
        "external_transaction_id AS transaction_id",
        "external_reference AS raw_reference",
        "value_date AS business_date",
        "statement_reference AS origin",
        *_COMMON_SELECT_EXPRS,
    )


def union_transactions(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    return bookings_to_transactions(bookings).union(lines_to_transactions(lines))


def get_all_transactions(tables: Tables) -> DataFrame:
    return union_transactions(tables.bookings, tables.lines)


def explode_by_transaction(results: DataFrame, *columns: str) -> DataFrame:
    """Unpivot results to one row per referenced transaction, with `side`, `transaction_id` and the given columns."""
    stack_expr = f"stack(2, '{INTERNAL}', internal_transaction_id, '{EXTERNAL}', external_transaction_id)"
    unpivoted = results.selectExpr(f"{stack_expr} AS (side, transaction_id)", *columns)
    return unpivoted.filter("transaction_id IS NOT NULL")


def get_settled_ids(results: DataFrame) -> DataFrame:
    """Return the transaction ids referenced by any result other than an open break. All others are outstanding."""
    return explode_by_transaction(results.filter(~is_open())).distinct()


def outstanding(transactions: DataFrame, results: DataFrame) -> DataFrame:
    """Return the unsettled transactions (see `get_settled_ids`). Both inputs should be cheap to rescan."""
    id_type = transactions.schema["transaction_id"].dataType
    parts = []
    settled = results.filter(~is_open()).select(
        *(F.col(key).try_cast(id_type).alias(key) for key in PAIR_ID_COLUMNS)
    )
    for bitmap, side in zip(
        Bitmap.of_ids(settled, "transaction_id"), (IS_BOOKING, IS_LINE), strict=True
    ):
        parts += bitmap.parts_outside(transactions.filter(side))
    return union_all(parts).selectExpr(
        "transaction_id", "side", "* EXCEPT (transaction_id, side)"
    )


def prefilter_tables(tables: Tables, results: DataFrame) -> Tables:
    """Prefilter bookings and lines for lookups from `results`, dropping most unreferenced rows at scan time."""
    return tables.replacing(
        **{
            table.name: prefilter_by_keys(tables[table.name], results, [table.key])
            for table in TRANSACTIONS
        }
    )


def with_unmatched_reference_flag(transactions: DataFrame) -> DataFrame:
    """Add `is_stray`, true if the matching reference is blank or missing from the other side of the same account."""
    groups = SkewAwareGroups.of(transactions, REFERENCE_KEY)
    with_side_mask = groups.with_totals(
        transactions, _sides=F.expr(f"bit_or(if({IS_BOOKING}, 1, 2))")
    )
    return with_side_mask.withColumn(
        "is_stray", F.expr("_sides <> 3") | is_blank("matching_reference")
    ).drop("_sides")


def strays(tables: Tables, *columns: str) -> DataFrame:
    """Materialize the transactions with an unmatched reference, keeping their side, id, date and the given columns."""
    flagged = with_unmatched_reference_flag(get_all_transactions(tables))
    return materialize(
        flagged.filter("is_stray").selectExpr(
            "side", "transaction_id", "business_date", *columns
        )
    )


def with_side_position(
    transactions: DataFrame,
    groups: SkewAwareGroups,
    order_by: Sequence[str],
    takes_part: str = "true",
) -> DataFrame:
    """Add `position`, a 1-based row number for each side of each group, using a single sort for both sides.

    Rows that fail the `takes_part` predicate are numbered downward from -1 instead, so they never share a position.
    """
    counter_index = (
        f"CASE WHEN NOT ({takes_part}) THEN 0 WHEN {IS_BOOKING} THEN 1 ELSE 2 END"
    )
    counters = {
        f"_count{index}": F.expr(f"int({counter_index} = {index})")
        for index in range(3)
    }
    return groups.with_running(transactions, order_by, counters).selectExpr(
        f"* EXCEPT ({', '.join(counters)})",
        f"CASE {counter_index} WHEN 0 THEN -_count0 WHEN 1 THEN _count1 ELSE _count2 END AS position",
    )


def align_sides_by_position(
    transactions: DataFrame,
    groups: SkewAwareGroups,
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
    takes_part: str = "true",
) -> DataFrame:
    """Align the n-th booking of each group with its n-th line, adding `position` and aggregates over each pair.

    Surplus transactions on either side stay unpaired. Joining on the group key would instead produce the Cartesian
    product of the group's bookings and lines.
    """
    pair_window = Window.partitionBy(*groups.keys, "position")
    positioned = with_side_position(transactions, groups, order_by, takes_part)
    return positioned.withColumns(
        {name: agg.over(pair_window) for name, agg in aggregates.items()}
    )


def pair_by_id(transactions: DataFrame, groups: SkewAwareGroups) -> DataFrame:
    """Pair each group's bookings and lines in id order. Returns both rows of each pair, each with both ids."""
    sides = zip(PAIR_ID_COLUMNS, (IS_BOOKING, IS_LINE), strict=True)
    id_aggs = {
        name: F.expr(f"max(if({side}, transaction_id, NULL))") for name, side in sides
    }
    return align_sides_by_position(
        transactions, groups, ["transaction_id"], id_aggs
    ).dropna(subset=PAIR_ID_COLUMNS)
