"""The denormalized result detail view that the reports are built on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tieout.functions.breaks import days_open
from tieout.operators.joins import join_nullable_key
from tieout.reports import layouts
from tieout.schema import BOOKINGS, EXCEPTION_TYPES, LINES, RESULTS, RUNS
from tieout.sources.tables import Tables

_BOOKING_COLUMNS = {
    "internal_transaction_id": "found_booking_id",
    "account_id": "internal_account_id",
    "transaction_reference": "internal_reference",
    "matching_reference": "internal_matching_reference",
    "transaction_type": "internal_transaction_type",
    "direction": "internal_direction",
    "currency_code": "internal_currency",
    "amount": "internal_amount",
    "trade_date": "internal_trade_date",
    "settlement_date": "internal_settlement_date",
    "booking_date": "internal_booking_date",
    "source_system": "source_system",
}
_LINE_COLUMNS = {
    "external_transaction_id": "found_line_id",
    "account_id": "external_account_id",
    "external_reference": "external_reference",
    "matching_reference": "external_matching_reference",
    "transaction_type": "external_transaction_type",
    "direction": "external_direction",
    "currency_code": "external_currency",
    "amount": "external_amount",
    "value_date": "external_value_date",
    "booking_date": "external_booking_date",
    "statement_source": "statement_source",
}

_REFERENCE_STATUS = """CASE
    WHEN found_line_id IS NULL THEN if(found_booking_id IS NULL, 'UNKNOWN', 'INTERNAL_ONLY')
    WHEN found_booking_id IS NULL THEN 'EXTERNAL_ONLY'
    WHEN internal_reference = external_reference THEN 'EXACT_REFERENCE_MATCH'
    WHEN internal_matching_reference = external_matching_reference THEN 'NORMALIZED_REFERENCE_MATCH'
    ELSE 'REFERENCE_MISMATCH' END"""


def get_results_with_codes(tables: Tables, how: str = "inner") -> DataFrame:
    """Join results to their exception code, name and priority. A left join keeps results with an unknown type."""
    return tables.results.join(tables.exception_types, EXCEPTION_TYPES.key, how)


def get_reportable_results(tables: Tables) -> DataFrame:
    """Inner-join results to their run and exception type.

    Summaries use this instead of the detail view: Spark doesn't know the join keys are unique, so it can't
    eliminate the joins to the transaction tables even when none of their columns are used.
    """
    return get_results_with_codes(tables).join(
        tables.runs.drop("created_at", "created_by"), RUNS.key
    )


def with_transactions(results: DataFrame, tables: Tables) -> DataFrame:
    """Join each result to its booking and statement line, and add `reference_status` and `account_id`.

    `found_booking_id` and `found_line_id` are null when the join finds no match. `account_id` comes from the
    booking, falling back to the statement line.
    """
    for table, column_mapping in ((BOOKINGS, _BOOKING_COLUMNS), (LINES, _LINE_COLUMNS)):
        transactions = tables[table.name].selectExpr(
            table.key, *(f"{old} AS {new}" for old, new in column_mapping.items())
        )
        results = join_nullable_key(
            results, transactions, table.key, spread_by=RESULTS.key
        )
    return results.selectExpr(
        "*",
        "coalesce(internal_account_id, external_account_id) AS account_id",
        f"{_REFERENCE_STATUS} AS reference_status",
    )


def build_detail_view(tables: Tables, as_of: date) -> DataFrame:
    """Return one row per reportable result, unordered. Orphaned foreign keys are returned as null."""
    funds = tables.funds.selectExpr(
        "fund_id", "fund_id AS found_fund_id", "fund_code", "fund_name"
    )
    accounts = tables.accounts.selectExpr("*", "account_id AS found_account_id")
    joined_df = with_transactions(get_reportable_results(tables), tables)
    joined_df = joined_df.join(accounts, "account_id", "left").join(
        funds, "fund_id", "left"
    )
    resolved_id_columns = {
        BOOKINGS.key: "found_booking_id",
        LINES.key: "found_line_id",
        "account_id": "found_account_id",
        "fund_id": "found_fund_id",
    }
    return joined_df.withColumn("days_open", days_open(as_of)).selectExpr(
        *(f"{resolved_id_columns.get(name, name)} AS {name}" for name in layouts.DETAIL)
    )
