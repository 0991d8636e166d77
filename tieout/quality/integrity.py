"""Integrity checks on master data and transactions. Every count is zero for valid data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.frames import count_rows_by_condition, union_all
from tieout.schema import BOOKINGS
from tieout.sources.tables import Source, open_tables
from tieout.transactions import get_all_transactions

FUND_MISMATCH = "internal_transaction_account_fund_mismatch"


def integrity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of failing rows for each of the nine data integrity checks.

    A currency counts as unsupported only if it is explicitly marked so; `orphan_violations` finds unknown currencies.
    """
    tables = open_tables(spark, source)
    currencies = tables.currencies.select("currency_code", "is_supported")
    funds, accounts, bookings, lines = (
        df.withColumnRenamed("base_currency", "currency_code").join(
            currencies, "currency_code", "left"
        )
        for df in (tables.funds, tables.accounts, tables.bookings, tables.lines)
    )
    is_unsupported = ~F.col("is_supported")
    has_blank_reference = is_blank("matching_reference")
    # Pre-aggregate by account and fund to avoid joining individual bookings.
    booking_counts = tables.bookings.groupBy("account_id", "fund_id").count()
    issue_counts = [
        count_issues(funds, unsupported_fund_base_currency=is_unsupported),
        count_issues(accounts, unsupported_account_currency=is_unsupported),
        count_issues(
            bookings,
            unsupported_internal_transaction_currency=is_unsupported,
            blank_internal_matching_reference=has_blank_reference,
        ),
        count_issues(
            lines,
            unsupported_external_transaction_currency=is_unsupported,
            blank_external_matching_reference=has_blank_reference,
        ),
        count_issues(
            tables.runs,
            invalid_reconciliation_run_period=F.expr(
                "period_start_date > period_end_date"
            ),
        ),
        count_issues(
            tables.adjustments,
            manual_adjustment_without_reason=is_blank("adjustment_reason"),
        ),
        _find_fund_mismatches(booking_counts, tables.accounts).selectExpr(
            f"'{FUND_MISMATCH}' AS validation_check",
            "coalesce(sum(count), 0) AS issue_count",
        ),
    ]
    return union_all(issue_counts).orderBy("validation_check")


def blank_reference_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings and statement lines that can't be matched by reference because the reference is blank."""
    blank_reference_df = get_all_transactions(open_tables(spark, source)).filter(
        is_blank("matching_reference")
    )
    report_df = blank_reference_df.select(
        "side", "transaction_id", "raw_reference", "matching_reference"
    )
    return report_df.orderBy(F.desc("side"), "transaction_id")


def fund_mismatch_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings posted to a fund other than the one that owns their account."""
    tables = open_tables(spark, source)
    return (
        _find_fund_mismatches(tables.bookings, tables.accounts)
        .selectExpr(
            BOOKINGS.key,
            "fund_id AS transaction_fund_id",
            "account_fund_id",
            "account_id",
            "transaction_reference",
        )
        .orderBy(BOOKINGS.key)
    )


def count_issues(rows: DataFrame, **checks: Column) -> DataFrame:
    return count_rows_by_condition(rows, checks, "validation_check", "issue_count")


def _find_fund_mismatches(df: DataFrame, accounts: DataFrame) -> DataFrame:
    account_funds = accounts.selectExpr("account_id", "fund_id AS account_fund_id")
    return df.join(account_funds, "account_id").filter("fund_id <> account_fund_id")
