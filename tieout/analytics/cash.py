"""Cash reports: ledger versus statement balances, and exposure from open breaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.defaults import AS_OF
from tieout.functions.amounts import signed_amount, total
from tieout.functions.breaks import aging_bucket, days_open, is_open
from tieout.reports.detail import with_transactions
from tieout.sources.tables import Source, open_tables
from tieout.transactions import IS_BOOKING, IS_LINE, get_all_transactions


def account_balance_proof(spark: SparkSession, source: Source) -> DataFrame:
    """Compare daily running ledger and statement balances for each account and currency."""
    daily_net = (
        get_all_transactions(open_tables(spark, source))
        .groupBy(
            "account_id", "currency_code", F.col("business_date").alias("balance_date")
        )
        .agg(*net_movement_aggregates())
    )
    # Pre-aggregation limits each window partition to one row per day, even for high-volume accounts.
    running_window = Window.partitionBy("account_id", "currency_code").orderBy(
        "balance_date"
    )
    balances = {
        f"{side}_balance": F.sum(f"{side}_net").over(running_window)
        for side in ("ledger", "statement")
    }
    return daily_net.withColumns(balances).selectExpr(
        "*", "ledger_balance - statement_balance AS balance_difference"
    )


def net_movement_aggregates() -> list[Column]:
    """Return aggregate expressions that sum signed transaction amounts into `ledger_net` and `statement_net`."""
    cash_flow = signed_amount()
    return [
        total(F.when(F.expr(IS_BOOKING), cash_flow)).alias("ledger_net"),
        total(F.when(F.expr(IS_LINE), cash_flow)).alias("statement_net"),
    ]


def open_break_exposure(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate open break exposure by currency, fund and aging bucket, with subtotals.

    A break is valued at its booking amount, falling back to its statement line amount. `level` is BUCKET, FUND or
    CURRENCY, and distinguishes subtotal rows from rows whose fund is null because the account is unknown.
    """
    tables = open_tables(spark, source)
    account_exposure = (
        with_transactions(tables.results.filter(is_open()), tables)
        .filter("account_id IS NOT NULL")
        .groupBy(
            "account_id",
            F.coalesce("internal_currency", "external_currency").alias("currency_code"),
            aging_bucket(days_open(as_of)).alias("aging_bucket"),
        )
        .agg(
            F.count("*").alias("breaks"),
            F.expr("sum(abs(coalesce(internal_amount, external_amount))) AS amount"),
        )
    )
    group_keys = ["currency_code", "fund_id", "aging_bucket"]
    return (
        account_exposure.join(
            tables.accounts.select("account_id", "fund_id"), "account_id", "left"
        )
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'BUCKET' WHEN 1 THEN 'FUND' ELSE 'CURRENCY' END AS level"
            ),
            F.sum("breaks").alias("break_count"),
            total("amount").alias("exposure_amount"),
        )
        .select("level", *group_keys, "break_count", "exposure_amount")
    )
