"""Metrics that are updated incrementally as adjustments and transactions arrive, in any order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.analytics.cash import net_movement_aggregates
from tieout.defaults import AS_OF
from tieout.functions.breaks import is_open
from tieout.matching.lifecycle import close_adjusted_breaks
from tieout.operators.pruning import cluster_by, build_range_filter
from tieout.schema import ADJUSTMENTS, RESULTS, RUNS
from tieout.sources.scratch import stage
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables
from tieout.streaming.runner import (
    DEFAULT_BATCHES,
    open_stream,
    run_batches,
    read_transaction_stream,
)
from tieout.streaming.sinks import UpsertTable, keep_latest
from tieout.transactions import IS_BOOKING, IS_LINE


def _aggregate_fund_totals(totals: DataFrame) -> DataFrame:
    measures = ("booking_count", "line_count", "ledger_net", "statement_net")
    grouped = totals.groupBy("fund_id", "currency_code", "business_date")
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))


_CLOSURE_COLUMNS = ("break_resolved_date", "closing_adjustment_id")
BREAK_STATUSES = UpsertTable(
    "break_statuses", keep_latest([RESULTS.key], _CLOSURE_COLUMNS)
)
DAILY_TOTALS = UpsertTable(
    "daily_control_totals", _aggregate_fund_totals, is_small=True
)


def stream_break_closure(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Close open breaks as adjustments stream in; a later-dated adjustment overrides one already applied.

    Updated statuses are upserted into `break_statuses`. Returns, for each run, the number of breaks initially
    open, closed with each status, and still open.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    columns = (
        RESULTS.key,
        RUNS.key,
        "break_status",
        "break_open_date",
        "break_resolved_date",
    )
    open_breaks = stage(
        cluster_by(tables.results.filter(is_open()).select(*columns), RESULTS.key)
    )

    def write_batch(adjustments: DataFrame, batch: int) -> None:
        pruned_breaks = open_breaks.filter(build_range_filter(adjustments, RESULTS.key))
        closed = close_adjusted_breaks(pruned_breaks, adjustments, as_of).filter(
            "closing_adjustment_id IS NOT NULL"
        )
        BREAK_STATUSES.upsert(
            store, closed.select(RESULTS.key, "break_status", *_CLOSURE_COLUMNS), batch
        )

    run_batches(
        open_stream(tables, ADJUSTMENTS, store, batches),
        store,
        BREAK_STATUSES.name,
        write_batch,
    )
    return (
        open_breaks.select(RESULTS.key, RUNS.key)
        .join(BREAK_STATUSES.read(store), RESULTS.key, "left")
        .groupBy(RUNS.key)
        .agg(
            F.expr("count(*) AS open_before_count"),
            F.expr("count_if(break_status = 'CLOSED_AS_TIMING') AS timing_count"),
            F.expr("count_if(break_status = 'RESOLVED') AS resolved_count"),
            F.expr("count_if(break_status IS NULL) AS still_open_count"),
            F.expr("max(break_resolved_date) AS last_closed_date"),
        )
    )


def stream_daily_control_totals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain daily ledger and statement totals per fund, so that discrepancies show up immediately.

    Transactions are attributed to their account's fund; those with an unknown account are excluded.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    account_funds = tables.accounts.select("account_id", "fund_id")
    measures = [
        F.expr(f"count_if({IS_BOOKING}) AS booking_count"),
        F.expr(f"count_if({IS_LINE}) AS line_count"),
        *net_movement_aggregates(),
    ]

    def write_batch(transactions: DataFrame, batch: int) -> None:
        # Pre-aggregate by account so that high-volume accounts don't skew the join.
        account_totals = transactions.groupBy(
            "account_id", "currency_code", "business_date"
        ).agg(*measures)
        DAILY_TOTALS.upsert(
            store,
            _aggregate_fund_totals(account_totals.join(account_funds, "account_id")),
            batch,
        )

    columns = (
        "side",
        "account_id",
        "currency_code",
        "business_date",
        "direction",
        "amount",
    )
    run_batches(
        read_transaction_stream(tables, store, batches).select(*columns),
        store,
        DAILY_TOTALS.name,
        write_batch,
    )
    return DAILY_TOTALS.read(store).selectExpr(
        "*", "ledger_net - statement_net AS net_difference"
    )
