"""Alerts for bookings that no statement line confirms in time. Cost scales with batch size, not history size.

A line can arrive any time after its booking, so the booking lookup can't be pruned by date. Instead, the streaming
state holds a few aggregates per reference: the earliest line's timestamp, the booking count, and XORs of the booking
ids and deadlines. Spark reads state only for the keys in a batch. If a reference had a single earlier booking, as
nearly all do, XORing out the batch's own aggregates recovers that booking. Only bookings that share a reference are
stored in a table, where they remain unless they are confirmed on time.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import AGING_THRESHOLD_DAYS, AS_OF
from tieout.functions.text import is_blank
from tieout.operators.frames import union_all
from tieout.operators.pruning import cluster_by, build_range_filter
from tieout.operators.skew import join_salted
from tieout.schema import BOOKINGS
from tieout.sources.scratch import ScratchStore
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables
from tieout.streaming.runner import (
    DEFAULT_BATCHES,
    run_batches,
    read_transaction_stream,
)
from tieout.streaming.sinks import UpsertTable, keep_latest
from tieout.transactions import IS_BOOKING, IS_LINE, REFERENCE_KEY

_REFERENCE_COLUMNS = list(REFERENCE_KEY)
_BOOKING_COLUMNS = [*REFERENCE_KEY, "transaction_id", "deadline_date"]


def _drop_retired_bookings(bookings: DataFrame) -> DataFrame:
    """Keep bookings written an odd number of times; writing a booking a second time acts as a tombstone."""
    return (
        bookings.groupBy(*_BOOKING_COLUMNS)
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


OVERDUE_ALERTS = UpsertTable("overdue_alerts", keep_latest([BOOKINGS.key], ["batch"]))
SHARED_REFERENCE_BOOKINGS = UpsertTable(
    "overdue_sharing",
    lambda df: cluster_by(_drop_retired_bookings(df), "reference_hash"),
)


def stream_overdue_bookings(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
    as_of: date = AS_OF,
    grace_days: int = AGING_THRESHOLD_DAYS,
) -> DataFrame:
    """Alert on bookings that no statement line confirmed within `grace_days` of settlement.

    A line confirms every booking with the same account and reference. A booking is WAITING in `overdue_alerts`
    until such a line arrives, then becomes CLEARED or CONFIRMED_LATE. Returns the uncleared alerts with a deadline
    before `as_of`, so a later `as_of` can produce new alerts even without new data.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    transactions = read_transaction_stream(tables, store, batches).selectExpr(
        "transaction_id",
        "side",
        *REFERENCE_KEY,
        "created_at",
        f"business_date + {grace_days} AS deadline_date",
    )
    with_totals = transactions.unionByName(
        _aggregate_reference_totals(transactions, "so_far"), allowMissingColumns=True
    )
    run_batches(
        with_totals,
        store,
        OVERDUE_ALERTS.name,
        partial(_write_batch, store),
        output_mode="update",
    )
    past_due = OVERDUE_ALERTS.read(store).filter(F.col("deadline_date") < as_of)
    return past_due.filter("alert_state <> 'CLEARED'").drop("batch")


def _aggregate_reference_totals(transactions: DataFrame, alias: str) -> DataFrame:
    totals = f"""struct(
        min(if({IS_LINE}, created_at, NULL)) AS first_line_at,
        count_if({IS_BOOKING}) AS bookings,
        bit_xor(if({IS_BOOKING}, transaction_id, 0)) AS ids,
        bit_xor(if({IS_BOOKING}, unix_date(deadline_date), 0)) AS deadlines)"""
    return (
        transactions.filter(~is_blank("matching_reference"))
        .groupBy(*REFERENCE_KEY)
        .agg(F.expr(totals).alias(alias))
    )


def _write_batch(store: Store, rows: DataFrame, batch: int) -> None:
    """Update the alerts and shared-reference bookings for one micro-batch.

    `rows` is the union of the batch's transactions and the running totals (`so_far`) of their references.
    """
    with ScratchStore(store.spark) as scratch:
        rows = scratch.stage(rows)
        transactions = rows.filter("so_far IS NULL")
        states = rows.filter("so_far IS NOT NULL")
        references = states.join(
            _aggregate_reference_totals(transactions, "of_batch"), _REFERENCE_COLUMNS
        ).selectExpr(
            *REFERENCE_KEY,
            "so_far.first_line_at",
            "(so_far.first_line_at = of_batch.first_line_at) IS TRUE AS is_news",
            "so_far.bookings > 1 AS is_shared",
            "so_far.bookings - of_batch.bookings AS earlier",
            "so_far.ids ^ of_batch.ids AS transaction_id",
            "if(earlier = 1, date_from_unix_date(so_far.deadlines ^ of_batch.deadlines), NULL) AS deadline_date",
        )
        references = scratch.stage(references)
        reference_status = references.select(
            *REFERENCE_KEY, "first_line_at", "is_news", "is_shared", "earlier"
        )
        new_bookings = transactions.filter(IS_BOOKING).select(*_BOOKING_COLUMNS)
        confirmed = reference_status.filter("earlier > 1 AND is_news")
        pruned_bookings = store.read_or_empty(
            SHARED_REFERENCE_BOOKINGS.name, new_bookings.schema
        ).filter(build_range_filter(confirmed, "reference_hash"))
        bookings_by_origin = {
            "batch": join_salted(
                new_bookings,
                reference_status,
                _REFERENCE_COLUMNS,
                "transaction_id",
                "left",
            ),
            "state": references.filter("earlier = 1"),
            "table": join_salted(
                _drop_retired_bookings(pruned_bookings),
                confirmed,
                _REFERENCE_COLUMNS,
                "transaction_id",
            ),
        }
        alert_state = (
            "CASE WHEN first_line_at IS NULL THEN 'WAITING' "
            "WHEN to_date(first_line_at) > deadline_date THEN 'CONFIRMED_LATE' ELSE 'CLEARED' END AS alert_state"
        )
        bookings = union_all(
            df.selectExpr("*", f"'{name}' AS origin", alert_state)
            for name, df in bookings_by_origin.items()
        )
        bookings = scratch.stage(bookings)

        # Write alerts before tombstones: a retried batch must still be able to read the bookings it deletes.
        changed = bookings.filter(
            "if(origin = 'batch', alert_state <> 'CLEARED', is_news)"
        )
        alerts = changed.withColumnRenamed("transaction_id", BOOKINGS.key).withColumn(
            "batch", F.lit(batch)
        )
        columns = (
            BOOKINGS.key,
            "account_id",
            "deadline_date",
            "first_line_at",
            "alert_state",
            "batch",
        )
        OVERDUE_ALERTS.upsert(store, alerts.select(*columns), batch)
        inserts_and_deletes = bookings.filter(
            "is_shared AND (origin = 'table') = (alert_state = 'CLEARED')"
        )
        SHARED_REFERENCE_BOOKINGS.upsert(
            store,
            cluster_by(inserts_and_deletes.select(*_BOOKING_COLUMNS), "reference_hash"),
            batch,
        )
