"""Bucket the two large transaction tables for reports that join on transaction id."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.frames import count_rows_by_table
from tieout.schema import BOOKINGS, LINES, Table
from tieout.session import run_concurrently, get_shuffle_partitions
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables


def bucket_transactions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the bookings and statement lines bucketed by id, so that reports can join them without a shuffle.

    A listing that reads from the target then shuffles only the results it reports. `buckets` defaults to the number
    of shuffle partitions. A table that is later appended to or overwritten is read as unbucketed files until this
    job is rerun. Returns the `row_count` of each table as read back.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    buckets = buckets or get_shuffle_partitions(spark)

    def write_bucketed(table: Table) -> DataFrame:
        store.replace_in_buckets(
            table.name, tables.copy_to_rewrite(table, store), table.key, buckets
        )
        return tables.with_stored(store, table)[table.name]

    bucketed_tables = run_concurrently(
        spark,
        {table.name: partial(write_bucketed, table) for table in (BOOKINGS, LINES)},
    )
    return count_rows_by_table(bucketed_tables, "table_name")
