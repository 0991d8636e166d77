"""Helpers for reading tables as streams and processing them in micro-batches."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from math import ceil
from os.path import commonprefix

from pyspark.sql import DataFrame

from tieout.schema import BOOKINGS, LINES, Table
from tieout.session import run_concurrently
from tieout.sources.csv_files import READ_OPTIONS as CSV_OPTIONS
from tieout.sources.files import (
    get_file_system,
    to_absolute_uri,
    is_folder,
    glob_paths,
    get_total_bytes,
)
from tieout.sources.store import Store, is_patch
from tieout.sources.tables import Tables, apply_defaults
from tieout.transactions import union_transactions

DEFAULT_BATCHES = 3
BATCH_BYTES_SETTING = "spark.tieout.maxBatchBytes"
_DEFAULT_BATCH_BYTES = 64 << 30


class SourceReplacedError(RuntimeError):
    """Raised when a source table was replaced, rather than appended to, after a stream started reading it."""

    def __init__(self, table: Table):
        super().__init__(
            f"{table.name} no longer continues what this target has read of it. Take a new target."
        )


def open_stream(tables: Tables, table: Table, store: Store, batches: int) -> DataFrame:
    """Read a table as a stream of about `batches` micro-batches, or more if `BATCH_BYTES_SETTING` requires it.

    Directories in any format and the outputs of other jobs are read in place, and the next run picks up new files.
    A single file or a DataFrame can't span micro-batches, so it is replayed from a copy in the store, to which
    each run appends any new rows. Raises `SourceReplacedError` if the table has been replaced or is missing rows
    that were already replayed.
    """
    spark = store.spark
    file_format, paths = _resolve_source_paths(tables, table, store, batches)
    total_bytes = sum(get_total_bytes(spark, path) for path in paths)
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
    parent = commonprefix(paths).rpartition("/")[0]
    relative_paths = [path.removeprefix(f"{parent}/") for path in paths]
    pattern = f"{parent}/{{{','.join(relative_paths)}}}" if len(paths) > 1 else paths[0]
    # By default Spark ignores a file that is more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=min(ceil(total_bytes / batches) + 1, max_bytes),
        maxFileAge="36500d",
    )
    if file_format != "csv":
        return (
            reader.schema(table.ddl)
            .option("mode", "FAILFAST")
            .load(pattern, file_format)
        )
    # Take the schema from the CSV header; a file with a different header fails the read.
    schema = (
        spark.read.options(**CSV_OPTIONS).csv(paths).schema
        if total_bytes
        else table.ddl
    )
    return apply_defaults(
        reader.schema(schema)
        .options(**CSV_OPTIONS, enforceSchema="false")
        .csv(pattern),
        table,
    )


def read_transaction_stream(tables: Tables, store: Store, batches: int) -> DataFrame:
    """Read bookings and statement lines as separate streams and union them in the common transaction schema."""
    readers = {
        table.name: partial(open_stream, tables, table, store, batches)
        for table in (BOOKINGS, LINES)
    }
    return union_transactions(*run_concurrently(store.spark, readers).values())


def run_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available data with `write_batch(batch_df, batch_number)`, then stop.

    Progress is checkpointed in the store under `name`, so the next call resumes from there. An interrupted batch
    is retried with the same rows and batch number. If there is no new data, `write_batch` receives an empty
    batch 0 so that its output tables exist.
    """
    empty_df = store.spark.createDataFrame([], stream.schema).filter("false")
    written_batch_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to the caller's session, because a stateful stream's session has AQE disabled.
        write_batch(empty_df.union(batch_df), batch_id + 1)
        written_batch_ids.append(batch_id)

    (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder}/_progress/{name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not written_batch_ids:
        write_batch(empty_df, 0)


def _resolve_source_paths(
    tables: Tables, table: Table, store: Store, num_files: int
) -> tuple[str, list[str]]:
    replay_table = f"{table.name}_replay"
    if not (store.has(replay_table) or tables.is_given(table.name)):
        file_format, paths = tables.locate(table.name)
        if len(paths) > 1 or is_folder(store.spark, paths[0]):
            source_uris = (
                to_absolute_uri(store.spark, path)
                for path in (paths[0], *filter(is_patch, paths))
            )
            _validate_source_unchanged(store, table, " ".join(source_uris))
            return file_format, paths

    _validate_source_unchanged(store, table, replay_table)
    df = tables.reopened()[table.name].select(*table.columns)
    if not store.has(replay_table):
        store.publish(
            replay_table,
            df.write.format("parquet").option(
                "maxRecordsPerFile", ceil(df.count() / num_files)
            ),
        )
    elif not store.read(replay_table).exceptAll(df).isEmpty():
        raise SourceReplacedError(table)
    elif not (new_rows := df.exceptAll(store.read(replay_table))).isEmpty():
        store.append(replay_table, new_rows)
    return "parquet", store.paths(replay_table)


def _validate_source_unchanged(store: Store, table: Table, location: str) -> None:
    """Record the source location, raising `SourceReplacedError` if it differs from that of an earlier run.

    Spark tracks files by path, so it would reprocess the same rows in a different location as new data.
    """
    marker_dir = f"{store.folder}/_origins/{table.name}"
    fingerprint = hashlib.sha256(location.encode()).hexdigest()
    if any(
        not path.endswith(fingerprint)
        for path in glob_paths(store.spark, f"{marker_dir}/*")
    ):
        raise SourceReplacedError(table)
    fs, marker_path = get_file_system(store.spark, f"{marker_dir}/{fingerprint}")
    fs.createNewFile(marker_path)
