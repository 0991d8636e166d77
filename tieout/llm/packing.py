"""Pack small entries into arrays, one row per bucket, to shuffle billions of them without per-row overhead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.tasks import to_list_array
from tieout.session import get_max_task_rows, compute_partition_count

# A packed entry is much cheaper than a row, so a bucket holds this multiple of the usual per-task row limit.
_ENTRIES_PER_TASK_ROW = 10
_BUCKETS_PER_TASK = 8


def get_entries_per_bucket(spark: SparkSession) -> int:
    return _ENTRIES_PER_TASK_ROW * get_max_task_rows(spark)


def build_packed_schema(*field_names: str) -> str:
    """Build the DDL schema for packed rows whose entries have the given 64-bit fields."""
    return ", ".join(["bucket int", *(f"{name} array<long>" for name in field_names)])


def pack_into_buckets(
    key_hashes: np.ndarray, num_buckets: int, *fields: np.ndarray
) -> tuple:
    """Hash-partition entries by `key_hashes` and pack their fields into one row per non-empty bucket."""
    bucket_ids = (key_hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    non_empty_buckets, bounds = find_runs(bucket_ids[order])
    return non_empty_buckets, *(
        to_list_array(field[order].view(np.int64), bounds) for field in fields
    )


def repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition packed rows so that each partition holds a few buckets, sorted by bucket."""
    num_partitions = min(
        num_buckets,
        compute_partition_count(df.sparkSession, num_buckets, _BUCKETS_PER_TASK),
    )
    return df.repartitionById(
        num_partitions, F.col("bucket") % num_partitions
    ).sortWithinPartitions("bucket")


def iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the flattened field arrays of each bucket. The packed rows must be sorted by bucket."""
    for bucket_rows in iter_key_groups(batches, "bucket"):
        yield tuple(
            pc.list_flatten(field).to_numpy() for field in bucket_rows.columns[1:]
        )


def iter_key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per value of the numeric `key` column. The rows must be sorted by that column."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_runs(batch[key].to_numpy())[1])
    )
    for _, key_chunks in groupby(chunks, key=lambda chunk: chunk[key][0].as_py()):
        yield pa.Table.from_batches(key_chunks)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the boundary offsets of their runs."""
    starts = np.flatnonzero(mark_run_starts(sorted_values))
    return sorted_values[starts], np.append(starts, len(sorted_values))
