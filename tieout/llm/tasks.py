"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tieout
from tieout.llm.corpus import text_or_empty

SLICE_BYTES = 4 << 20


def sanitised_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, passing it about `slice_bytes` of complete texts per call."""

    def compute_batch(texts):
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts, slice_bytes)]
        )

    _register_pickle_by_value()
    return F.arrow_udf(compute_batch, result_type)(sanitised_text())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through `func`, which yields lists of arrays matching `schema_ddl`."""
    schema, arrow_schema = _parse_schemas(df.sparkSession, schema_ddl)

    def compute_partition(batches):
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    _register_pickle_by_value()
    return df.mapInArrow(compute_partition, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Cogroup two DataFrames by `keys` and apply `func` to each group present on both sides.

    Groups must be small. `func` returns a list of arrays matching `schema_ddl`.
    """
    schema, arrow_schema = _parse_schemas(left_df.sparkSession, schema_ddl)

    def compute_group(left_table, right_table):
        if not (len(left_table) and len(right_table)):
            return arrow_schema.empty_table()
        return pa.table(list(func(left_table, right_table)), schema=arrow_schema)

    _register_pickle_by_value()
    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(compute_group, schema)
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast `args` and return a getter that lazily creates and caches `factory(*args)` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance():
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_instance


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `slice_bytes` of `text` each."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], slice_bytes):
            yield batch[row_slice]


def slice_texts(texts: pa.Array, slice_bytes: int) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous slices that each total less than `target_size`, excluding their last item."""
    split_points = (
        np.flatnonzero(np.diff(sizes_to_bounds(sizes)[:-1] // target_size)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def sizes_to_bounds(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _parse_schemas(
    spark: SparkSession, schema_ddl: str
) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(schema_ddl)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return schema, to_arrow_schema(schema, prefers_large_types=use_large_types)


def _register_pickle_by_value() -> None:
    """Serialize this package's code with each task, so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(tieout)
