"""Sequential per-group processing for order-dependent logic, such as greedy algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

import tieout

_OUTPUT_BATCH_ROWS = 10_000


def walk_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    walk: Callable[[Iterator], Iterable[tuple]],
    output: str,
) -> DataFrame:
    """Apply `walk` to each group, passing its rows as a sorted iterator of named tuples.

    `walk` yields tuples matching the DDL schema `output`; the result has the keys followed by those columns. Unlike
    `applyInPandas`, this has no per-group overhead, which matters with millions of small groups. Each group runs
    in a single task, so callers should pass counts or ranges, not raw transactions. Values must not be null.
    """
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(output)]
    )
    column_names, num_keys = schema.names, len(keys)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (row for batch in batches for row in batch.itertuples(index=False))
        groups = groupby(records, key=lambda row: row[:num_keys])
        results = ((*key, *result) for key, group in groups for result in walk(group))
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pd.DataFrame(chunk, columns=column_names)

    # Pickle the package by value so that it does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(tieout)
    keys_first_df = rows.select(
        *keys, *(name for name in rows.columns if name not in keys)
    )
    sorted_df = keys_first_df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInPandas(process_partition, schema)
