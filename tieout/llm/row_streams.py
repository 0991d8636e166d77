"""Stream a partition's rows as tuples through a Python function, for sequential work such as hash chaining."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

from pyspark.sql import DataFrame

from tieout.llm.tasks import map_batches

_ROW_BATCH_SIZE = 10_000


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `partition_fn` to each partition's rows in order. It must yield tuples matching the DDL `schema`."""

    def process_batches(batches):
        input_rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for output_rows in batched(partition_fn(input_rows), _ROW_BATCH_SIZE):
            yield [list(column) for column in zip(*output_rows, strict=True)]

    return map_batches(df, process_batches, schema)
