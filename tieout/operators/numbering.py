"""Global consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.session import get_shuffle_partitions
from tieout.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the upper bits.
_INDEX_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort the rows and prepend a column of consecutive row numbers beginning at `start`.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    ordinal = F.monotonically_increasing_id()
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumn("_ordinal", ordinal)
    )
    partition_expr = f"shiftright(_ordinal, {_INDEX_BITS})"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[CAST({partition_expr} AS int)]"
    index_expr = f"_ordinal & {2**_INDEX_BITS - 1}"
    return sorted_df.selectExpr(
        f"{offset_expr} + ({index_expr}) AS {output_col}", "* EXCEPT (_ordinal)"
    )


def get_next_free_id(df: DataFrame, key: str) -> int:
    """Return the smallest positive id greater than every existing id."""
    return max(df.agg(F.max(key)).first()[0] or 0, 0) + 1


def assign_ids(
    df: DataFrame, key: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Keep existing ids and generate missing ones, from `start` or the next free id, whichever is greater."""
    if key not in df.columns:
        return with_row_numbers(df, order_by, key, start)
    has_id = F.col(key).isNotNull()
    generated_df = with_row_numbers(
        df.filter(~has_id).drop(key),
        order_by,
        key,
        max(start, get_next_free_id(df, key)),
    )
    return df.filter(has_id).unionByName(generated_df)
