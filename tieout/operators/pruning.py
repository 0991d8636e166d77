"""Data skipping for sorted Parquet tables, based on the join keys of a smaller table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tieout.operators.bitmaps import Bitmap, is_integer_key, estimate_bitmap_words
from tieout.operators.frames import union_all
from tieout.operators.skew import get_broadcast_threshold, row_bytes

_CELL_BITS = 13
_MAX_RANGES = 128
_ID_BYTES = 32
_RUN_BITS = 13
_MAX_OVERLAP = 4
_HASH_BOUNDS = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class KeySet:
    """A set of key values used to filter much larger tables.

    If the first column is an integer, the `nearby` predicate lets scans skip pages outside its values. A small set of
    ids needs only that predicate. Otherwise `keys` is broadcast, or `bitmap` if the keys exceed the broadcast threshold.
    """

    columns: list[str]
    nearby: Column
    keys: DataFrame | None = None
    bitmap: Bitmap | None = None

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> KeySet:
        """Build a key set from `df`, which should be cheap to rescan. Keys containing a null are excluded."""
        keys_df = df.select(*columns).dropna()
        leading_col = columns[0]
        is_integer = isinstance(keys_df.schema[leading_col].dataType, IntegralType)
        if not (sample := keys_df.take(_MAX_RANGES + 1)):
            return cls(keys_df.columns, F.lit(False))
        if is_integer_key(keys_df) and len(sample) <= _MAX_RANGES:
            return cls(
                keys_df.columns,
                F.expr(
                    _build_balanced_or(
                        [
                            f"{leading_col} = {value}L"
                            for (value,) in sorted(set(sample))
                        ]
                    )
                ),
            )
        size_expr = F.sum(F.lit(_ID_BYTES) if is_integer_key(keys_df) else row_bytes())
        size_bytes, num_words, low, high = keys_df.agg(
            size_expr,
            estimate_bitmap_words(keys_df),
            F.min(leading_col),
            F.max(leading_col),
        ).first()
        range_filter = (
            _build_range_filter(keys_df, leading_col, low, high)
            if is_integer
            else F.lit(True)
        )
        bitmap = (
            Bitmap.of(keys_df, num_words)
            if size_bytes > get_broadcast_threshold(df.sparkSession)
            else None
        )
        return cls(keys_df.columns, range_filter, keys_df, bitmap)

    def skipping_by(self, column: str) -> KeySet:
        """Add a range filter on `column`, for tables sorted by it within each value of the first key column.

        The column must be a 64-bit hash, so its bounds are known without an aggregation.
        """
        if self.keys is None:
            return self
        return replace(
            self,
            nearby=self.nearby & _build_range_filter(self.keys, column, *_HASH_BOUNDS),
        )

    @property
    def can_mark(self) -> bool:
        """Whether the key is a single column and exact membership can be tested without a shuffle."""
        return len(self.columns) == 1 and (self.bitmap is None or self.bitmap.is_exact)

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a flag column that is true only for rows whose key is in the set. Requires `can_mark`."""
        if self.bitmap:
            return self.bitmap.marked(df, output_col)
        has_key = (
            self.nearby
            if self.keys is None
            else F.col(self.columns[0]).isin(F.broadcast(self.keys))
        )
        return df.withColumn(output_col, has_key)

    def within(self, df: DataFrame) -> DataFrame:
        pruned_df = df.filter(self.nearby)
        if self.bitmap:
            return self.bitmap.within(pruned_df)
        return pruned_df if self.keys is None else self._join(pruned_df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return union_all(self.parts_outside(df))

    def parts_outside(self, df: DataFrame) -> list[DataFrame]:
        """Return the rows whose key is not in the set. The first part is not shuffled, so it preserves row order."""
        if self.bitmap:
            return self.bitmap.parts_outside(df)
        return [
            (
                df.filter(~self.nearby.eqNullSafe(True))
                if self.keys is None
                else self._join(df, "left_anti")
            )
        ]

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(self.keys), self.columns, how).select(*df.columns)


def cluster_by(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort the rows so that each output file and page covers a narrow range of values."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def is_clustered(df: DataFrame, column: str) -> bool:
    """Return whether 90% of consecutive row blocks span nearly as narrow a range of a numeric column as if sorted.

    A table with only a few blocks is never considered clustered, since it is cheap to sort.
    """
    block_id = F.shiftright(F.monotonically_increasing_id(), _RUN_BITS).alias("run")
    values_df = df.select(block_id, F.col(column).cast("double").alias("value"))
    bounds_df = values_df.groupBy("run").agg(
        F.expr("min(value) AS low"), F.expr("max(value) AS high")
    )
    has_low_overlap = f"count(*) * percentile_approx(high - low, 0.9) <= {_MAX_OVERLAP} * (max(high) - min(low))"
    return bool(
        bounds_df.agg(
            F.expr(f"count(*) > {2 * _MAX_OVERLAP} AND {has_low_overlap}")
        ).first()[0]
    )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of an integer column in `df`, with few false positives.

    The predicate is a bounded number of ranges, split at the widest gaps. Parquet skips the pages outside them.
    """
    return _build_range_filter(
        df, column, *df.agg(F.min(column), F.max(column)).first()
    )


def _build_range_filter(
    df: DataFrame, column: str, low: int | None, high: int | None
) -> Column:
    if low is None:
        return F.lit(False)
    bucket = F.shiftright(column, max((high - low).bit_length() - _CELL_BITS, 0))
    bounds = sorted(
        row[1:]
        for row in df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda index: bounds[index - 1][1] - bounds[index][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(bounds)]
    ranges = [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]
    # Fall back to a single range when selectivity is too poor to justify evaluating many.
    if 2 * sum(upper - lower for lower, upper in ranges) > high - low:
        ranges = [(low, high)]
    return F.expr(
        _build_balanced_or(
            [
                f"{column} >= {lower}L AND {column} <= {upper}L"
                for lower, upper in ranges
            ]
        )
    )


def _build_balanced_or(conditions: list[str]) -> str:
    """Combine the conditions with OR as a balanced tree, to limit recursion depth when it is traversed."""
    mid = len(conditions) // 2
    return (
        f"({_build_balanced_or(conditions[:mid])}) OR ({_build_balanced_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )
