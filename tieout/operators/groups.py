"""Skew-aware window calculations over groups of any size.

A window processes each group in a single task. That works for most groups, but one account, placeholder reference
or currency can account for a third of a table. `SkewAwareGroups` detects these hot keys first, applies a regular
window to the other rows and distributes the hot rows across the cluster. Both paths produce the same values, so
hot key detection affects only performance.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.joins import join_aggregate
from tieout.session import get_shuffle_partitions, get_max_task_rows
from tieout.sources.scratch import materialize

_SAMPLES_PER_HOT_GROUP = 100


@dataclass(frozen=True)
class SkewAwareGroups:
    """Grouping columns, plus the hashes of the hot keys that have too many rows for one task.

    An instance built from a table is also valid for any subset of it, so hot keys can be detected with a cheap
    scan and reused for rows that are expensive to compute.
    """

    keys: tuple[str, ...]
    hot: tuple[int, ...]
    hashed_keys: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> SkewAwareGroups:
        return cls.of_each(rows, [keys])[0]

    @classmethod
    def of_each(
        cls, rows: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list[SkewAwareGroups]:
        """Detect hot keys for several groupings by estimating their group sizes in a single scan.

        A key is hot if its row count exceeds both `get_max_task_rows` and half an average shuffle partition. A
        grouping therefore has at most two hot keys per shuffle partition, regardless of table size.
        """
        threshold = get_max_task_rows(rows.sparkSession)
        max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / threshold)
        # The trailing constant adds a grouping with all rows in one group, whose count is the sample size.
        hash_exprs = ", ".join(
            [*(f"xxhash64({', '.join(keys)})" for keys in key_sets), "0L"]
        )
        largest_groups = (
            rows.sample(fraction, seed=0)
            .selectExpr(f"posexplode(array({hash_exprs})) AS (key_set, key_hash)")
            .groupBy("key_set", "key_hash")
            .agg(F.expr("count(*) AS size"))
            .filter(f"size >= {threshold * fraction}")
            .orderBy(F.desc("size"))
            .take(max_hot_keys * len(key_sets) + 1)
        )
        hot_groups = [
            group
            for group in largest_groups
            if group.size * max_hot_keys >= largest_groups[0].size
        ]
        return [
            cls(
                tuple(keys),
                tuple(group.key_hash for group in hot_groups if group.key_set == index),
                tuple(keys),
            )
            for index, keys in enumerate(key_sets)
        ]

    def finer(
        self, rows: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list[SkewAwareGroups]:
        """Like `of_each`, for supersets of these keys. Skips the scan if this grouping has no hot keys."""
        return (
            self.of_each(rows, key_sets)
            if self.hot
            else [SkewAwareGroups(tuple(keys), (), tuple(keys)) for keys in key_sets]
        )

    def split_by(self, *extra_keys: str) -> SkewAwareGroups:
        """Add grouping columns without rescanning. Every subgroup of a hot group is treated as hot."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def separately(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, SkewAwareGroups], DataFrame],
    ) -> DataFrame:
        """Apply a multi-window transform to hot and regular groups separately, so regular groups shuffle only once."""
        if not self.hot:
            return transform(rows, self)
        regular_df, hot_df = self._split(rows)
        return transform(regular_df, replace(self, hot=())).unionByName(
            transform(hot_df.drop("_group"), self)
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive input if there are hot keys, since splitting them off reads the input again."""
        return materialize(rows) if self.hot else rows

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the grouping keys unless there are hot keys, so windows over finer groups share one shuffle."""
        return rows if self.hot else rows.repartition(*self.keys)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates computed over each row's entire group."""
        group_window = Window.partitionBy(*self.keys)
        window_exprs = {
            name: aggregate.over(group_window) for name, aggregate in aggregates.items()
        }
        if not self.hot:
            return rows.withColumns(window_exprs)
        regular_df, hot_df = self._split(rows)
        hot_totals_df = hot_df.groupBy("_group").agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        # Hot keys are few enough to broadcast, but `split_by` can divide them into any number of subgroups.
        if self.keys == self.hashed_keys:
            hot_df = hot_df.join(F.broadcast(hot_totals_df), "_group")
        else:
            hot_df = join_aggregate(hot_df, hot_totals_df, ["_group"])
        return regular_df.withColumns(window_exprs).unionByName(hot_df.drop("_group"))

    def with_position(
        self, rows: DataFrame, order_by: Sequence[str], output_col: str = "position"
    ) -> DataFrame:
        """Add a 1-based row number within each group, in ascending order."""
        return self.with_running(rows, order_by, {output_col: F.lit(1)})

    def with_running(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        sums: Mapping[str, Column],
        previous: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and lagged values within each group, in ascending order. Their inputs must not be null.

        `sums` are cumulative and include the current row; `previous` values come from the preceding row.
        """
        previous = previous or {}
        if not self.hot:
            return _with_running_values(rows, self.keys, order_by, sums, previous)
        regular_df, hot_df = self._split(rows)
        regular_df = _with_running_values(
            regular_df, self.keys, order_by, sums, previous
        )
        hot_df = _with_running_values_sliced(
            hot_df, self.keys, order_by, sums, previous
        )
        return regular_df.union(
            hot_df.select(
                *(F.col(field.name).cast(field.dataType) for field in regular_df.schema)
            )
        )

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_hot = F.xxhash64(*self.hashed_keys).isin(*self.hot)
        return rows.filter(~is_hot), rows.filter(is_hot).withColumn(
            "_group", F.struct(*self.keys)
        )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col` if given.

    Spark applies the group limit in each task before the shuffle, so a hot group never lands whole in one partition.
    """
    ranked_df = rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_df = ranked_df.filter(f"_rank <= {n}")
    return (
        top_df.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_df.drop("_rank")
    )


def _with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in sums.items()}
        | {name: F.lag(value).over(ordered_window) for name, value in previous.items()}
    )


def _with_running_values_sliced(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Range-partition hot groups into slices, compute running values per slice, then apply carry-over from earlier slices."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    range_partitioned_df = rows.repartitionByRange(num_partitions, *keys, *order_by)
    # Range boundaries are nondeterministic across evaluations, so materialize the slices before using them twice.
    sliced_df = materialize(
        range_partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    slice_totals_df = sliced_df.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            F.max_by(value, F.struct(*order_by)).alias(name)
            for name, value in previous.items()
        ),
    )
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    # At most one group spans each slice boundary, so this has fewer rows than there are partitions.
    carry_over_df = slice_totals_df.select(
        "_group",
        "_slice",
        (F.row_number().over(slice_window) > 1).alias("_continues"),
        *(
            (F.sum(name).over(slice_window) - F.col(name)).alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.lag(name).over(slice_window).alias(f"_carried_{name}")
            for name in previous
        ),
    ).filter("_continues")
    # Hash partitioning on the slice id would put several slices in one task and leave other tasks idle.
    per_slice_df = _with_running_values(
        sliced_df.repartitionById(num_partitions, "_slice"),
        ["_slice", *keys],
        order_by,
        sums,
        previous,
    )
    return per_slice_df.join(
        F.broadcast(carry_over_df), ["_group", "_slice"], "left"
    ).withColumns(
        {name: F.expr(f"{name} + coalesce(_carried_{name}, 0)") for name in sums}
        | {name: F.coalesce(name, f"_carried_{name}") for name in previous}
    )
