"""Salted joins that distribute hot keys across tasks, regardless of the session's adaptive execution settings.

Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows are nearly identical.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.session import get_shuffle_partitions, get_max_task_rows

BROADCAST_BYTES_SETTING = "spark.tieout.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
# Upper bound on a Parquet file's per-column metadata overhead, which applies even to files with few rows.
_FOOTER_BYTES_PER_FIELD = 1 << 10


@dataclass(frozen=True)
class HotKeys:
    """Join key columns and a mapping from each hot key's hash to its number of salt buckets."""

    keys: tuple[str, ...]
    ways: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_weight: int = 1) -> HotKeys:
        """Detect hot keys by row count. Use `row_weight` to scale the count for wide or expensive-to-join rows."""
        sizes_df = df.groupBy(*keys).agg((F.count("*") * row_weight).alias("_size"))
        return cls.of_sizes(sizes_df, keys, "_size")

    @classmethod
    def of_sizes(cls, sizes_df: DataFrame, keys: Sequence[str], size: str) -> HotKeys:
        """Detect hot keys from one row per key with its size. A key is hot if it exceeds `get_max_task_rows`.

        Only the largest keys are collected, two per shuffle partition, since no other key can fill half a partition.
        """
        max_rows = get_max_task_rows(sizes_df.sparkSession)
        num_partitions = get_shuffle_partitions(sizes_df.sparkSession)
        hot_keys_df = sizes_df.filter(F.col(size) > max_rows).select(
            F.xxhash64(*keys), size
        )
        top_keys = hot_keys_df.orderBy(F.desc(size)).take(2 * num_partitions)
        return cls(
            tuple(keys),
            {
                key_hash: min(math.ceil(row_count / max_rows), num_partitions)
                for key_hash, row_count in top_keys
            },
        )

    def join(
        self,
        df: DataFrame,
        other_df: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, left_semi or left_anti join. Key types must match on both sides.

        Hot-key rows in `df` are salted by the hash of `salt_by`, and those in `other_df` are replicated per salt value.
        """
        if not self.ways:
            return df.join(other_df, list(self.keys), how)
        key_hash = F.xxhash64(*self.keys)
        buckets_by_hash = F.expr(
            f"map({', '.join(f'{hot_hash}L, {count}' for hot_hash, count in self.ways.items())})"
        )
        num_buckets = F.when(
            key_hash.isin(*self.ways), buckets_by_hash[key_hash]
        ).otherwise(1)
        salted_df = df.withColumn("_share", F.pmod(F.hash(salt_by), num_buckets))
        replicated_df = other_df.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_share"], how).drop("_share")


def join_salted(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Detect the hot keys of `df`, which costs an extra scan, and join using `HotKeys.join`."""
    return HotKeys.of(df, keys).join(df, other_df, salt_by, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a stored lookup table: broadcast it if its measured size is within the threshold, else use `join_salted`."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if (
        _estimate_scan_bytes(lookup_df) <= threshold
        and (lookup_df.agg(F.sum(row_bytes())).first()[0] or 0) <= threshold
    ):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(df, lookup_df, keys, salt_by, how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def row_bytes() -> Column:
    """Return a conservatively high estimate of a row's size in bytes."""
    return F.octet_length(F.to_json(F.struct("*")))


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate a plain file scan's data size, to rule out large tables without reading them. Other plans return 0."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() != "LogicalRelation":
        return 0
    num_files = len(df._jdf.inputFiles())
    num_fields = df.schema.simpleString().count(":")
    return max(
        int(str(plan.stats().sizeInBytes()))
        - num_files * num_fields * _FOOTER_BYTES_PER_FIELD,
        0,
    )
