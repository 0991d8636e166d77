"""Joins that avoid partition skew from hot or null join keys.

Neither forces a broadcast: Spark broadcasts a side that is small enough and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle,
    and an aggregate on the join key would reuse its existing partitioning. Adding the key's hash as an extra join
    key forces the aggregate to be reshuffled, which lets Spark split a hot key's rows across many tasks.
    """
    key_hash = F.xxhash64(*keys)
    hashed_df, hashed_agg_df = (
        side.withColumn("_key_hash", key_hash) for side in (df, agg_df)
    )
    return hashed_df.join(hashed_agg_df, ["_key_hash", *keys], how).drop("_key_hash")


def join_nullable_key(
    df: DataFrame, parent_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on a foreign key that is often null.

    All nulls hash to one partition, so rows with a null key are distributed by their own id column, `spread_by`.
    """
    join_key = F.coalesce(key, F.col(spread_by).cast(df.schema[key].dataType))
    join_condition = (join_key == F.col("_parent_key")) & F.col(key).isNotNull()
    return df.join(
        parent_df.withColumnRenamed(key, "_parent_key"), join_condition, "left"
    ).drop("_parent_key")
