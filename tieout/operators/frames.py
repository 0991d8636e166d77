"""Helpers for unioning DataFrames and counting rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_rows_by_table(
    dfs: Mapping[str, DataFrame], label: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    tagged_df = union_all(
        df.select(F.lit(index).alias("table")) for index, df in enumerate(dfs.values())
    )
    return count_rows_by_condition(
        tagged_df,
        {name: F.col("table") == index for index, name in enumerate(dfs)},
        label,
        count_col,
    )


def count_rows_by_condition(
    df: DataFrame, conditions: Mapping[str, Column], label: str, count_col: str
) -> DataFrame:
    """Count the matching rows in a single scan and return one row per condition, including zero counts."""
    counts_df = df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts_df.unpivot([], None, label, count_col)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )
