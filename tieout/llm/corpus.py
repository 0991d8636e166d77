"""Corpus table readers and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.sources.files import get_file_signatures, compute_fingerprint

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(_table_path(folder, name))


def fingerprint_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Return a short fingerprint that changes whenever the files of any of the tables change."""
    return compute_fingerprint(
        [
            get_file_signatures(
                read_table(spark, folder, name), [_table_path(folder, name)]
            )
            for name in names
        ]
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def wrap_rows_in_struct(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct next to the derived columns, to avoid column name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in derived_cols.items()),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Catalyst would otherwise inline it into the lambdas of array functions and evaluate it once per element.
    """
    return F.transform(F.array(value), func)[0]


def _table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"
