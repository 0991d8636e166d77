"""Parquet folders kept in buckets of a key, so that a join on that key does not shuffle them.

Spark knows of buckets only through its catalog. An external table stands there just while a folder is being written
or opened. The lasting record is the folder's name, which ends with the number of buckets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tieout.schema import Table
from tieout.sources.files import get_file_system


def bucket_label(buckets: int) -> str:
    return f"buckets.{buckets}"


def parse_bucket_count(folder: str) -> int | None:
    """The number of buckets that a folder's name states, if it states any."""
    found = re.search(r"-buckets\.(\d+)$", folder)
    return int(found[1]) if found else None


def save_buckets(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """What `writer.save(folder)` does, for a writer with buckets."""
    # The catalog would look for a relative path in the warehouse.
    system, path = get_file_system(spark, folder)
    with _temporary_external_table(spark) as name:
        writer.saveAsTable(name, path=system.makeQualified(path).toString())


def read_buckets(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    layout = f"CLUSTERED BY ({table.key}) SORTED BY ({table.key}) INTO {parse_bucket_count(folder)} BUCKETS"
    with _temporary_external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {layout} LOCATION {{folder}}",
            folder=folder,
        )
        return spark.table(name)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """A new name for an external table. Dropping it at the end leaves its files, and DataFrames still read them."""
    name = f"tieout_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
