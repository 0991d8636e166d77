"""Intermediate data. It lives in the cluster's shared checkpoint folder, so it outlasts any executor."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Sequence
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.files import get_file_system

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the session names for checkpoints.

    Only a session that runs in a single process may go without one. It gets a new temporary folder, which is
    removed when the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", context.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        folder = _get_temporary_folder()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/tieout-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and cut their lineage. Partitions and the order within them are kept."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute the rows once into Parquet. Unlike a checkpoint it is compressed, and readers prune and filter it."""
    return ScratchStore(rows.sparkSession).stage(rows, partition_by)


class ScratchStore:
    """A new folder for staged tables. Used in a `with` block, it removes them again when the block ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._numbers = count()

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        rows.write.partitionBy(*partition_by).parquet(path)
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        return stored.select(*rows.columns) if partition_by else stored

    def __enter__(self) -> ScratchStore:
        return self

    def __exit__(self, *error) -> None:
        system, own_folder = get_file_system(self._spark, self._folder)
        system.delete(own_folder, True)


def _get_temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tieout-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
