"""The Spark session: its settings, and a way to run independent actions side by side."""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

TASK_ROWS_SETTING = "spark.tieout.taskRows"
_DEFAULT_TASK_ROWS = 200_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Foreign-key joins leave it to adaptive execution to split the partition of a hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark drops a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The intake streams remember every id, which is too much for the default state store's heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A close or a micro-batch generates hundreds of classes. These let the next one find them already compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive execution prints the whole plan for its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def warn_if_skew_join_disabled(spark: SparkSession) -> None:
    """Warn if a caller's own session lacks the adaptive settings that foreign-key joins rely on."""
    adaptive = (
        setting
        for setting in RECOMMENDED_SETTINGS
        if setting.startswith("spark.sql.adaptive.")
    )
    if lacking := [
        setting for setting in adaptive if spark.conf.get(setting).lower() != "true"
    ]:
        warnings.warn(
            f"A hot key may end up in one task unless you turn on {', '.join(lacking)}.",
            stacklevel=2,
        )


def get_max_task_rows(spark: SparkSession) -> int:
    """The number of rows up to which a group is not worth splitting over several tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(spark: SparkSession, size: int, per_task: int) -> int:
    """The number of shuffle partitions, or more if those would each get over `per_task` of a measured `size`."""
    return max(get_shuffle_partitions(spark), math.ceil(size / per_task))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark drops an action's shuffle files when it ends, not at some later garbage collection."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions at once, so that small ones fill the cores a large one leaves idle."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        running = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in running.items()}
