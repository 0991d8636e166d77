import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward, rows
from tieout.session import TASK_ROWS_SETTING, build_session

# Query planning and codegen dominate test time, so the session is tuned for those rather than for throughput.
_SMALL_QUERY_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        **_SMALL_QUERY_SPARK_CONF,
    }
    # Retry failed tasks once to mimic cluster behaviour.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return rows.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture
def tables_of(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes rows, keyed by table name, to a new directory.

    Unspecified tables get the default master data or are left empty.
    """
    return lambda **tables: rows.write_tables(
        tmp_path_factory.mktemp("tables"), {**rows.master_data(), **tables}
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(configure) -> None:
    """Lower the hot key threshold to 12 rows so that small tables exercise the skew handling meant for large ones."""
    configure(TASK_ROWS_SETTING, 12)
