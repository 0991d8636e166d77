from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support.plans import intermediate_frames
from tieout.operators.skew import BROADCAST_BYTES_SETTING


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def no_broadcasts(configure, tiny_tasks) -> None:
    """Disable broadcast joins so that small tables exercise the join strategies meant for large, skewed tables."""
    configure(BROADCAST_BYTES_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def steps(spark) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is checkpointed or written during the test."""
    captured_dfs = []
    with intermediate_frames(type(spark.range(0)), captured_dfs):
        yield captured_dfs
