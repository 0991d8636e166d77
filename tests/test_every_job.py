"""Test every job against its reference SQL on sample tables, edge-case tables with hot keys, and empty tables."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import rows
from tests.support.compare import assert_matches_sql, expected_sql
from tests.support.plans import intermediate_frames, plan_of, find_unscalable_operators
from tieout import streaming
from tieout.catalog import JOBS
from tieout.session import TASK_ROWS_SETTING

JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]


class JobVerifier:
    """Run jobs on one source and compare their output with the reference SQL.

    Small jobs leave cores idle, so several run concurrently.
    """

    def __init__(self, spark: SparkSession, source: str, job_names: Iterable[str]):
        self._spark, self._source = spark, source
        with ThreadPoolExecutor(1) as stream_pool, ThreadPoolExecutor(4) as batch_pool:
            self._runs = {
                name: (stream_pool if name in streaming.__all__ else batch_pool).submit(
                    self._run, name
                )
                for name in job_names
            }

    def checked_result(self, name: str) -> DataFrame:
        """Return the job's output, re-raising any error from the job or its SQL comparison."""
        return self._runs[name].result()

    def _run(self, name: str) -> DataFrame:
        result_df = JOBS[name](self._spark, self._source)
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result_df, self._source, expected_sql(JOBS[name]))
        return result_df


@pytest.fixture(scope="module")
def steps() -> list[DataFrame]:
    """Return a shared list that collects the intermediate DataFrames the jobs checkpoint or write."""
    return []


@pytest.fixture(scope="module")
def on_sample(spark, data_dir, steps) -> JobVerifier:
    with intermediate_frames(type(spark.range(0)), steps):
        return JobVerifier(spark, str(data_dir / "sf0.01"), JOBS)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_tables) -> JobVerifier:
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "12")
    return JobVerifier(session, awkward_tables, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory) -> JobVerifier:
    return JobVerifier(
        spark, rows.write_tables(tmp_path_factory.mktemp("empty"), {}), JOBS
    )


@pytest.mark.parametrize("name", JOBS)
def test_sample_tables(on_sample, name):
    assert find_unscalable_operators(on_sample.checked_result(name)) == []


def test_intermediate_plans_have_no_unscalable_operators(on_sample, steps):
    assert (
        steps and [plan_of(df) for df in steps if find_unscalable_operators(df)] == []
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_edge_case_tables_with_hot_keys(on_awkward, name):
    assert find_unscalable_operators(on_awkward.checked_result(name)) == []


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty, name):
    result_df = on_empty.checked_result(name)
    assert name in JOBS_WITH_SQL or result_df.collect() == []
