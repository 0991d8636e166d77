"""Helpers for comparing job output with DuckDB query results on the same files."""

from collections import Counter
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tieout.schema import TABLES


def expected_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job's expected output, or None if it has none."""
    module_name = f"{job.__module__.rpartition('.')[0]}.expected_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_query(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, as scalars for a single column or tuples for multiple columns."""
    selected_df = df.select(*columns) if columns else df
    return [row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(_comparable, actual))
    expected_counts = Counter(map(_comparable, expected))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert (
        not missing and not extra
    ), f"Missing {len(missing)}: {missing[:3]}. Surplus {len(extra)}: {extra[:3]}."


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(df.collect(), expected.fetchall())


def _comparable(row: tuple) -> tuple:
    return tuple(
        float(f"{round(value, 9):.7g}") if isinstance(value, float) else value
        for value in row
    )
