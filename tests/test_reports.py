"""Test report behavior that the SQL comparison does not cover: sort order, parameters and output files."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import worked_example
from tests.support.compare import assert_same_rows, expected_sql, run_query, values
from tests.support.rows import booking
from tests.support.worked_example import feb
from tieout import plans, reports
from tieout.catalog import JOBS
from tieout.reports.layouts import (
    AGED_FILE,
    EXTRACTS,
    MATCHED_FILE,
    MONTHLY_FILE,
    OPEN_FILE,
)
from tieout.schema import RESULTS
from tieout.sources.store import Store


@pytest.fixture
def many_files(configure) -> None:
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def list_part_files(store: Store, table_name: str) -> list[Path]:
    (folder,) = store.paths(table_name)
    return sorted(Path(urlparse(folder).path).glob("part-*"))


def read_written_rows(store: Store, table_name: str) -> list[dict]:
    return [
        row
        for path in list_part_files(store, table_name)
        for row in pq.read_table(path).to_pylist()
    ]


def first_column(row: dict):
    return next(iter(row.values()))


def test_reports_are_overwritten_and_sorted(
    spark, tables_of, awkward_tables, target, many_files
):
    plans.analysis_report_pack(spark, tables_of(**worked_example.tables()), target)
    names = values(
        plans.analysis_report_pack(spark, awkward_tables, target), "report_name"
    )
    priority_rank = {"High": 0, "Medium": 1, "Low": 2}
    sort_keys = {
        "duplicate_internal_groups": lambda row: (
            -row["duplicate_count"],
            row["transaction_reference"],
        ),
        "duplicate_external_groups": lambda row: (
            -row["duplicate_count"],
            row["external_reference"],
        ),
        "exception_summary": lambda row: (
            priority_rank.get(row["exception_priority"], 3),
            -row["exception_count"],
        ),
        "run_accuracy": lambda row: row["run_date"],
    }
    assert len(names) == 13
    for name in names:
        written = read_written_rows(Store(spark, target), name)
        assert written == sorted(written, key=sort_keys.get(name, first_column)), name
        assert_same_rows(
            (tuple(row.values()) for row in written),
            run_query(awkward_tables, expected_sql(JOBS[name])),
        )


def test_validation_report_is_sorted(spark, awkward_tables, target, many_files):
    plans.validation_suite(spark, awkward_tables, target)
    store = Store(spark, target)
    assert len(store.names()) == 10
    for name in store.names():
        written = read_written_rows(store, name)
        assert written and written == sorted(
            written, key=lambda row: row.get("transaction_id", first_column(row))
        )


def test_extracts_are_plain_csv(spark, tables_of, target):
    source = tables_of(
        **worked_example.changed(
            (RESULTS.name, 10, {"notes": ' said "no", é\\\nagain '})
        )
    )
    plans.export_report_extracts(spark, tables_of(), target)
    plans.export_report_extracts(spark, source, target)
    texts = {
        name: path.read_text("utf-8")
        for name in EXTRACTS
        for path in list_part_files(Store(spark, target), name)
    }
    assert texts[MONTHLY_FILE].endswith(
        "_pct\n2025-01-01,13,2,3,4,4,8,3,15.38\n2025-02-01,1,1,0,0,0,0,0,100.00\n"
    )
    assert texts[OPEN_FILE].startswith(
        "reconciliation_result_id,run_date,exception_code,exception_name,exception_priority,match_status,break_status,"
        "break_open_date,days_open,fund_code,account_number,internal_reference,external_reference,reference_status,"
        "internal_amount,external_amount,notes\n"
        "10,2025-01-31,AGED_OPEN_BREAK,Aged_open_break,High,UNMATCHED,OPEN,2025-01-06,539,F1,A1,TXN-2025-0008,,"
        'INTERNAL_ONLY,45000.00,," said ""no"", é\\\nagain "\n'
    )
    records = {
        name: list(csv.reader(text.splitlines(keepends=True)))
        for name, text in texts.items()
    }
    assert {name: len(rows[0]) for name, rows in records.items()} == dict(
        zip(EXTRACTS, (17, 19, 15, 9), strict=True)
    )
    assert [fields[0] for fields in records[AGED_FILE][1:]] == [
        "10",
        "3",
        "7",
        "8",
        "9",
        "11",
        "12",
        "14",
    ]
    assert [fields[0] for fields in records[MATCHED_FILE][1:]] == ["1", "2", "13"]


def test_republishing_replaces_views(spark, tables_of):
    source = tables_of(**worked_example.tables())
    reports.publish_reporting_views(spark, source)
    reports.publish_reporting_views(spark, source, as_of=feb(5))
    aged_df = spark.sql(
        "SELECT days_open, fund_name FROM vw_aged_exceptions JOIN funds USING (fund_code)"
    )
    assert values(aged_df) == [(30, "Fund 1")]


def test_aging_threshold_is_configurable(spark, tables_of):
    aged_df = reports.aged_exceptions(
        spark, tables_of(**worked_example.tables()), as_of=feb(20), threshold_days=20
    )
    assert values(
        aged_df, RESULTS.key, "aging_threshold_days", "days_over_aging_threshold"
    ) == [(10, 20, 25)]


def test_duplicate_ids_are_sorted_numerically(spark, tables_of):
    source = tables_of(
        internal_transactions=[
            booking(key) for key in (10, 2**40, 9, -3, 70_000, -70_000)
        ]
    )
    ids = values(
        reports.duplicate_internal_groups(spark, source), "internal_transaction_ids"
    )
    assert ids == [f"-70000, -3, 9, 10, 70000, {2**40}"]
