import pytest

from tests.support.compare import values
from tests.support.rows import extract_rows
from tieout import dashboard
from tieout.plans.exports import refresh_dashboard_from_files
from tieout.reports.layouts import (
    AGED_FILE,
    EXTRACTS,
    MATCHED_FILE,
    MONTHLY_FILE,
    OPEN_FILE,
)
from tieout.sources.store import Store


@pytest.fixture
def deliveries(tables_of) -> str:
    return tables_of(
        report_extracts=[
            *extract_rows(
                1,
                OPEN_FILE,
                "break_type,Priority,status",
                "A,High,",
                "A,Low,OPEN",
                ",High,OPEN",
                "B,High,",
            ),
            *extract_rows(
                2, OPEN_FILE, "exception_code,notes", ',"no code, no priority"'
            ),
            *extract_rows(
                1,
                AGED_FILE,
                "age_bucket,priority",
                "old,High",
                "new,High",
                "new,High",
                "old,Low",
            ),
        ]
    )


def test_filters_are_applied_sequentially(spark, deliveries):
    filtered_df = dashboard.extract_filter_open_breaks(spark, deliveries)
    assert sorted(values(filtered_df, "export_id", "line_no")) == [
        (1, 1),
        (1, 4),
        (2, 1),
    ]


def test_empty_selection_keeps_only_exports_with_no_values_in_filter_column(
    spark, deliveries
):
    assert values(
        dashboard.extract_filter_open_breaks(spark, deliveries, codes=[]), "export_id"
    ) == [2]


def test_charts_apply_filters_and_sort_by_count_descending(spark, deliveries):
    counts_df = dashboard.extract_aged_by_bucket(spark, deliveries, priorities=["High"])
    assert values(counts_df) == [(1, "new", 2), (1, "old", 1)]


def test_conform_prefers_first_alias_and_last_duplicate_column(spark, tables_of):
    records = extract_rows(
        1,
        OPEN_FILE,
        "  ",
        "status,\tBREAK_STATUS\xa0,notes,Notes",
        "OPEN,,first, last ",
        "OPEN,x",
    )
    conformed_df = dashboard.extract_conform(
        spark, tables_of(report_extracts=records)
    ).orderBy("line_no")
    assert values(conformed_df, "break_status", "notes") == [
        (None, "last"),
        ("x", None),
    ]


def test_header_is_applied_to_every_chunk_of_large_file(spark, tables_of):
    records = extract_rows(
        1, OPEN_FILE, "priority", "high_priority", " p1 ", "Medium", '""'
    )
    for record, line_no in zip(
        records, (-(2**31), -1, 20_000, 1_000_000, 2**31 - 1), strict=True
    ):
        record["line_no"] = line_no
    assert values(
        dashboard.extract_kpis(spark, tables_of(report_extracts=records))
    ) == [(1, 4, 0, 2, 0, 0)]


def test_missing_and_empty_files_produce_empty_tables_and_log_warnings(
    spark, tmp_path, target, caplog
):
    (tmp_path / OPEN_FILE).write_text(
        'Break_Type , priority_level\n reference_mismatch,URGENT\n"two\nlines",Low\n'
    )
    (tmp_path / MONTHLY_FILE).write_text(
        "month,matched_count,Mismatch_Count\n2026-02-01,4,1\nnever,5,1\n"
    )
    (tmp_path / AGED_FILE).touch()
    store = Store(spark, target)
    kpis_df = refresh_dashboard_from_files(
        store, {name: str(tmp_path / name) for name in EXTRACTS}
    )
    assert values(kpis_df) == [(2, 0, 1, 1, 0, 2)]
    assert {
        name for name in EXTRACTS if f"{name} is missing or empty" in caplog.text
    } == {AGED_FILE, MATCHED_FILE}
    assert values(store.read("result_mix_by_month")) == [
        ("2026-02", 4, None, None, None)
    ]
    assert values(store.read("open_breaks_by_type")) == [
        ("reference_mismatch", 1),
        ("two\nlines", 1),
    ]
    assert values(store.read("aged_by_bucket")) == []
