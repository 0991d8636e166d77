"""Test the multi-day break lifecycle (resolve, reopen, close), including interrupted jobs and reruns."""

from decimal import Decimal

import pytest

from tests.support import rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_sql,
    values,
)
from tests.support.rows import (
    BASE_DATE,
    EXCEPTION_TYPE_ID_BY_CODE,
    adjustment,
    booking,
    day,
    line,
    result,
    staged,
)
from tests.support.stops import stopped_after_writing
from tieout import analytics, matching, plans, quality, reports
from tieout.plans.close import SupersededCloseError
from tieout.schema import BOOKINGS, RESULTS, RUNS
from tieout.sources.store import Store
from tieout.sources.tables import Tables
from tieout.transactions import PAIR_ID_COLUMNS


def collect_stored_results(spark, target: str, *columns: str) -> list:
    return values(Tables(spark, target).results.orderBy(RESULTS.key), *columns)


@pytest.mark.parametrize(
    ("only_run", "expected"),
    [
        (1, [(1, 1, None, "UNMATCHED_INTERNAL"), (2, None, 9, "UNMATCHED_EXTERNAL")]),
        (2, [(1, 1, 9, "DATE_MISMATCH")]),
    ],
)
def test_replacing_one_run_leaves_each_transaction_in_one_result(
    spark, tables_of, target, only_run, expected
):
    runs = [rows.run(1, day(0), day(9)), rows.run(2, day(10), day(19))]
    initial_data = {
        "reconciliation_runs": runs,
        "external_transactions": [line(9, on=day(10))],
    }
    matching.reconciliation_run(spark, tables_of(**initial_data), target)
    updated_source = tables_of(
        **initial_data, internal_transactions=[booking(1, on=day(9))]
    )
    for _ in range(2):
        results = matching.reconciliation_run(
            spark, updated_source, target, only_run=only_run
        )
        assert_same_rows(
            values(results, RUNS.key, *PAIR_ID_COLUMNS, "exception_code"), expected
        )


def test_older_close_never_overwrites_newer_close(spark, tables_of, target):
    before = tables_of(internal_transactions=[booking(1)])
    after = tables_of(
        internal_transactions=[booking(1)], external_transactions=[line(1)]
    )
    plans.period_close(spark, before, target, day(20))
    plans.period_close(spark, after, target, day(21))
    assert values(
        plans.period_close(spark, before, target, day(20)), "unmatched_count"
    ) == [1]
    with pytest.raises(SupersededCloseError):
        plans.period_close(spark, after, target, day(20))
    with pytest.raises(SupersededCloseError):
        plans.break_lifecycle(spark, before, target, day(19))
    assert collect_stored_results(spark, target, "match_status") == ["MATCHED"]
    assert values(Store(spark, target).read("monthly_summary"), "matched_count") == [1]
    assert not Store(spark, target).has(BOOKINGS.name)


def test_close_preserves_earlier_merges_and_notes_and_recomputes_on_new_input(
    spark, tables_of, target, tmp_path
):
    breaks = [
        result(key, "UNMATCHED_INTERNAL", key, None, notes=f"note {key}")
        for key in (1, 2)
    ]
    data = {
        "internal_transactions": [booking(1, "A", 1), booking(2, "B")],
        "reconciliation_results": breaks,
    }
    matching.apply_adjustments(
        spark, tables_of(**data, manual_adjustments=[adjustment(1, 1)]), target, day(20)
    )
    source = rows.write_tables(tmp_path / "source", {**rows.master_data(), **data})
    plans.period_close(spark, source, target, day(20))
    assert collect_stored_results(spark, target, "break_status", "notes") == [
        ("RESOLVED", "note 1"),
        ("OPEN", "note 2"),
    ]

    rows.write_file(
        tmp_path / "source" / "external_transactions.parquet",
        "external_transactions",
        [line(1, "B")],
    )
    assert values(
        plans.period_close(spark, source, target, day(20)), "matched_count"
    ) == [1]
    assert collect_stored_results(spark, target, "break_status", "notes") == [
        ("RESOLVED", "note 1"),
        ("NOT_APPLICABLE", None),
    ]


def test_difference_overflowing_result_precision_is_reported(spark, tables_of, target):
    max_amount = Decimal("9999999999999999.99")
    source = tables_of(
        internal_transactions=[booking(1, "R", max_amount)],
        external_transactions=[line(1, "R", -1)],
    )
    plans.period_close(spark, source, target)
    assert values(Store(spark, target).read("wide_differences")) == [
        (1, 1, 1, max_amount + 1)
    ]


def test_resolved_breaks_are_excluded_from_worklist_and_included_in_statistics(
    spark, tables_of, target
):
    source = tables_of(
        internal_transactions=[
            booking(1, "A"),
            booking(2, "B", 90),
            booking(3, "C", 90),
        ],
        external_transactions=[line(2, "B"), line(3, "C")],
        staged_internal_transactions=staged(
            booking(2, "B"), booking(2, "B", -1), booking(3, "C"), booking(3, "C", 95)
        ),
        staged_external_transactions=staged(
            line(1, "A"), line(None), line(4, account_id=99)
        ),
        reconciliation_results=[
            result(
                1,
                "UNMATCHED_INTERNAL",
                1,
                None,
                break_status="ESCALATED",
                notes="chased",
            ),
            result(2, "AMOUNT_MISMATCH", 2, 2, break_open_date=day(9)),
            result(3, "AMOUNT_MISMATCH", 3, 3),
        ],
    )
    merged = matching.resolve_breaks(spark, source, target, day(4)).orderBy(RESULTS.key)
    assert values(
        merged,
        *PAIR_ID_COLUMNS,
        "break_status",
        "break_resolved_date",
        "notes",
        "resolution",
    ) == [
        (1, 1, "RESOLVED", day(4), "chased", "ARRIVED"),
        (2, 2, "RESOLVED", day(9), None, "CORRECTED"),
        (3, 3, "OPEN", None, None, None),
    ]
    after_first_run = collect_stored_results(spark, target)
    matching.resolve_breaks(spark, source, target, day(30))
    assert collect_stored_results(spark, target) == after_first_run

    tables = Tables(spark, target, source)
    assert values(reports.open_breaks(spark, tables), RESULTS.key) == [3]
    assert sorted(values(analytics.resolution_times(spark, tables), "max_days")) == [
        0,
        4,
    ]
    issues = dict(quality.result_logic_summary(spark, tables).collect())
    assert (
        issues["resolved_or_closed_break_missing_resolved_date"]
        == issues["resolved_date_before_open_date"]
        == 0
    )
    reasons = values(
        Store(spark, target).read("staged_external_transactions_quarantine"), "reasons"
    )
    assert sorted(reasons) == [
        "account_id: UNKNOWN",
        "external_transaction_id: MISSING",
    ]


def test_lifecycle_carries_forward_latest_notes_and_is_idempotent(
    spark, tables_of, target
):
    notes = {1: "first", 2: "second", 3: " "}
    source = tables_of(
        internal_transactions=[booking(1, "A", 1), booking(2, "B")],
        staged_external_transactions=staged(line(2, "B"), line(3, "C", 3)),
        reconciliation_results=[
            *(
                result(key, "UNMATCHED_INTERNAL", 1, None, notes=text)
                for key, text in notes.items()
            ),
            result(4, "UNMATCHED_INTERNAL", 2, None),
        ],
    )
    for table in (BOOKINGS.name, "adjusted", "replaced_results", RESULTS.name):
        with stopped_after_writing(table):
            plans.break_lifecycle(spark, source, target, day(20))
    expected = [
        (
            1,
            None,
            "AGED_OPEN_BREAK",
            1,
            "UNMATCHED",
            "OPEN",
            BASE_DATE,
            20,
            3,
            2,
            "second",
        ),
        (
            None,
            3,
            "UNMATCHED_EXTERNAL",
            1,
            "UNMATCHED",
            "OPEN",
            day(16),
            4,
            0,
            None,
            None,
        ),
    ]
    assert_same_rows(
        plans.break_lifecycle(spark, source, target, day(20)).collect(), expected
    )
    store = Store(spark, target)
    assert [len(store.labels(name)) for name in (BOOKINGS.name, RESULTS.name)] == [1, 1]
    assert sorted(values(store.read("replaced_results"), RESULTS.key)) == [1, 2, 3]
    assert collect_stored_results(spark, target, *PAIR_ID_COLUMNS, "break_status")[
        0
    ] == (2, 2, "RESOLVED")
    assert store.read("open_breaks_worklist").count() == 2


def test_changed_matches_are_reopened_exactly_once_across_restarts(
    spark, tables_of, target
):
    changes = [
        {"amount": "90", "settlement_date": str(day(2))},
        {"settlement_date": str(day(-1))},
        {"currency_code": "EUR"},
        {"matching_reference": "other"},
        {"direction": "OUT"},
        {"transaction_status": "CANCELLED"},
    ]
    keys = range(len(changes))
    source = tables_of(
        internal_transactions=[booking(key) for key in keys],
        external_transactions=[line(key) for key in keys],
        reconciliation_results=[result(key, "MATCHED", key, key) for key in keys],
        ledger_feed=[
            rows.message(10 + key, key, rows.payload(**changes[key])) for key in keys
        ],
    )
    for table in ("reopened_breaks", RESULTS.name, BOOKINGS.name):
        with stopped_after_writing(table):
            matching.reopen_changed_matches(spark, source, target)
    reopened = matching.reopen_changed_matches(spark, source, target)
    assert sorted(values(reopened.drop("break_status", "break_open_date"))) == [
        (0, "AMOUNT_MISMATCH", 0, 0, 10, "amount,settlement_date", -10, 2),
        (1, "DATE_MISMATCH", 1, 1, 11, "settlement_date", 0, 1),
        (2, "CURRENCY_MISMATCH", 2, 2, 12, "currency_code", 0, 0),
        (3, "REFERENCE_MISMATCH", 3, 3, 13, "matching_reference", 0, 0),
        (4, "UNMATCHED_EXTERNAL", None, 4, 14, "direction", None, None),
        (4, "UNMATCHED_INTERNAL", 4, None, 14, "direction", None, None),
    ]
    assert_matches_sql(reopened, source, expected_sql(matching.reopen_changed_matches))
    codes = ["MATCHED", *values(reopened, "exception_code")]
    assert sorted(collect_stored_results(spark, target, "exception_type_id")) == sorted(
        EXCEPTION_TYPE_ID_BY_CODE[code] for code in codes
    )
    assert sorted(
        values(Store(spark, target).read("overturned_results"), RESULTS.key)
    ) == [0, 1, 2, 3, 4]


def test_subsequent_close_does_not_rewrite_settled_result_files(
    spark, tables_of, target
):
    bookings, lines = (
        [make_row(1, "A", 1), make_row(2, "B", 2)] for make_row in (booking, line)
    )
    plans.period_close(
        spark,
        tables_of(internal_transactions=bookings, external_transactions=lines[:1]),
        target,
    )
    settled, _ = collect_stored_results(
        spark, target, "match_status", "_metadata.file_path"
    )
    plans.period_close(
        spark,
        tables_of(internal_transactions=bookings, external_transactions=lines),
        target,
    )
    first, second = collect_stored_results(
        spark, target, "match_status", "_metadata.file_path"
    )
    assert first == settled and second[0] == "MATCHED"


@pytest.mark.parametrize(
    "job",
    [matching.apply_adjustments, matching.flag_aged_breaks, matching.resolve_breaks],
)
def test_merge_rewrites_only_the_affected_file(
    spark, tables_of, target, configure, job
):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    source = tables_of(
        internal_transactions=[booking(2)],
        staged_external_transactions=staged(line(2)),
        manual_adjustments=[adjustment(1, 2)],
        reconciliation_results=[
            result(1, "MATCHED", 1, 1),
            result(2, "UNMATCHED_INTERNAL", 2, None),
            result(3, "AMOUNT_MISMATCH", 3, 3),
        ],
    )
    store = Store(spark, target)
    columns_with_path = ("*", "_metadata.file_path")
    store.replace(RESULTS.name, Tables(spark, source).results)
    before = collect_stored_results(spark, target, *columns_with_path)
    job(spark, source, target)
    after = collect_stored_results(spark, target, *columns_with_path)
    assert after[::2] == before[::2] and after[1][:-1] != before[1][:-1]

    rerun_df = job(spark, source, target)
    assert (
        not any(values(rerun_df, rerun_df.columns[-1]))
        and len(store.labels(RESULTS.name)) == 2
    )
