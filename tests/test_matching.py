from datetime import date, timedelta
from unittest.mock import patch

import pytest

from tests.support import awkward, rows, worked_example
from tests.support.compare import assert_matches_sql, assert_same_rows, values
from tests.support.rows import (
    BASE_DATE,
    EXCEPTION_TYPE_ID_BY_CODE,
    adjustment,
    booking,
    day,
    line,
    result,
)
from tests.support.stops import stopped_after_writing
from tieout import matching, plans
from tieout.matching.expected_sql import MATCH_TRANSACTIONS, RUN_RESULTS_WITHOUT_IDS
from tieout.matching.rules import MATCH_RULES, MatchRule, match
from tieout.matching.run import (
    RUN_RESULTS,
    IncompleteRunError,
    read_run_results,
    validate_completeness,
)
from tieout.plans.expected_sql import PERIOD_CLOSE
from tieout.schema import BOOKINGS, LINES, RESULTS, RUNS
from tieout.sources.store import Store
from tieout.sources.tables import Tables
from tieout.transactions import PAIR_ID_COLUMNS, REFERENCE_KEY, get_all_transactions

# Each case holds bookings, lines and the expected outcomes as (booking id, line id, exception code).
CASES = {
    "amount and date both differ": (
        [booking(1)],
        [line(1, amount=99, on=day(1))],
        [(1, 1, "AMOUNT_MISMATCH")],
    ),
    "only the direction differs": (
        [booking(1)],
        [line(1, direction="OUT")],
        [(1, None, "UNMATCHED_INTERNAL"), (None, 1, "UNMATCHED_EXTERNAL")],
    ),
    "blank references identify nothing": (
        [booking(1, ""), booking(2, " ", 7)],
        [line(1, ""), line(2, "", 7)],
        [
            (1, None, "UNMATCHED_INTERNAL"),
            (None, 1, "UNMATCHED_EXTERNAL"),
            (2, 2, "REFERENCE_MISMATCH"),
        ],
    ),
    "the same line on two statements": (
        [booking(1)],
        [line(1), line(2, statement_reference="S2")],
        [(1, 1, "MATCHED"), (None, 2, "UNMATCHED_EXTERNAL")],
    ),
    "an earlier rule takes the line": (
        [booking(1, amount=50), booking(2)],
        [line(1)],
        [(2, 1, "MATCHED"), (1, None, "UNMATCHED_INTERNAL")],
    ),
    "competitors pair in order of amount": (
        [booking(1, amount=90), booking(2, amount=10)],
        [line(1, amount=9), line(2, amount=89)],
        [(1, 2, "AMOUNT_MISMATCH"), (2, 1, "AMOUNT_MISMATCH")],
    ),
    "copies on both sides": (
        [booking(1), booking(2)],
        [line(1), line(2), line(3)],
        [
            *((key, 1, "DUPLICATE_INTERNAL") for key in (1, 2)),
            *((1, key, "DUPLICATE_EXTERNAL") for key in (1, 2, 3)),
        ],
    ),
}


def test_matching_agrees_with_hand_computed_cases(spark, tables_of):
    # All cases run in one job, isolated by giving each its own account and id range.
    bookings, lines, expected = [], [], []
    for account, (case_bookings, case_lines, outcomes) in enumerate(CASES.values()):
        offset = 10 * account
        bookings += [
            row | {"account_id": account, BOOKINGS.key: offset + row[BOOKINGS.key]}
            for row in case_bookings
        ]
        lines += [
            row | {"account_id": account, LINES.key: offset + row[LINES.key]}
            for row in case_lines
        ]
        expected += [
            (booking_id and offset + booking_id, line_id and offset + line_id, code)
            for booking_id, line_id, code in outcomes
        ]
    source = tables_of(internal_transactions=bookings, external_transactions=lines)
    assert_same_rows(
        values(
            matching.match_transactions(spark, source),
            *PAIR_ID_COLUMNS,
            "exception_code",
        ),
        expected,
    )


def test_partitioning_does_not_change_the_outcomes(spark, tmp_path):
    source = rows.write_tables(tmp_path, awkward.tables(seed=2))
    tables = Tables(spark, source)
    repartitioned = tables.replacing(
        **{name: tables[name].repartition(7) for name in (BOOKINGS.name, LINES.name)}
    )
    assert_matches_sql(
        matching.match_transactions(spark, repartitioned), source, MATCH_TRANSACTIONS
    )


def test_rules_can_be_added_and_reordered(spark, tables_of):
    source = tables_of(
        internal_transactions=[booking(1, "A"), booking(2, "B", 5)],
        external_transactions=[
            line(1, "other"),
            line(2, "A"),
            line(3, "B", 5, direction="OUT"),
        ],
    )
    rules = [
        MATCH_RULES[-1],
        MatchRule("REVERSED", REFERENCE_KEY, differs="direction"),
        MATCH_RULES[0],
    ]
    assert_same_rows(
        values(
            match(get_all_transactions(Tables(spark, source)), rules),
            *PAIR_ID_COLUMNS,
            "exception_code",
        ),
        [
            (1, 1, "REFERENCE_MISMATCH"),
            (2, 3, "REVERSED"),
            (None, 2, "UNMATCHED_EXTERNAL"),
        ],
    )


def test_results_are_partitioned_by_run_and_assigned_new_ids(
    spark, awkward_tables, target
):
    results = matching.reconciliation_run(spark, awkward_tables, target)
    assert_matches_sql(
        results.drop(RESULTS.key), awkward_tables, RUN_RESULTS_WITHOUT_IDS
    )
    ids = values(results, RESULTS.key)
    assert len(set(ids)) == len(ids) and not set(ids) & set(
        values(Tables(spark, awkward_tables).results, RESULTS.key)
    )

    store = Store(spark, target)
    run_partition = spark.read.parquet(f"{store.paths(RUN_RESULTS)[0]}/{RUNS.key}=3")
    assert run_partition.count() == results.filter(f"{RUNS.key} = 3").count() > 0
    without_run = results.filter(f"{RUNS.key} IS NULL").collect()
    assert without_run
    assert_same_rows(store.read("outcomes_without_run").collect(), without_run)


def test_restart_is_idempotent_and_single_run_can_be_replaced(spark, tables_of, target):
    runs = [rows.run(1, day(0), day(9)), rows.run(2, day(10), day(19))]
    before = [booking(1, "A"), booking(2, "B", on=day(10))]
    source = tables_of(reconciliation_runs=runs, internal_transactions=before)
    with stopped_after_writing(RUN_RESULTS):
        matching.reconciliation_run(spark, source, target)
    columns = (RESULTS.key, RUNS.key, BOOKINGS.key)
    assert sorted(
        values(matching.reconciliation_run(spark, source, target), *columns)
    ) == [(1, 1, 1), (2, 2, 2)]

    after = [*before, booking(3, "C"), booking(4, "D", on=day(10))]
    matching.reconciliation_run(
        spark,
        tables_of(reconciliation_runs=runs, internal_transactions=after),
        target,
        only_run=1,
    )
    stored = sorted(values(read_run_results(Store(spark, target)), *columns))
    assert stored == [(2, 2, 2), (3, 1, 1), (4, 1, 3), (5, 2, 4)]


def test_completeness_check_rejects_results_missing_a_transaction(spark, tables_of):
    open_break = result(1, "UNMATCHED_INTERNAL", 1, None)
    source = tables_of(
        internal_transactions=[booking(1)],
        external_transactions=[line(1)],
        reconciliation_results=[open_break],
    )
    tables = Tables(spark, source)
    with pytest.raises(IncompleteRunError, match="1 outstanding"):
        validate_completeness(tables.results, tables)


def test_adjustments_apply_up_to_the_as_of_date_and_only_once(spark, tables_of, target):
    source = tables_of(
        reconciliation_results=[
            result(key, "DATE_MISMATCH", key, key, notes="kept") for key in (1, 2)
        ],
        manual_adjustments=[
            adjustment(1, 1, day(1), "TIMING_DIFFERENCE_CONFIRMED"),
            adjustment(2, 1, day(3)),
            adjustment(3, 2, day(-1)),
            adjustment(4, 2, day(3)),
        ],
    )
    matching.apply_adjustments(spark, source, target, as_of=day(2))
    columns = (RESULTS.key, "break_status", "break_resolved_date", "notes")
    closed_row = (1, "CLOSED_AS_TIMING", day(1), "kept")
    assert sorted(values(Tables(spark, target).results, *columns)) == [
        closed_row,
        (2, "OPEN", None, "kept"),
    ]
    matching.apply_adjustments(spark, source, target, as_of=day(3))
    assert sorted(values(Tables(spark, target).results, *columns)) == [
        closed_row,
        (2, "RESOLVED", day(3), "kept"),
    ]


def test_late_arrival_clears_all_breaks_of_one_transaction(spark, tables_of):
    booking_by_result = {1: 1, 2: 1, 3: 2}
    source = tables_of(
        internal_transactions=[booking(1), booking(2)],
        external_transactions=[line(5)],
        reconciliation_results=[
            result(key, "UNMATCHED_INTERNAL", booking_id, None)
            for key, booking_id in booking_by_result.items()
        ],
    )
    cleared = matching.clear_arrived_breaks(spark, source, as_of=day(4))
    assert sorted(values(cleared)) == [
        (key, 1, 5, "EXTERNAL", BASE_DATE, "RESOLVED", day(4)) for key in (1, 2)
    ]


def test_flag_aged_breaks_relabels_each_break_once(spark, tables_of, target):
    breaks = [
        result(age, "UNMATCHED_EXTERNAL", None, age, break_open_date=day(-age))
        for age in (2, 3)
    ]
    source = tables_of(reconciliation_results=breaks)
    assert values(
        matching.flag_aged_breaks(spark, source, target, BASE_DATE, threshold_days=2),
        RESULTS.key,
    ) == [3]
    types = dict(
        values(Tables(spark, target).results, RESULTS.key, "exception_type_id")
    )
    assert types == {
        2: EXCEPTION_TYPE_ID_BY_CODE["UNMATCHED_EXTERNAL"],
        3: EXCEPTION_TYPE_ID_BY_CODE["AGED_OPEN_BREAK"],
    }
    assert values(
        matching.flag_aged_breaks(spark, source, target, day(1), threshold_days=2),
        RESULTS.key,
    ) == [2]


def test_flag_aged_breaks_handles_missing_exception_type(spark, tables_of):
    source = tables_of(
        exception_types=[],
        reconciliation_results=[result(1, "UNMATCHED_EXTERNAL", None, 1)],
    )
    aged = matching.flag_aged_breaks(spark, source, as_of=day(6))
    assert values(aged) == [
        (1, None, "AGED_OPEN_BREAK", None, None, "OPEN", BASE_DATE, 6)
    ]


def test_close_resumes_after_interruption_at_any_stage(spark, awkward_tables, target):
    for stage in ("adjusted", "reconciled"):
        with stopped_after_writing(stage):
            plans.period_close(spark, awkward_tables, target)
    with patch(
        "tieout.plans.close.reconcile", side_effect=AssertionError("matched twice")
    ):
        with stopped_after_writing(RESULTS.name):
            plans.period_close(spark, awkward_tables, target)
        summary = plans.period_close(spark, awkward_tables, target)
    assert_matches_sql(summary, awkward_tables, PERIOD_CLOSE)

    store = Store(spark, target)
    ids = values(store.read(RESULTS.name), RESULTS.key) + values(
        store.read("replaced_results"), RESULTS.key
    )
    assert len(set(ids)) == len(ids) and set(ids) > set(
        values(Tables(spark, awkward_tables).results, RESULTS.key)
    )
    assert store.read("result_logic_summary").count() == 13


def test_close_builds_on_previous_close(spark, tables_of, target):
    source = tables_of(**worked_example.tables())
    first_day = date(2025, 3, 1)
    first = plans.period_close(spark, source, target, first_day).collect()
    second = plans.period_close(
        spark, Tables(spark, target, source), target, first_day + timedelta(days=1)
    )
    assert_same_rows(second.collect(), first)
    store = Store(spark, target)
    assert values(
        store.read("replaced_results").groupBy("replaced_on").count(), "count"
    ) == [8, 8]
    assert set(values(store.read("result_logic_summary"), "issue_count")) == {0}
