"""Test that jobs avoid redundant scans of large tables, even with duplicate keys, nulls and other edge cases."""

from decimal import Decimal

import pytest

from tests.support import rows
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_sql,
    values,
)
from tests.support.plans import counting_scans, plan_of
from tests.support.rows import booking, day, line, result, staged
from tieout import plans, quality
from tieout.catalog import JOBS
from tieout.matching.corrections import resolve_open_breaks
from tieout.matching.overturns import filter_results_by_transactions
from tieout.operators.frames import count_rows_by_table
from tieout.operators.pruning import KeySet
from tieout.operators.skew import BROADCAST_BYTES_SETTING
from tieout.plans.close import report_wide_differences
from tieout.plans.open_items import OPEN_ITEMS, OPEN_ITEMS_BY_CASH
from tieout.schema import BOOKINGS, LINES, RESULTS
from tieout.sources.scratch import stage
from tieout.sources.store import Store
from tieout.sources.tables import Tables
from tieout.transactions import PAIR_ID_COLUMNS, get_all_transactions, outstanding


def test_incremental_close_looks_up_transactions_once_and_keeps_duplicate_and_null_ids(
    spark, tables_of, target
):
    duplicates = [booking(2, "B", 2), booking(2, "C", 3)]
    source = tables_of(
        internal_transactions=[booking(1, "A", 1), *duplicates, booking(None, "D", 4)],
        external_transactions=[line(1, "A", 1), line(1, "A", 1), line(5, None, 5)],
        reconciliation_results=[result(1, "MATCHED", 1, 1)],
        staged_internal_transactions=staged(booking(1, "A", 9), duplicates[1]),
        staged_external_transactions=staged(line(6, "E", 6)),
    )
    plans.period_close(spark, source, target)
    with counting_scans(spark) as scans:
        plans.incremental_close(spark, source, target)

    store = Store(spark, target)
    tables = Tables(spark, target)
    expected_df = outstanding(get_all_transactions(tables), tables.results)
    assert_same_rows(
        store.read(OPEN_ITEMS).select(*expected_df.columns).collect(),
        expected_df.collect(),
    )
    expected_keys = [
        *(("INTERNAL", key) for key in (1, 2, None)),
        *(("EXTERNAL", key) for key in (1, 1, 5, 6)),
    ]
    assert_same_rows(
        values(store.read(OPEN_ITEMS_BY_CASH), "side", "transaction_id"), expected_keys
    )
    # The first incremental load scans to list open items, find replaced rows, check ordering, copy, and look up rows.
    assert max(scans[BOOKINGS.name], scans[LINES.name]) <= 5
    assert scans[RESULTS.name] <= 10


@pytest.mark.parametrize(
    ("count", "limit", "most_scans"),
    [(0, 99_000, 0), (9, 99_000, 1), (200, 99_000, 1), (200, 800, 1), (200, -1, 3)],
)
def test_filtering_results_by_either_transaction_id_limits_scans(
    spark, target, configure, count, limit, most_scans
):
    configure(BROADCAST_BYTES_SETTING, limit)
    pairs = [
        (booking_id, line_id)
        for booking_id in (None, 1, 1, 150, 999)
        for line_id in (None, -2, -150, 1)
    ]
    results = Store(spark, target).replace(
        RESULTS.name, spark.createDataFrame(pairs, list(PAIR_ID_COLUMNS))
    )
    ids = stage(
        spark.range(2 * count)
        .selectExpr("id div 2", "-id div 2")
        .toDF(*PAIR_ID_COLUMNS)
    )
    with counting_scans(spark) as scans:
        actual = values(
            filter_results_by_transactions(
                results, *(KeySet.of(ids, [key]) for key in PAIR_ID_COLUMNS)
            )
        )
    assert_same_rows(
        actual,
        [
            pair
            for pair in pairs
            if pair[0] in range(count) or pair[1] in range(0, -count, -1)
        ],
    )
    assert scans[RESULTS.name] <= most_scans


@pytest.mark.parametrize(("limit", "most_scans"), [(99_000, 1), (16, 4)])
def test_reading_settled_ids_for_both_sides_limits_scans(
    spark, tables_of, configure, limit, most_scans
):
    configure(BROADCAST_BYTES_SETTING, limit)
    settled = [
        result(1, "MATCHED", 1, 2),
        result(1, "MATCHED", 1, 2),
        result(2, "MATCHED", -(2**63), None),
    ]
    unsettled = [
        result(3, "AMOUNT_MISMATCH", 2, 1),
        result(4, "MATCHED", 3, 3, break_status=None),
    ]
    source = tables_of(
        internal_transactions=[booking(key) for key in (None, -(2**63), 1, 1, 2, 2, 3)],
        external_transactions=[line(key) for key in (None, 1, 2)],
        reconciliation_results=[*settled, *unsettled],
    )
    tables = Tables(spark, source)
    with counting_scans(spark) as scans:
        actual = values(
            outstanding(get_all_transactions(tables), tables.results),
            "side",
            "transaction_id",
        )
    assert_same_rows(
        actual,
        [
            *(("INTERNAL", key) for key in (None, 2, 2, 3)),
            ("EXTERNAL", None),
            ("EXTERNAL", 1),
        ],
    )
    assert scans[RESULTS.name] <= most_scans


def test_result_logic_summary_scans_results_once(spark, awkward_tables):
    job = quality.result_logic_summary
    with counting_scans(spark) as scans:
        assert_matches_sql(
            job(spark, awkward_tables), awkward_tables, expected_sql(job)
        )
    assert scans[RESULTS.name] == 1


def test_new_ids_start_after_max_id_including_settled_results(spark, tables_of, target):
    source = tables_of(
        internal_transactions=[booking(1)],
        reconciliation_results=[
            result(3, "UNMATCHED_INTERNAL", 1, None),
            result(70, "MATCHED", 2, 2),
        ],
        manual_adjustments=[rows.adjustment(1, 50)],
    )
    plans.period_close(spark, source, target)
    assert sorted(values(Tables(spark, target).results, RESULTS.key)) == [70, 71]


def test_reports_only_differences_that_overflow_amount_precision(spark, target):
    max_amount = Decimal("9999999999999999.99")
    cent = Decimal("0.01")
    amounts = [None, max_amount, -max_amount, max_amount + cent, -max_amount - cent]
    schema = f"{RESULTS.key} long, {PAIR_ID_COLUMNS[0]} long, {PAIR_ID_COLUMNS[1]} long, amount_difference decimal(19,2)"
    results_df = stage(
        spark.createDataFrame(
            [(key, 1, 1, amount) for key, amount in enumerate(amounts)], schema
        )
    )
    report_wide_differences(store := Store(spark, target), results_df)
    assert sorted(values(store.read("wide_differences"), RESULTS.key)) == [3, 4]


def test_late_arrivals_and_corrections_share_one_read_of_open_breaks(spark, tables_of):
    unmatched = result(1, "UNMATCHED_INTERNAL", 1, None)
    mismatch = result(2, "AMOUNT_MISMATCH", 2, 2)
    edge_cases = [
        result(3, "UNMATCHED_INTERNAL", 3, None),
        result(4, "UNMATCHED_EXTERNAL", None, None),
        result(5, "AMOUNT_MISMATCH", 2, 99),
        result(None, "DATE_MISMATCH", 2, 2),
    ]
    source = tables_of(
        internal_transactions=[
            booking(1, "A"),
            booking(2, "B"),
            booking(2, "B"),
            booking(3, None),
            booking(None),
        ],
        external_transactions=[line(1, "A"), line(2, "B"), line(3, None)],
        reconciliation_results=[
            unmatched,
            unmatched,
            mismatch,
            *edge_cases,
            result(6, "MATCHED", 8, 8),
        ],
    )
    with counting_scans(spark) as scans:
        actual = values(
            resolve_open_breaks(Tables(spark, source), day(9)),
            RESULTS.key,
            *PAIR_ID_COLUMNS,
            "resolution",
        )
    unresolved = [
        (3, 3, None, None),
        (4, None, None, None),
        (5, 2, 99, None),
        (None, 2, 2, None),
    ]
    assert_same_rows(
        actual,
        [*[(1, 1, 1, "ARRIVED")] * 4, *[(2, 2, 2, "CORRECTED")] * 2, *unresolved],
    )
    assert [scans[table.name] for table in (RESULTS, BOOKINGS, LINES)] == [2, 2, 2]


def test_report_pack_shares_scans_and_matches_standalone_reports(
    spark, tables_of, target
):
    mismatch = result(2, "AMOUNT_MISMATCH", 2, 2, amount_difference=1)
    source = tables_of(
        internal_transactions=[booking(1), booking(2), booking(2), booking(None, None)],
        external_transactions=[line(1), line(2, None)],
        reconciliation_results=[
            result(1, "MATCHED", 1, 1, break_status="OPEN"),
            mismatch,
            mismatch,
            result(
                3,
                "AMOUNT_MISMATCH",
                1,
                2,
                amount_difference=5,
                break_status="RESOLVED",
                break_open_date=day(3),
            ),
            result(
                4, "AMOUNT_MISMATCH", None, None, break_status=None, match_status=None
            ),
            result(None, "DATE_MISMATCH", 1, 99),
            result(6, "UNMATCHED_INTERNAL", 1, None, break_status="ESCALATED"),
            result(7, "DATE_MISMATCH", 1, 1, reconciliation_run_id=None),
            result(8, "DATE_MISMATCH", 1, 1, exception_type_id=None),
        ],
    )
    with counting_scans(spark) as scans:
        row_counts = plans.analysis_report_pack(spark, source, target)
    store = Store(spark, target)
    for name, row_count in values(row_counts):
        standalone_rows = JOBS[name](spark, source).collect()
        assert_same_rows(store.read(name).collect(), standalone_rows)
        assert row_count == len(standalone_rows)
    assert_matches_sql(
        store.read("exception_summary"), source, expected_sql(JOBS["exception_summary"])
    )
    assert (scans["reconciliation_detail"], scans[RESULTS.name]) == (2, 2)
    assert plan_of(row_counts.select("*")).count("Exchange") == 1


def test_row_counts_preserve_order_empty_tables_and_arbitrary_names(spark):
    dfs = {
        "open_breaks.csv": spark.range(3),
        "empty": spark.range(0),
        "table": spark.range(2).selectExpr("NULL"),
    }
    assert values(count_rows_by_table(dfs, "name")) == [
        ("open_breaks.csv", 3),
        ("empty", 0),
        ("table", 2),
    ]
