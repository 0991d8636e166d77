"""Test jobs on small inputs with hand-computed results, covering boundary values, ties, nulls and column types."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    ARRIVAL_TIME,
    BASE_DATE,
    adjustment,
    booking,
    day,
    line,
    result,
)
from tieout import analytics, dashboard, ingest, investigation, quality, reports
from tieout.transactions import PAIR_ID_COLUMNS

RUN_DATE = date(2026, 1, 31)
_TYPE_ALIASES = {
    "bigint": "long",
    "string": "text",
    "decimal(18,2)": "money",
    "decimal(19,2)": "difference",
    "decimal(38,2)": "total",
    "decimal(5,2)": "percent",
}


def assert_schema_and_rows(df, expected_types: str, *expected_rows: tuple) -> None:
    assert [
        _TYPE_ALIASES.get(dtype, dtype) for _, dtype in df.dtypes
    ] == expected_types.split()
    assert_same_rows(df.collect(), expected_rows)


@pytest.fixture
def books(tables_of):
    def write_source(bookings=(), lines=(), results=(), **extra_tables):
        return tables_of(
            internal_transactions=bookings,
            external_transactions=lines,
            reconciliation_results=results,
            **extra_tables,
        )

    return write_source


def test_batched_payouts_match_within_two_days_and_allow_multiple_candidates(
    spark, books
):
    bookings = [
        booking(2, "a", 70),
        booking(1, "b", 30),
        booking(3, "c", 100, day(1)),
        booking(4, "paid", 5),
    ]
    lines = [
        line(key, "x", 100, day(delay))
        for key, delay in ((1, -1), (2, 0), (3, 2), (4, 3))
    ] + [line(5, "paid")]
    assert_schema_and_rows(
        investigation.batched_payouts(spark, books(bookings, lines)),
        "long date long text date money long long",
        (2, BASE_DATE, 1, "USD", BASE_DATE, 100, 2, 1),
        (3, BASE_DATE, 1, "USD", day(2), 100, 2, 1),
    )


def test_missing_counterparts_match_on_account_and_exact_reference(spark, books):
    bookings = [
        booking(1, "R"),
        booking(2, "r", 5, day(-3), direction="OUT"),
        booking(3, " ", 7),
    ]
    lines = [line(1, "R", 1), line(2, " ", 9), line(3, "R", account_id=99)]
    assert_schema_and_rows(
        investigation.missing_counterparts(spark, books(bookings, lines)),
        "long text text long long total date",
        (1, "USD", "INTERNAL", 3, 2, 12, day(-3)),
        (1, "USD", "EXTERNAL", 2, 1, 9, BASE_DATE),
        (99, "USD", "EXTERNAL", 1, 1, 100, BASE_DATE),
    )


def test_partial_settlements_require_one_booking_and_only_smaller_lines(spark, books):
    payments = {
        "full": (50, 50),
        "short": (60, "39.99"),
        "over": (99, 2),
        "whole": (100, 0),
        "twice": (1, 2),
        "": (1, 2),
    }
    bookings = [
        booking(key, reference) for key, reference in enumerate([*payments, "twice"])
    ]
    parts = [
        (reference, amount, day(delay))
        for reference in payments
        for delay, amount in enumerate(payments[reference])
    ]
    assert_schema_and_rows(
        investigation.partial_settlements(
            spark, books(bookings, [line(key, *part) for key, part in enumerate(parts)])
        ),
        "long long text long money total total date date text",
        (0, 1, "USD", 2, 100, 100, 0, BASE_DATE, day(1), "FULL"),
        (
            1,
            1,
            "USD",
            2,
            100,
            Decimal("99.99"),
            Decimal("0.01"),
            BASE_DATE,
            day(1),
            "SHORT",
        ),
        (2, 1, "USD", 2, 100, 101, -1, BASE_DATE, day(1), "OVER"),
    )


def test_statement_gaps_require_three_booking_days_without_lines_and_end_at_next_line(
    spark, books
):
    bookings = [
        booking(key, on=day(offset))
        for key, offset in enumerate([0, 0, 2, 9, 10, 11, 12, 20, 21, 40])
    ]
    assert_schema_and_rows(
        investigation.statement_gaps(
            spark, books(bookings, [line(1, on=day(10)), line(2, on=day(15))])
        ),
        "long date date long long date",
        (1, BASE_DATE, day(9), 3, 4, day(10)),
        (1, day(20), day(40), 3, 3, None),
    )


def test_unusual_amounts_exceed_lower_median_by_more_than_ten_deviations(spark, books):
    amounts = [8, 9, 9, 10, 10, 11, 11, 12, 20, "20.01"]
    lines = [line(key, amount=amount) for key, amount in enumerate(amounts)]
    lines += [
        line(100 + key, amount=amount, account_id=2)
        for key, amount in enumerate([1] * 8 + [999])
    ]
    assert_schema_and_rows(
        investigation.unusual_statement_amounts(spark, books(lines=lines)),
        "long long text text money money difference long",
        (9, 1, "USD", "FEE", Decimal("20.01"), 10, 1, 10),
    )


def test_wrong_account_candidates_prefer_nearest_date_then_lowest_id(spark, books):
    lines = [
        line(key, on=day(offset), account_id=key)
        for key, offset in ((2, 9), (4, -2), (3, 2))
    ]
    lines += [line(5, amount=99, account_id=2), line(6, "", account_id=2)]
    assert_schema_and_rows(
        investigation.wrong_account_candidates(
            spark, books([booking(1), booking(2, "")], lines)
        ),
        "long long text long long int long",
        (1, 3, "R", 1, 3, 2, 3),
    )


def test_balance_proof_signs_amounts_by_direction(spark, books):
    bookings = [
        booking(1),
        booking(2, amount=30, direction="OUT"),
        booking(3, on=day(5), direction="in"),
    ]
    lines = [
        line(1, amount=70, on=day(1)),
        line(2, amount=4, direction="OUT", currency_code="EUR"),
    ]
    assert_schema_and_rows(
        analytics.account_balance_proof(spark, books(bookings, lines)),
        "long text date total total total total total",
        (1, "USD", BASE_DATE, 70, 0, 70, 0, 70),
        (1, "USD", day(1), 0, 70, 70, 70, 0),
        (1, "USD", day(5), 0, 0, 70, 70, 0),
        (1, "EUR", BASE_DATE, 0, -4, 0, -4, 4),
    )


def test_audit_trail_orders_by_date_then_id_and_classifies_timing(spark, books):
    results = [
        result(1, "DATE_MISMATCH", 1, 1, break_resolved_date=day(2)),
        result(2, "MATCHED", 2, 2),
    ]
    actions = [
        (9, 1, -1, 5),
        (4, 1, 0, None),
        (3, 1, 2, 1),
        (2, 1, 2, 2),
        (1, 1, 3, None),
    ]
    actions += [(5, 2, 0, None), (6, 7, 0, 1)]
    adjustments = [
        adjustment(key, result_id, day(offset), adjustment_amount=amount)
        for key, result_id, offset, amount in actions
    ]
    assert_schema_and_rows(
        analytics.adjustment_audit_trail(
            spark, books(results=results, manual_adjustments=adjustments)
        ),
        "long long date text text int int total text",
        (9, 1, day(-1), "OTHER", "analyst", 1, None, 5, "BEFORE_OPEN"),
        (4, 1, BASE_DATE, "OTHER", "analyst", 2, 1, 5, "IN_TIME"),
        (2, 1, day(2), "OTHER", "analyst", 3, 2, 7, "IN_TIME"),
        (3, 1, day(2), "OTHER", "analyst", 4, 0, 8, "IN_TIME"),
        (1, 1, day(3), "OTHER", "analyst", 5, 1, 8, "AFTER_RESOLVED"),
        (5, 2, BASE_DATE, "OTHER", "analyst", 1, None, 0, "NO_OPEN_DATE"),
        (6, 7, BASE_DATE, "OTHER", "analyst", 1, None, 1, "NO_RESULT"),
    )


def test_exposure_includes_subtotals_and_groups_unknown_funds_separately(spark, books):
    breaks = {1: (1, 6), 2: (1, 10), 3: (1, 5), 4: (99, 11)}
    results = [
        result(key, "AMOUNT_MISMATCH", booking_id, 1, break_open_date=day(-age))
        for key, (booking_id, age) in breaks.items()
    ]
    results += [result(5, "MATCHED", 1, 1), result(6, "UNMATCHED_INTERNAL", 99, None)]
    source = books([booking(1)], [line(1, amount=-7, account_id=99)], results)
    assert_schema_and_rows(
        analytics.open_break_exposure(spark, source, as_of=BASE_DATE),
        "text text long text long total",
        ("BUCKET", "USD", 1, "AGED_6_TO_10_DAYS", 2, 200),
        ("BUCKET", "USD", 1, "NOT_AGED", 1, 100),
        ("BUCKET", "USD", None, "AGED_11_TO_30_DAYS", 1, 7),
        ("FUND", "USD", 1, None, 3, 300),
        ("FUND", "USD", None, None, 1, 7),
        ("CURRENCY", "USD", None, None, 4, 307),
    )


def test_resolution_times_count_only_resolved_breaks_with_valid_dates(spark, books):
    resolutions = [
        *(("RESOLVED", day(days)) for days in (0, 5, 6, 21, -1)),
        ("RESOLVED", None),
        ("OPEN", day(3)),
    ]
    results = [
        result(
            key,
            "DATE_MISMATCH",
            key,
            key,
            break_status=status,
            break_resolved_date=resolved_date,
        )
        for key, (status, resolved_date) in enumerate(resolutions)
    ]
    assert_schema_and_rows(
        analytics.resolution_times(spark, books(results=results)),
        "text date long long double int int int",
        ("DATE_MISMATCH", date(2026, 1, 1), 4, 2, 8.0, 5, 21, 21),
    )


def test_run_coverage_distinguishes_late_from_missed_transactions(spark, books):
    runs = [
        rows.run(1, day(-1), BASE_DATE),
        rows.run(2, BASE_DATE, day(5)),
        rows.run(3, day(1), day(-1)),
    ]
    bookings = [
        booking(1),
        booking(2, on=day(-1)),
        booking(3, created_at=ARRIVAL_TIME + timedelta(hours=12)),
    ]
    results = [result(key, "UNMATCHED_INTERNAL", 1, None) for key in (1, 2)]
    assert_schema_and_rows(
        analytics.run_coverage(
            spark,
            books(bookings, [line(1, on=day(6))], results, reconciliation_runs=runs),
        ),
        "long text long long long long",
        (1, "INTERNAL", 3, 1, 1, 1),
        (2, "INTERNAL", 2, 0, 0, 2),
        (3, "INTERNAL", 0, 0, 0, 0),
        *((run_id, "EXTERNAL", 0, 0, 0, 0) for run_id in (1, 2, 3)),
    )


def test_top_accounts_break_ties_by_id_and_compute_share_of_fund_total(spark, books):
    bookings = [booking(key, account_id=key) for key in range(1, 8)]
    results = [result(key, "UNMATCHED_INTERNAL", key, None) for key in range(1, 8)]
    results += [
        result(8, "UNMATCHED_INTERNAL", 6, None, break_open_date=None),
        result(9, "MATCHED", 5, None),
    ]
    source = books(
        bookings, results=results, accounts=[rows.account(key) for key in range(1, 7)]
    )
    assert_schema_and_rows(
        analytics.top_break_accounts(spark, source),
        "long int long text long date percent",
        (1, 1, 6, "A6", 2, BASE_DATE, Decimal("28.57")),
        *(
            (1, key + 1, key, f"A{key}", 1, BASE_DATE, Decimal("14.29"))
            for key in range(1, 5)
        ),
    )


def test_feed_key_violations_count_redeliveries_but_deduplicate_versions(spark, books):
    feed = [
        rows.message(key, booking_id, None)
        for key, booking_id in ((1, 5), (1, 5), (2, 6), (3, 7), (4, 7))
    ]
    source = books(
        [booking(6)],
        ledger_feed=feed,
        statement_feed=[rows.feed_line(key) for key in (8, 8, 8, 9)],
    )
    assert_schema_and_rows(
        ingest.feed_key_violations(spark, source),
        "text long long",
        ("message_id", 1, 2),
        ("feed_line_id", 8, 3),
        ("internal_transaction_id", 6, 2),
        ("internal_transaction_id", 7, 2),
    )


def test_required_feed_values_may_be_empty_or_defaulted_but_not_null(spark, books):
    feed = [
        rows.message(1, 1, rows.payload(amount="")),
        rows.message(2, 1, rows.payload(source_system=None)),
        rows.message(3, 1, "[]", fund_id=None),
    ]
    source = books(
        ledger_feed=feed, statement_feed=[rows.feed_line(1, value_date=None)] * 2
    )
    assert_schema_and_rows(
        ingest.feed_required_violations(spark, source),
        "text long text",
        ("ledger_feed", 2, "source_system"),
        ("ledger_feed", 3, "payload"),
        ("ledger_feed", 3, "fund_id"),
        ("statement_feed", 1, "value_date"),
    )


def test_feed_types_are_strict_and_lengths_count_code_points(spark, books):
    feed = [
        rows.message(1, 1, rows.payload(amount="1.234", trade_date="2026-02-30")),
        rows.message(2, 1, "[]"),
    ]
    lines = [
        rows.feed_line(1, amount=" 1", currency_code="😀" * 3),
        rows.feed_line(2, amount="-0.5", direction="x" * 11),
    ]
    assert_schema_and_rows(
        ingest.feed_type_violations(
            spark, books(ledger_feed=feed, statement_feed=lines)
        ),
        "text long text text text",
        ("ledger_feed", 1, "amount", "BAD_AMOUNT", "1.234"),
        ("ledger_feed", 1, "trade_date", "BAD_DATE", "2026-02-30"),
        ("statement_feed", 1, "amount", "BAD_AMOUNT", " 1"),
        ("statement_feed", 2, "direction", "TOO_LONG", "x" * 11),
    )


def test_references_are_supplied_extracted_or_trimmed(spark, books):
    references = [
        ("raw", " own "),
        ("B/TXN-2026-77x TXN-2025-1", " "),
        (" txn-2026-5\t ", None),
        (None, None),
    ]
    feed = [
        rows.feed_line(key, external_reference=raw, matching_reference=supplied)
        for key, (raw, supplied) in enumerate(references)
    ]
    assert_schema_and_rows(
        ingest.normalize_references(
            spark, books([booking(1, "  "), booking(2)], statement_feed=feed)
        ),
        "text long text text text",
        ("statement_feed", 0, "raw", " own ", "SUPPLIED"),
        ("statement_feed", 1, "B/TXN-2026-77x TXN-2025-1", "TXN-2026-77", "EXTRACTED"),
        ("statement_feed", 2, " txn-2026-5\t ", "txn-2026-5\t", "TRIMMED"),
        ("statement_feed", 3, None, None, "NONE"),
        ("internal_transactions", 1, "  ", "", "TRIMMED"),
    )


def test_reconciliation_detail_omits_dangling_foreign_keys(spark, books):
    lines = [line(1, account_id=2), line(2, external_reference="B/R"), line(3, "other")]
    pairs = [(1, 1), (1, 2), (1, 3), (1, 99), (99, 1), (99, None)]
    results = [
        result(key, "DATE_MISMATCH", *pair, break_open_date=day(key))
        for key, pair in enumerate(pairs)
    ]
    results += [
        result(8, "MATCHED", 1, 1, reconciliation_run_id=99),
        result(9, "MATCHED", 1, 1, exception_type_id=99),
    ]
    detail_df = reports.reconciliation_detail(
        spark, books([booking(1, fund_id=2)], lines, results), as_of=day(3)
    )
    assert_schema_and_rows(
        detail_df.select(
            *PAIR_ID_COLUMNS, "fund_code", "reference_status", "days_open"
        ),
        "long long text text int",
        (1, 1, "F1", "EXACT_REFERENCE_MATCH", 3),
        (1, 2, "F1", "NORMALIZED_REFERENCE_MATCH", 2),
        (1, 3, "F1", "REFERENCE_MISMATCH", 1),
        (1, None, "F1", "INTERNAL_ONLY", 0),
        (None, 1, "F2", "EXTERNAL_ONLY", -1),
        (None, None, None, "UNKNOWN", -2),
    )


@pytest.mark.parametrize(
    ("job", "types", "expected"),
    [
        (
            reports.matched_transactions,
            "text text text money money text text",
            (0, "R", "R", "NORMALIZED_REFERENCE_MATCH", 100, 90, "USD", "EUR"),
        ),
        (
            reports.amount_mismatches,
            "text money money money text text",
            (1, "NORMALIZED_REFERENCE_MATCH", 100, 90, -3, "RESOLVED", "seen"),
        ),
        (
            reports.date_mismatches,
            "text date date int text text",
            (
                2,
                "NORMALIZED_REFERENCE_MATCH",
                BASE_DATE,
                day(2),
                None,
                "RESOLVED",
                "seen",
            ),
        ),
        (
            reports.currency_mismatches,
            "text text text money money text text",
            (
                3,
                "NORMALIZED_REFERENCE_MATCH",
                "USD",
                "EUR",
                100,
                90,
                "RESOLVED",
                "seen",
            ),
        ),
    ],
)
def test_reports_filter_only_by_exception_code_and_show_stored_differences(
    spark, books, job, types, expected
):
    overrides = {
        "match_status": "DUPLICATE",
        "break_status": "RESOLVED",
        "amount_difference": -3,
        "notes": "seen",
    }
    codes = ["MATCHED", "AMOUNT_MISMATCH", "DATE_MISMATCH", "CURRENCY_MISMATCH"]
    results = [result(key, code, 1, 1, **overrides) for key, code in enumerate(codes)]
    lines = [line(1, "R", 90, day(2), currency_code="EUR", external_reference="B/R")]
    assert_schema_and_rows(
        job(spark, books([booking(1)], lines, results)),
        f"long date text text text text {types}",
        (expected[0], RUN_DATE, "F1", "A1", "R", "B/R", *expected[1:]),
    )


def test_difference_checks_ignore_sign_for_amounts_but_not_dates(spark, books):
    stored_diffs = list(enumerate([2, -2, 3, None]))
    results = [
        result(key, "AMOUNT_MISMATCH", 1, 1, amount_difference=value)
        for key, value in stored_diffs
    ]
    results += [
        result(10 + key, "DATE_MISMATCH", 1, 1, date_difference_days=value)
        for key, value in stored_diffs
    ]
    results += [
        result(20, "AMOUNT_MISMATCH", 1, 99),
        result(21, "DATE_MISMATCH", None, 1),
    ]
    source = books([booking(1)], [line(1, amount=102, on=day(2))], results)
    assert_schema_and_rows(
        quality.amount_difference_errors(spark, source),
        "long long long money money money difference",
        *((key, 1, 1, 100, 102, value, 2) for key, value in stored_diffs[2:]),
    )
    assert_schema_and_rows(
        quality.date_difference_errors(spark, source),
        "long long long date date int int",
        *(
            (10 + key, 1, 1, BASE_DATE, day(2), value, 2)
            for key, value in stored_diffs[1:]
        ),
    )


def test_blank_references_exclude_tabs_and_non_breaking_spaces(spark, books):
    source = books(
        [booking(1, "  "), booking(2, "\t")],
        [line(1, "", external_reference=" raw"), line(2, "\xa0")],
    )
    blank_df = quality.blank_reference_rows(spark, source)
    assert_schema_and_rows(
        blank_df,
        "text long text text",
        ("INTERNAL", 1, "  ", "  "),
        ("EXTERNAL", 1, " raw", ""),
    )


def test_fund_mismatch_requires_known_account_but_not_known_fund(spark, books):
    source = books(
        [
            booking(1),
            booking(2, fund_id=99),
            booking(3, account_id=2),
            booking(4, account_id=99),
        ]
    )
    mismatches_df = quality.fund_mismatch_rows(spark, source)
    assert_schema_and_rows(
        mismatches_df, "long long long long text", (2, 99, 1, 1, "R"), (3, 1, 2, 2, "R")
    )


def test_double_counting_is_checked_per_run_and_excludes_duplicate_results(
    spark, books
):
    results = [
        result(1, "MATCHED", 1, 1),
        result(2, "UNMATCHED_INTERNAL", 1, None),
        result(3, "UNMATCHED_INTERNAL", 1, None),
        result(4, "DUPLICATE_INTERNAL", 2, 1),
        result(5, "MATCHED", 3, 1, reconciliation_run_id=2),
    ]
    assert_schema_and_rows(
        quality.double_counted_transactions(spark, books(results=results)),
        "long text long long long long long",
        (1, "INTERNAL", 1, 3, 2, 1, 3),
    )


@pytest.fixture
def delivery(tables_of) -> str:
    open_breaks_csv = [
        "Break_Type,priority,status",
        "late,High,",
        "late ,HIGH,",
        "short,,",
        ",Low,",
    ]
    monthly_csv = [
        "month,matched_count,Mismatch_Count",
        "2026-01-31,007,4",
        "2026-01-01,1.0,4",
        "2026-02-30,1,1",
    ]
    return tables_of(
        report_extracts=[
            *rows.extract_rows(1, "open_breaks.csv", *open_breaks_csv),
            *rows.extract_rows(
                1,
                "aged_exceptions.csv",
                " ",
                "age_bucket,priority",
                "old,High",
                "old,",
                "new,Low",
            ),
            *rows.extract_rows(1, "monthly_summary.csv", *monthly_csv),
            *rows.extract_rows(2, "open_breaks.csv", "exception_code,priority", ",Low"),
            *rows.extract_rows(2, "matched_transactions.csv", "only,a,header"),
        ]
    )


def test_breaks_by_type_apply_default_filters(spark, delivery):
    assert_schema_and_rows(
        dashboard.extract_breaks_by_type(spark, delivery),
        "long text long",
        (1, "late", 2),
        (2, "UNKNOWN", 1),
    )


def test_facet_values_preserve_case_and_sort_by_code_point(spark, delivery):
    facets = {
        (1, "open_breaks.csv", "exception_code"): ["late", "short"],
        (1, "open_breaks.csv", "priority"): ["HIGH", "High", "Low"],
        (1, "aged_exceptions.csv", "aging_bucket"): ["new", "old"],
        (1, "aged_exceptions.csv", "priority"): ["High", "Low"],
        (2, "open_breaks.csv", "priority"): ["Low"],
    }
    expected = [
        (*facet, value, position)
        for facet in facets
        for position, value in enumerate(facets[facet], start=1)
    ]
    assert_schema_and_rows(
        dashboard.extract_facet_values(spark, delivery),
        "long text text text int",
        *expected,
    )


def test_aged_exception_filters_drop_blanks_and_unselected_values(spark, delivery):
    filtered_df = dashboard.extract_filter_aged_exceptions(spark, delivery).select(
        "line_no", "aging_bucket", "priority"
    )
    assert_schema_and_rows(
        filtered_df, "int text text", (2, "old", "High"), (4, "new", "Low")
    )
    assert values(
        dashboard.extract_filter_aged_exceptions(spark, delivery, buckets=["new"]),
        "line_no",
    ) == [4]


def test_inventory_lists_all_four_files_per_export(spark, delivery):
    files = (
        "open_breaks.csv",
        "aged_exceptions.csv",
        "matched_transactions.csv",
        "monthly_summary.csv",
    )
    row_counts = {1: (4, 3, 0, 3), 2: (1, 0, 0, 0)}
    expected = [
        (key, name, count, count == 0)
        for key in row_counts
        for name, count in zip(files, row_counts[key], strict=True)
    ]
    assert_schema_and_rows(
        dashboard.extract_inventory(spark, delivery),
        "long text long boolean",
        *expected,
    )


def test_result_mix_parses_only_valid_dates_and_integer_counts(spark, delivery):
    assert_schema_and_rows(
        dashboard.extract_result_mix(spark, delivery),
        "long int text long long long long",
        (1, 1, "2026-01", 7, None, None, None),
        (1, 2, "2026-01", None, None, None, None),
    )


def test_duplicate_review_confirms_duplicates_up_to_counterpart_count(spark, books):
    bookings = [booking(key) for key in (7, 3, 5)] + [
        booking(8, transaction_reference="single")
    ]
    lines = [line(1), line(2, statement_reference="S2"), line(3, ""), line(4, "")]
    assert_schema_and_rows(
        reports.duplicate_review(spark, books([*bookings, booking(9, "")], lines)),
        "text long long long text money long long long text",
        ("INTERNAL", 3, 3, 1, "USD", 100, 3, 1, 2, "ORIGINAL"),
        ("INTERNAL", 5, 3, 1, "USD", 100, 3, 2, 2, "CONFIRMED"),
        ("INTERNAL", 7, 3, 1, "USD", 100, 3, 3, 2, "SURPLUS"),
        ("EXTERNAL", 3, 3, 1, "USD", 100, 2, 1, 0, "ORIGINAL"),
        ("EXTERNAL", 4, 3, 1, "USD", 100, 2, 2, 0, "SURPLUS"),
    )


def test_open_break_causes_include_all_causes_from_both_sides(spark, books):
    bookings = [booking(1, "TXN-1"), booking(2, "parts", 50), booking(3, "alone", 3)]
    lines = [
        line(1, "TXN-1", account_id=2),
        line(2, "txn-7"),
        line(3, "parts", 20),
        line(4, "parts", 25),
    ]
    results = [
        result(1, "UNMATCHED_INTERNAL", 1, None),
        result(2, "AMOUNT_MISMATCH", 2, 3),
        result(3, "UNMATCHED_EXTERNAL", None, 4, exception_type_id=99),
        result(4, "UNMATCHED_INTERNAL", 3, 99),
        result(5, "UNMATCHED_EXTERNAL", None, 2, break_status="RESOLVED"),
    ]
    assert_schema_and_rows(
        investigation.open_break_causes(spark, books(bookings, lines, results)),
        "long text text text",
        (1, "WRONG_ACCOUNT", "INTERNAL", "UNMATCHED_INTERNAL"),
        (1, "MISTYPED_REFERENCE", "INTERNAL", "UNMATCHED_INTERNAL"),
        (2, "PARTIAL_SETTLEMENT", "BOTH", "AMOUNT_MISMATCH"),
        (3, "PARTIAL_SETTLEMENT", "EXTERNAL", None),
        (4, "UNEXPLAINED", None, "UNMATCHED_INTERNAL"),
    )
