"""Tests against a small hand-calculated example, with an injected violation for each data quality check."""

from decimal import Decimal

import pytest

from tests.support import worked_example
from tests.support.compare import assert_same_rows, values
from tests.support.worked_example import changed, feb, jan
from tieout import matching, plans, quality, reports
from tieout.schema import ADJUSTMENTS, BOOKINGS, LINES, RESULTS, RUNS
from tieout.sources.tables import Tables


@pytest.fixture
def example(tables_of) -> str:
    return tables_of(**worked_example.tables())


def test_matching_rules_reproduce_recorded_results(spark, example):
    assert matching.recorded_results_audit(spark, example).collect() == []


def test_period_close_reproduces_recorded_results(spark, tables_of, example, target):
    # Seed the input with the manually adjusted breaks (reopened), the escalated break and the aged break.
    seed_tables = changed(
        *((RESULTS.name, key, {"break_status": "OPEN"}) for key in (4, 5, 6))
    )
    seed_tables[RESULTS.name] = [
        row for row in seed_tables[RESULTS.name] if row[RESULTS.key] in (4, 5, 6, 7, 10)
    ]
    plans.period_close(spark, tables_of(**seed_tables), target)
    actual, expected = (
        Tables(spark, path).results.drop(RESULTS.key, "created_at")
        for path in (target, example)
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_summaries(spark, example):
    assert values(reports.monthly_summary(spark, example)) == [
        (jan(1), 13, 2, 3, 4, 4, 8, 3, Decimal("15.38")),
        (feb(1), 1, 1, 0, 0, 0, 0, 0, Decimal("100.00")),
    ]
    assert [row[5:] for row in values(reports.run_accuracy(spark, example))] == [
        (13, 2, 11, Decimal("15.38"), 8, 3),
        (1, 1, 0, Decimal("100.00"), 0, 0),
    ]
    columns = (
        "exception_code",
        "open_count",
        "closed_count",
        "average_amount_difference",
    )
    assert values(reports.exception_summary(spark, example), *columns) == [
        ("AGED_OPEN_BREAK", 1, 0, None),
        ("AMOUNT_MISMATCH", 0, 1, 5),
        ("CURRENCY_MISMATCH", 1, 0, 0),
        ("UNMATCHED_EXTERNAL", 0, 1, None),
        ("DUPLICATE_EXTERNAL", 2, 0, None),
        ("DUPLICATE_INTERNAL", 2, 0, 0),
        ("DATE_MISMATCH", 0, 1, 0),
        ("REFERENCE_MISMATCH", 1, 0, 0),
        ("UNMATCHED_INTERNAL", 1, 0, None),
    ]


def test_worklists(spark, example):
    assert values(reports.open_breaks_worklist(spark, example), RESULTS.key) == [
        10,
        7,
        3,
        8,
        9,
        11,
        12,
        14,
    ]
    assert values(
        reports.aged_by_severity(spark, example),
        RESULTS.key,
        "days_open",
        "reference_status",
    ) == [
        (10, 539, "INTERNAL_ONLY"),
        (3, 514, "INTERNAL_ONLY"),
        (7, 514, "NORMALIZED_REFERENCE_MATCH"),
        (8, 514, "NORMALIZED_REFERENCE_MATCH"),
        (9, 514, "NORMALIZED_REFERENCE_MATCH"),
        (11, 514, "EXTERNAL_ONLY"),
        (12, 514, "EXTERNAL_ONLY"),
        (14, 514, "REFERENCE_MISMATCH"),
    ]


def test_controls_and_dashboard(spark, example):
    assert values(quality.control_summary(spark, example)) == [
        ("aged_exceptions", 8),
        ("external_duplicate_groups", 1),
        ("high_priority_open_or_escalated_breaks", 2),
        ("internal_duplicate_groups", 1),
        ("open_or_escalated_breaks", 8),
        ("reference_mismatches", 1),
    ]
    assert values(
        reports.duplicate_internal_groups(spark, example), "internal_transaction_ids"
    ) == ["1007, 1008"]
    assert values(plans.dashboard_refresh(spark, example)) == [(8, 8, 2, 1, 3, 2)]


VIOLATION_CASES = {
    "blank_internal_matching_reference": (
        BOOKINGS.name,
        1001,
        {"matching_reference": "  "},
    ),
    "blank_external_matching_reference": (LINES.name, 5001, {"matching_reference": ""}),
    "unsupported_fund_base_currency": ("funds", 3, {"base_currency": "CHF"}),
    "unsupported_account_currency": ("accounts", 4, {"currency_code": "CHF"}),
    "unsupported_internal_transaction_currency": (
        BOOKINGS.name,
        1003,
        {"currency_code": "CHF"},
    ),
    "unsupported_external_transaction_currency": (
        LINES.name,
        5003,
        {"currency_code": "CHF"},
    ),
    "internal_transaction_account_fund_mismatch": (BOOKINGS.name, 1001, {"fund_id": 2}),
    "invalid_reconciliation_run_period": (RUNS.name, 2, {"period_end_date": jan(31)}),
    "manual_adjustment_without_reason": (
        ADJUSTMENTS.name,
        1,
        {"adjustment_reason": ""},
    ),
    "open_or_escalated_break_missing_open_date": (
        RESULTS.name,
        3,
        {"break_open_date": None},
    ),
    "resolved_or_closed_break_missing_resolved_date": (
        RESULTS.name,
        4,
        {"break_resolved_date": None},
    ),
    "resolved_date_before_open_date": (
        RESULTS.name,
        5,
        {"break_resolved_date": jan(30)},
    ),
    "not_applicable_break_not_matched": (
        RESULTS.name,
        11,
        {"break_status": "NOT_APPLICABLE"},
    ),
    "matched_result_with_break_dates": (RESULTS.name, 1, {"break_open_date": jan(31)}),
    "matched_result_missing_transaction_side": (RESULTS.name, 1, {LINES.key: None}),
    "matched_result_has_nonzero_amount_difference": (
        RESULTS.name,
        1,
        {"amount_difference": "0.01"},
    ),
    "matched_result_has_nonzero_date_difference": (
        RESULTS.name,
        1,
        {"date_difference_days": 1},
    ),
    "mismatch_result_missing_transaction_side": (RESULTS.name, 7, {LINES.key: None}),
    "exception_code_match_status_inconsistency": (
        RESULTS.name,
        3,
        {"match_status": "MISMATCH"},
    ),
    "amount_mismatch_difference_incorrect": (RESULTS.name, 5, {"amount_difference": 4}),
    "date_mismatch_difference_incorrect": (
        RESULTS.name,
        6,
        {"date_difference_days": -1},
    ),
    "reference_mismatch_status_incorrect": (
        LINES.name,
        5011,
        {"matching_reference": "TXN-2025-0010"},
    ),
}


def collect_issue_counts(spark, source) -> dict[str, int]:
    return dict(
        values(quality.integrity_summary(spark, source))
        + values(quality.result_logic_summary(spark, source))
    )


def test_checks_ignore_sign_of_amount_difference(spark, tables_of):
    source = tables_of(**changed((RESULTS.name, 5, {"amount_difference": -5})))
    assert collect_issue_counts(spark, source) == dict.fromkeys(VIOLATION_CASES, 0)


@pytest.mark.parametrize("bit", range(len(VIOLATION_CASES).bit_length()))
def test_each_check_detects_only_its_own_violation(spark, tables_of, bit):
    # Inject the violations whose 1-based index has this bit set, so at least one case distinguishes any two.
    injected = [
        name for index, name in enumerate(VIOLATION_CASES, start=1) if index >> bit & 1
    ]
    source = tables_of(**changed(*(VIOLATION_CASES[name] for name in injected)))
    assert collect_issue_counts(spark, source) == {
        name: int(name in injected) for name in VIOLATION_CASES
    }


def test_detects_violations_of_each_constraint_type(spark, tables_of):
    source = tables_of(
        **changed(
            (BOOKINGS.name, 1001, {"booking_date": None}),
            (BOOKINGS.name, 1003, {"amount": -1}),
            ("funds", 2, {"fund_code": "F1"}),
            ("accounts", 2, {"account_number": "A1"}),
            (
                LINES.name,
                5003,
                {"account_id": 99, "direction": "in", "external_reference": "x" * 101},
            ),
            (RESULTS.name, 3, {BOOKINGS.key: None}),
            (ADJUSTMENTS.name, 2, {ADJUSTMENTS.key: 1}),
        )
    )
    assert set(values(quality.model_column_violations(spark, source))) == {
        (BOOKINGS.name, "1001", "booking_date", "MISSING"),
        (LINES.name, "5003", "external_reference", "TOO_LONG"),
    }
    assert set(values(quality.model_key_violations(spark, source))) == {
        ("funds", "fund_code", "F1", 2),
        ("accounts", "fund_id, account_number", "1, A1", 2),
        (ADJUSTMENTS.name, ADJUSTMENTS.key, "1", 2),
    }
    assert values(quality.orphan_violations(spark, source)) == [
        (LINES.name, 5003, "account_id", "99")
    ]
    assert values(quality.domain_violations(spark, source)) == [
        (LINES.name, 5003, "direction", "in")
    ]
    assert set(
        values(
            quality.check_rule_violations(spark, source), "constraint_name", "row_key"
        )
    ) == {
        ("chk_internal_transactions_amount", "1003"),
        ("chk_reconciliation_results_has_transaction", "3"),
    }
