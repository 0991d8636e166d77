"""Test analytics jobs on small hand-computed cases, with parameters other than the reference SQL's defaults."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import values
from tests.support.rows import booking, day, line, result
from tieout import analytics


def closed(key: int, open_date: date, resolved_date: date) -> dict:
    dates = {"break_open_date": open_date, "break_resolved_date": resolved_date}
    return result(key, "DATE_MISMATCH", key, key, break_status="RESOLVED", **dates)


def test_backlog_includes_breaks_still_open_at_start_date(spark, tables_of):
    history = [
        closed(1, day(-9), day(-5)),
        closed(2, day(-9), day(2)),
        closed(3, day(0), day(0)),
    ]
    source = tables_of(reconciliation_results=[*history, closed(4, day(1), day(-1))])
    backlog_df = analytics.break_backlog_daily(
        spark, source, since=day(0), as_of=day(2)
    )
    assert sorted(row[1:] for row in values(backlog_df)) == [
        (day(0), 1, 1, 1),
        (day(1), 0, 0, 1),
        (day(2), 0, 1, 0),
    ]


def test_month_end_aging_tracks_break_until_resolved(spark, tables_of):
    source = tables_of(
        reconciliation_results=[closed(1, date(2024, 1, 26), date(2024, 3, 31))]
    )
    aging_df = analytics.month_end_aging(
        spark, source, since=date(2024, 1, 30), as_of=date(2024, 4, 30)
    )
    assert sorted(
        values(aging_df, "snapshot_date", "aging_bucket", "oldest_age_days")
    ) == [
        (date(2024, 1, 31), "NOT_AGED", 5),
        (date(2024, 2, 29), "AGED_31_TO_90_DAYS", 34),
    ]


def test_audit_sample_cumulative_upper_bound_is_inclusive(spark, tables_of):
    # The four sampling points fall at cumulative amounts of 10, 30, 50 and 70.
    amounts = {1: 10, 2: 19, 3: 41, 4: 10, 5: 0}
    source = tables_of(
        internal_transactions=[
            booking(key, amount=amount) for key, amount in amounts.items()
        ],
        reconciliation_results=[result(key, "MATCHED", key, key) for key in amounts],
    )
    sample_df = analytics.audit_sample(spark, source, points=4)
    assert sorted(values(sample_df, "internal_transaction_id", "hit_count")) == [
        (1, 1),
        (3, 3),
    ]


def test_fee_schedule_fit_recovers_fixed_fee_and_rate(spark, tables_of):
    net_by_gross = {100: 97, 200: 196, 1_000: 988, 5_000: 500}
    source = tables_of(
        internal_transactions=[
            booking(amount, amount=amount) for amount in net_by_gross
        ],
        external_transactions=[
            line(amount, amount=net) for amount, net in net_by_gross.items()
        ],
        reconciliation_results=[
            result(amount, "AMOUNT_MISMATCH", amount, amount) for amount in net_by_gross
        ],
    )
    fit_df = analytics.fee_schedule_fit(spark, source)
    assert values(fit_df, "pair_count", "fixed_fee", "fee_rate") == [
        (3, pytest.approx(2), pytest.approx(0.01))
    ]


def test_scorecard_compares_accuracy_only_across_consecutive_months(spark, tables_of):
    code_by_month = {1: "MATCHED", 2: "UNMATCHED_EXTERNAL", 4: "MATCHED"}
    source = tables_of(
        external_transactions=[
            line(month, on=date(2026, month, 1)) for month in code_by_month
        ],
        reconciliation_results=[
            result(month, code, None, month) for month, code in code_by_month.items()
        ],
    )
    scorecard_df = analytics.provider_scorecard(spark, source).orderBy("value_month")
    assert values(scorecard_df, "change_pct") == [None, Decimal(-100), None]
