"""Analytics jobs for controllers and auditors: cash, backlog, providers, coverage and approximate metrics."""

from tieout.analytics.assurance import (
    adjustment_audit_trail,
    audit_sample,
    run_coverage,
)
from tieout.analytics.backlog import (
    break_backlog_daily,
    month_end_aging,
    resolution_times,
    top_break_accounts,
)
from tieout.analytics.cash import account_balance_proof, open_break_exposure
from tieout.analytics.providers import fee_schedule_fit, provider_scorecard
from tieout.analytics.sketches import (
    approx_difference_quantiles,
    approx_distinct_activity,
    approx_frequent_counterparties,
    approx_reference_overlap,
)

__all__ = [
    "account_balance_proof",
    "adjustment_audit_trail",
    "approx_difference_quantiles",
    "approx_distinct_activity",
    "approx_frequent_counterparties",
    "approx_reference_overlap",
    "audit_sample",
    "break_backlog_daily",
    "fee_schedule_fit",
    "month_end_aging",
    "open_break_exposure",
    "provider_scorecard",
    "resolution_times",
    "run_coverage",
    "top_break_accounts",
]
