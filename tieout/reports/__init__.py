"""Views, summaries and worklists over the stored results."""

from tieout.reports.duplicates import (
    duplicate_external_groups,
    duplicate_internal_groups,
    duplicate_review,
)
from tieout.reports.listings import (
    aged_by_severity,
    aged_exceptions,
    amount_mismatches,
    currency_mismatches,
    date_mismatches,
    matched_transactions,
    open_breaks,
    open_breaks_worklist,
    reconciliation_detail,
    reference_mismatches,
)
from tieout.reports.summaries import exception_summary, monthly_summary, run_accuracy
from tieout.reports.views import publish_reporting_views

__all__ = [
    "aged_by_severity",
    "aged_exceptions",
    "amount_mismatches",
    "currency_mismatches",
    "date_mismatches",
    "duplicate_external_groups",
    "duplicate_internal_groups",
    "duplicate_review",
    "exception_summary",
    "matched_transactions",
    "monthly_summary",
    "open_breaks",
    "open_breaks_worklist",
    "publish_reporting_views",
    "reconciliation_detail",
    "reference_mismatches",
    "run_accuracy",
]
