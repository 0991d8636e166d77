"""Match bookings to statement lines and track each break until it is closed."""

from tieout.matching.audit import recorded_results_audit
from tieout.matching.corrections import reopen_changed_matches, resolve_breaks
from tieout.matching.lifecycle import (
    apply_adjustments,
    clear_arrived_breaks,
    flag_aged_breaks,
)
from tieout.matching.rules import match_transactions
from tieout.matching.run import reconciliation_run

__all__ = [
    "apply_adjustments",
    "clear_arrived_breaks",
    "flag_aged_breaks",
    "match_transactions",
    "reconciliation_run",
    "recorded_results_audit",
    "reopen_changed_matches",
    "resolve_breaks",
]
