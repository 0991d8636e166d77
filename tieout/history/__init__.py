"""Transaction version history, and the effect of later changes on recorded matches and prior months."""

from tieout.history.amendments import booking_amendments
from tieout.history.audit import point_in_time_match_audit
from tieout.history.lines import line_history
from tieout.history.restatements import ledger_restatements
from tieout.history.timelines import match_timelines
from tieout.history.versions import booking_history, ledger_as_of

__all__ = [
    "booking_amendments",
    "booking_history",
    "ledger_as_of",
    "ledger_restatements",
    "line_history",
    "match_timelines",
    "point_in_time_match_audit",
]
