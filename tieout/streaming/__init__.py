"""Structured Streaming jobs.

Each call processes all available data and stops; the next call with the same target resumes from the checkpoint.
Results are independent of arrival order, batch size and restarts.
"""

from tieout.streaming.intake import stream_ledger_state, stream_statement_intake
from tieout.streaming.matching import stream_duplicate_alerts, stream_exact_match
from tieout.streaming.monitors import stream_break_closure, stream_daily_control_totals
from tieout.streaming.overdue import stream_overdue_bookings

__all__ = [
    "stream_break_closure",
    "stream_daily_control_totals",
    "stream_duplicate_alerts",
    "stream_exact_match",
    "stream_ledger_state",
    "stream_overdue_bookings",
    "stream_statement_intake",
]
