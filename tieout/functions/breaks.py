"""Column expressions for the status, age and priority of a break in the results table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout import codes


def is_open() -> Column:
    return F.col("break_status").isin(*codes.OPEN_STATUSES)


def is_closed() -> Column:
    return F.col("break_status").isin(*codes.CLOSED_STATUSES)


def days_open(as_of: date) -> Column:
    """Return calendar days from the open date to `as_of`, even for closed breaks. Null if the open date is missing."""
    return F.datediff(F.lit(as_of), "break_open_date")


def is_aged(as_of: date, threshold_days: int) -> Column:
    """True for breaks open longer than `threshold_days`. Compares the bare date column to allow predicate pushdown."""
    return is_open() & (
        F.col("break_open_date") < F.date_sub(F.lit(as_of), threshold_days)
    )


def days_to_close() -> Column:
    """Return the days taken to close a break, or null if it isn't closed or its dates are missing or reversed."""
    days = F.datediff("break_resolved_date", "break_open_date")
    return F.when(is_closed() & (days >= 0), days)


def aging_bucket(age_days: Column) -> Column:
    oldest_first = reversed(codes.AGING_BUCKETS.items())
    return F.coalesce(
        *(F.when(age_days >= min_days, name) for name, min_days in oldest_first),
        F.lit("NOT_AGED"),
    )


def priority_rank() -> Column:
    """Return the priority's rank, with 0 as the highest priority. Unknown priorities all rank last."""
    priority = F.col("exception_priority")
    ranks = (
        F.when(priority == name, rank) for rank, name in enumerate(codes.PRIORITIES)
    )
    return F.coalesce(*ranks, F.lit(len(codes.PRIORITIES)))


def match_status_for_code(code: Column) -> Column:
    """Map an exception code to its match status, or null for a non-standard code."""
    return F.coalesce(
        *(
            F.when(code.isin(*exception_codes), status)
            for status, exception_codes in codes.CODES_BY_MATCH_STATUS.items()
        )
    )
