"""Operational controls. They measure workload and risk, so nonzero counts are expected."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import AGING_THRESHOLD_DAYS, AS_OF
from tieout.functions.breaks import is_aged, is_open
from tieout.operators.frames import (
    count_rows_by_condition,
    find_duplicate_keys,
    count_rows_by_table,
)
from tieout.reports.detail import get_reportable_results
from tieout.reports.duplicates import BOOKING_DUPLICATE_KEY, LINE_DUPLICATE_KEY
from tieout.sources.tables import Source, open_tables


def control_summary(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold_days: int = AGING_THRESHOLD_DAYS,
) -> DataFrame:
    """Return six control counts: open, aged and high-priority breaks, reference mismatches, and duplicate groups."""
    tables = open_tables(spark, source)
    workload_conditions = {
        "open_or_escalated_breaks": is_open(),
        "aged_exceptions": is_aged(as_of, threshold_days),
        "high_priority_open_or_escalated_breaks": is_open()
        & F.expr("exception_priority = 'High'"),
        "reference_mismatches": F.expr("exception_code = 'REFERENCE_MISMATCH'"),
    }
    duplicate_groups = {
        "internal_duplicate_groups": find_duplicate_keys(
            tables.bookings, BOOKING_DUPLICATE_KEY
        ),
        "external_duplicate_groups": find_duplicate_keys(
            tables.lines, LINE_DUPLICATE_KEY
        ),
    }
    output_columns = ("control_check", "result_count")
    counts_df = count_rows_by_condition(
        get_reportable_results(tables), workload_conditions, *output_columns
    )
    return counts_df.union(
        count_rows_by_table(duplicate_groups, *output_columns)
    ).orderBy("control_check")
