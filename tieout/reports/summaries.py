"""Outcome counts by month, exception type and run. They count results, not transactions.

A caller that wants several summaries may pass each the source's `result_tallies`, so that its results are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import codes
from tieout.functions.amounts import mean_amount, percent
from tieout.functions.breaks import is_closed, is_open, priority_rank
from tieout.operators.frames import union_all
from tieout.reports import layouts
from tieout.reports.detail import get_reportable_results
from tieout.schema import EXCEPTION_TYPES, RUNS
from tieout.sources.tables import Source, Tables, open_tables

_COUNT_GROUP_KEYS = (RUNS.key, EXCEPTION_TYPES.key, "match_status", "break_status")


def aggregate_result_counts(results: DataFrame) -> DataFrame:
    """All that the summaries need of the results, in one row per run, exception type and status."""
    totals = (
        F.sum(name).alias(name)
        for name in ("result_count", "difference_count", "difference_total")
    )
    dates = (
        F.min("first_opened").alias("first_opened"),
        F.max("last_opened").alias("last_opened"),
    )
    return _with_unit_counts(results).groupBy(*_COUNT_GROUP_KEYS).agg(*totals, *dates)


def monthly_summary(
    spark: SparkSession, source: Source, *, tallies: DataFrame | None = None
) -> DataFrame:
    """Reconciliation outcomes and accuracy by the month in which each run's period ends."""
    return (
        _load_reportable_counts(spark, source, tallies)
        .groupBy(F.trunc("period_end_date", "month").alias("reconciliation_month"))
        .agg(
            _count().alias("total_results"),
            *(
                _count_by_status(status).alias(f"{status.lower()}_count")
                for status in codes.MATCH_STATUSES
            ),
            _count_if(is_open()).alias("open_break_count"),
            _count_if(is_closed()).alias("closed_break_count"),
            _accuracy_pct(),
        )
        .orderBy("reconciliation_month")
    )


def apply_monthly_summary_delta(
    summary: DataFrame, removed: DataFrame, added: DataFrame, tables: Tables
) -> DataFrame:
    """What a `monthly_summary` becomes when some results are swapped for others. No further result is read."""
    month, *counts, accuracy = summary.columns
    lost, gained = (
        monthly_summary(tables.spark, tables.replacing(reconciliation_results=rows))
        for rows in (removed, added)
    )
    negated = lost.withColumns({name: -F.col(name) for name in counts})
    return (
        union_all([summary, gained, negated])
        .groupBy(month)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .filter("total_results > 0")
        .withColumn(accuracy, percent(F.col("matched_count"), F.col("total_results")))
        .orderBy(month)
    )


def exception_summary(
    spark: SparkSession, source: Source, *, tallies: DataFrame | None = None
) -> DataFrame:
    """Each exception type's open and closed breaks and mean amount difference, most urgent types first."""
    return (
        _load_reportable_counts(spark, source, tallies)
        .filter("exception_code <> 'MATCHED'")
        .groupBy("exception_code", "exception_name", "exception_priority")
        .agg(
            _count().alias("exception_count"),
            _count_if(is_open()).alias("open_count"),
            _count_if(is_closed()).alias("closed_count"),
            mean_amount("difference_total", "difference_count").alias(
                "average_amount_difference"
            ),
            F.min("first_opened").alias("earliest_break_open_date"),
            F.max("last_opened").alias("latest_break_open_date"),
        )
        .orderBy(priority_rank(), F.desc("exception_count"), "exception_code")
    )


def run_accuracy(
    spark: SparkSession, source: Source, *, tallies: DataFrame | None = None
) -> DataFrame:
    """Accuracy and break counts of each run that has results, failed runs included."""
    return (
        _load_reportable_counts(spark, source, tallies)
        .groupBy(*layouts.RUN)
        .agg(
            _count().alias("total_results"),
            _count_by_status("MATCHED").alias("matched_count"),
            (_count() - _count_by_status("MATCHED")).alias("exception_count"),
            _accuracy_pct(),
            _count_if(is_open()).alias("unresolved_break_count"),
            _count_if(is_closed()).alias("resolved_or_closed_break_count"),
        )
        .orderBy("run_date", "reconciliation_run_id")
    )


def _with_unit_counts(results: DataFrame) -> DataFrame:
    """Each result as a tally of one."""
    return results.selectExpr(
        *_COUNT_GROUP_KEYS,
        "1 AS result_count",
        "int(amount_difference IS NOT NULL) AS difference_count",
        "amount_difference AS difference_total",
        "break_open_date AS first_opened",
        "break_open_date AS last_opened",
    )


def _load_reportable_counts(
    spark: SparkSession, source: Source, tallies: DataFrame | None
) -> DataFrame:
    tables = open_tables(spark, source)
    counted = _with_unit_counts(tables.results) if tallies is None else tallies
    return get_reportable_results(tables.replacing(reconciliation_results=counted))


def _count() -> Column:
    return _count_if(F.lit(True))


def _count_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("result_count"))), F.lit(0))


def _count_by_status(match_status: str) -> Column:
    return _count_if(F.col("match_status") == match_status)


def _accuracy_pct() -> Column:
    return percent(_count_by_status("MATCHED"), _count()).alias(
        "reconciliation_accuracy_pct"
    )
