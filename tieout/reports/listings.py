"""Reports with one row per result. Results with an unknown run or exception type are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import AGING_THRESHOLD_DAYS, AS_OF
from tieout.functions.breaks import aging_bucket, is_aged, is_open, priority_rank
from tieout.operators.numbering import with_row_numbers
from tieout.reports import layouts
from tieout.reports.detail import build_detail_view
from tieout.schema import RESULTS
from tieout.sources.tables import Source, open_tables
from tieout.transactions import prefilter_tables


def build_open_breaks_view(detail: DataFrame) -> DataFrame:
    return detail.filter(is_open()).selectExpr(*layouts.OPEN_BREAKS)


def get_overdue_breaks(
    detail: DataFrame, threshold_days: int = AGING_THRESHOLD_DAYS
) -> DataFrame:
    """Return open breaks older than the threshold, with the number of days overdue and the aging bucket."""
    age_days = F.col("days_open")
    aging_columns = {
        "aging_threshold_days": F.lit(threshold_days),
        "days_over_aging_threshold": age_days - threshold_days,
        "aging_bucket": aging_bucket(age_days),
    }
    return detail.filter(is_open() & (age_days > threshold_days)).withColumns(
        aging_columns
    )


def build_aged_exceptions_view(
    detail: DataFrame, threshold_days: int = AGING_THRESHOLD_DAYS
) -> DataFrame:
    return get_overdue_breaks(detail, threshold_days).selectExpr(
        *layouts.AGED_EXCEPTIONS
    )


def worklist(detail: DataFrame) -> DataFrame:
    sort_order = [priority_rank(), F.desc_nulls_first("days_open"), RESULTS.key]
    return with_row_numbers(
        detail.filter(is_open()).selectExpr(*layouts.WORKLIST), sort_order, "position"
    )


def escalation_list(
    detail: DataFrame, threshold_days: int = AGING_THRESHOLD_DAYS
) -> DataFrame:
    overdue_df = get_overdue_breaks(detail, threshold_days).selectExpr(
        *layouts.ESCALATION_LIST
    )
    return with_row_numbers(overdue_df, [F.desc("days_open"), RESULTS.key], "position")


def results_with_code(detail: DataFrame, code: str) -> DataFrame:
    filtered_df = detail.filter(F.col("exception_code") == code)
    return filtered_df.selectExpr(*layouts.BY_CODE[code]).orderBy(RESULTS.key)


def reconciliation_detail(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the base report: every result with its run, exception type, both transactions, account and fund."""
    return _load_detail(spark, source, as_of).orderBy(RESULTS.key)


def open_breaks(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return all open or escalated breaks, with the context an analyst needs to investigate them."""
    return build_open_breaks_view(_load_detail(spark, source, as_of))


def aged_exceptions(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold_days: int = AGING_THRESHOLD_DAYS,
) -> DataFrame:
    """Return breaks that have been open for longer than the threshold, with their aging bucket."""
    return build_aged_exceptions_view(
        _load_aged_detail(spark, source, as_of, threshold_days), threshold_days
    )


def open_breaks_worklist(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return all open breaks, ranked by priority and then by days open (descending, nulls first)."""
    tables = open_tables(spark, source)
    return worklist(
        build_detail_view(
            prefilter_tables(tables, tables.results.filter(is_open())), as_of
        )
    )


def aged_by_severity(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    threshold_days: int = AGING_THRESHOLD_DAYS,
) -> DataFrame:
    """Return all aged breaks ranked for escalation, longest overdue first."""
    return escalation_list(
        _load_aged_detail(spark, source, as_of, threshold_days), threshold_days
    )


def matched_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return matched transactions, with the references, amounts and currencies of both sides as audit evidence."""
    return results_with_code(_load_detail(spark, source), "MATCHED")


def amount_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return recorded amount mismatches in any status, with both amounts and the stored difference."""
    return results_with_code(_load_detail(spark, source), "AMOUNT_MISMATCH")


def date_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return recorded date mismatches in any status, with settlement date, value date and the stored difference."""
    return results_with_code(_load_detail(spark, source), "DATE_MISMATCH")


def currency_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return recorded currency mismatches in any status, with both currencies and the unconverted amounts."""
    return results_with_code(_load_detail(spark, source), "CURRENCY_MISMATCH")


def reference_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return recorded reference mismatches in any status, with the raw and normalized references of both sides."""
    return results_with_code(_load_detail(spark, source), "REFERENCE_MISMATCH")


def _load_detail(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    return build_detail_view(open_tables(spark, source), as_of)


def _load_aged_detail(
    spark: SparkSession, source: Source, as_of: date, threshold_days: int
) -> DataFrame:
    return _load_detail(spark, source, as_of).filter(is_aged(as_of, threshold_days))
