"""The model and its reporting views under names that SQL can use."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.defaults import AS_OF
from tieout.operators.frames import union_all
from tieout.reports.detail import build_detail_view
from tieout.reports.listings import build_aged_exceptions_view, build_open_breaks_view
from tieout.reports.summaries import exception_summary, monthly_summary, run_accuracy
from tieout.schema import MODEL
from tieout.sources.tables import Source, open_tables


def publish_reporting_views(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Register the nine tables and six reporting views for ad-hoc SQL, replacing earlier definitions.

    Returns the number of rows and columns that SQL finds under each view's name.
    """
    tables = open_tables(spark, source)
    detail = build_detail_view(tables, as_of)
    views = {
        "vw_reconciliation_detail": detail,
        "vw_open_breaks": build_open_breaks_view(detail),
        "vw_aged_exceptions": build_aged_exceptions_view(detail),
        "vw_monthly_reconciliation_summary": monthly_summary(spark, tables),
        "vw_exception_summary": exception_summary(spark, tables),
        "vw_reconciliation_accuracy": run_accuracy(spark, tables),
    }
    for name, rows in (
        {table.name: tables[table.name] for table in MODEL} | views
    ).items():
        rows.createOrReplaceTempView(name)
    size = "SELECT :name AS view_name, count(*) AS row_count, :width AS column_count FROM IDENTIFIER(:name)"
    return union_all(
        spark.sql(size, {"name": name, "width": len(spark.table(name).columns)})
        for name in views
    )
