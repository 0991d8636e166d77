"""Dashboard KPIs and chart data. Rendering is left to the visualization tool."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.dashboard.extracts import (
    MONTHLY_COUNT_COLUMNS,
    parse_data_rows,
    read_extract_records,
    extract_inventory,
)
from tieout.dashboard.filters import FACETS, Selection, apply_filters
from tieout.functions.text import parse_count, parse_date, strip
from tieout.reports.layouts import AGED_FILE, MATCHED_FILE, MONTHLY_FILE, OPEN_FILE
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source

# Labels that desks use for their highest-priority breaks.
HIGH_PRIORITY_LABELS = ("HIGH", "CRITICAL", "URGENT", "P1", "HIGH PRIORITY")


def extract_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the five KPIs for each export. A missing file or column counts as zero."""
    open_rows = parse_data_rows(
        read_extract_records(spark, source), [OPEN_FILE], ["exception_code", "priority"]
    )
    return headline_figures(extract_inventory(spark, source), open_rows).drop(
        "months_reported"
    )


def extract_breaks_by_type(
    spark: SparkSession,
    source: Source,
    codes: Selection = None,
    priorities: Selection = None,
    statuses: Selection = None,
) -> DataFrame:
    """Count filtered open breaks by exception code, for each export that has that column."""
    rows = parse_data_rows(
        read_extract_records(spark, source),
        [OPEN_FILE],
        FACETS[OPEN_FILE],
        required="exception_code",
    )
    return breaks_by_type(rows, codes, priorities, statuses)


def extract_aged_by_bucket(
    spark: SparkSession,
    source: Source,
    buckets: Selection = None,
    priorities: Selection = None,
) -> DataFrame:
    """Count filtered aged exceptions by aging bucket, for each export that has that column."""
    rows = parse_data_rows(
        read_extract_records(spark, source),
        [AGED_FILE],
        FACETS[AGED_FILE],
        required="aging_bucket",
    )
    return aged_by_bucket(rows, buckets, priorities)


def extract_result_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly matched, unmatched, mismatched and duplicate counts for each export."""
    return result_mix(
        parse_data_rows(
            read_extract_records(spark, source),
            [MONTHLY_FILE],
            ["month", *MONTHLY_COUNT_COLUMNS],
        )
    )


def headline_figures(inventory: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Compute KPIs per export from its file row counts and unfiltered open breaks."""
    priority = strip(F.translate(F.upper("priority"), "_", " "))
    flags = open_rows.select(
        "export_id",
        priority.isin(*HIGH_PRIORITY_LABELS).alias("is_urgent"),
        (F.upper("exception_code") == "REFERENCE_MISMATCH").alias(
            "is_reference_mismatch"
        ),
    )

    def row_count_sql(file_name: str) -> str:
        return f"max(if(file_name = '{file_name}', row_count, 0))"

    kpi_exprs = {
        "open_breaks": row_count_sql(OPEN_FILE),
        "aged_exceptions": row_count_sql(AGED_FILE),
        "high_priority_breaks": "count_if(is_urgent)",
        "reference_mismatches": "count_if(is_reference_mismatch)",
        "matched_transactions": row_count_sql(MATCHED_FILE),
        "months_reported": row_count_sql(MONTHLY_FILE),
    }
    combined = inventory.unionByName(flags, allowMissingColumns=True)
    return combined.groupBy("export_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in kpi_exprs.items())
    )


def breaks_by_type(
    open_rows: DataFrame,
    codes: Selection = None,
    priorities: Selection = None,
    statuses: Selection = None,
) -> DataFrame:
    return _count_by_facet(
        open_rows,
        dict(zip(FACETS[OPEN_FILE], (codes, priorities, statuses), strict=True)),
        "break_count",
    )


def aged_by_bucket(
    aged_rows: DataFrame, buckets: Selection = None, priorities: Selection = None
) -> DataFrame:
    return _count_by_facet(
        aged_rows,
        dict(zip(FACETS[AGED_FILE], (buckets, priorities), strict=True)),
        "exception_count",
    )


def result_mix(monthly_rows: DataFrame) -> DataFrame:
    """Return the rows whose month is a valid date, sorted by export and month. Duplicate months are not summed."""
    counts = {
        name.removesuffix("_count"): parse_count(F.col(name))
        for name in MONTHLY_COUNT_COLUMNS
    }
    converted = monthly_rows.withColumns(
        {"month": F.date_format(parse_date(F.col("month")), "yyyy-MM"), **counts}
    )
    # Materialize so that the filter and the sort don't each re-parse the records.
    parsed = materialize(converted.drop("file_name", *MONTHLY_COUNT_COLUMNS))
    return parsed.filter("month IS NOT NULL").orderBy("export_id", "month")


def _count_by_facet(
    rows: DataFrame, selections: Mapping[str, Selection], count_col: str
) -> DataFrame:
    """Count filtered rows by the first facet. Pre-aggregates so the filters see only distinct facet combinations."""
    category = next(iter(selections))
    return (
        apply_filters(rows.groupBy("export_id", *selections).count(), selections)
        .groupBy("export_id", F.coalesce(category, F.lit("UNKNOWN")).alias(category))
        .agg(F.sum("count").alias(count_col))
        .orderBy("export_id", F.desc(count_col), category)
    )
