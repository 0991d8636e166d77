"""Export stored results as CSV extracts and compute the dashboard metrics from those extracts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.dashboard.extracts import MONTHLY_COUNT_COLUMNS, conform_columns
from tieout.dashboard.figures import (
    aged_by_bucket,
    breaks_by_type,
    headline_figures,
    result_mix,
)
from tieout.dashboard.filters import FACETS
from tieout.defaults import AS_OF
from tieout.functions.breaks import is_open
from tieout.operators.frames import count_rows_by_table, union_all
from tieout.reports.detail import build_detail_view
from tieout.reports.layouts import (
    AGED_FILE,
    EXTRACTS,
    MATCHED_FILE,
    MONTHLY_FILE,
    OPEN_FILE,
)
from tieout.reports.listings import get_overdue_breaks
from tieout.reports.summaries import monthly_summary
from tieout.schema import RESULTS
from tieout.session import run_concurrently
from tieout.sources.csv_files import csv_writer, read_in_order, read_report_csv
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

_VERIFICATION_COLUMNS = (
    "run_date",
    "internal_amount",
    "external_amount",
    "external_reference",
    "notes",
)


def export_report_extracts(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export the open-break, aged, matched and monthly reports as CSV, overwriting previous extracts.

    For verification, returns every record as read back from CSV: its file name, position and first column, plus
    the columns most likely to be corrupted in a round trip (a date, the amounts and the free text).
    """
    extract_paths = write_extracts(
        open_tables(spark, source), Store(spark, target), as_of
    )

    def read_extract(file_name: str) -> DataFrame:
        layout = EXTRACTS[file_name]
        select_exprs = (
            name if name in layout else f"CAST(NULL AS string) AS {name}"
            for name in _VERIFICATION_COLUMNS
        )
        read_columns = [
            layout[0],
            *(name for name in _VERIFICATION_COLUMNS if name in layout),
        ]
        extract_df = read_in_order(
            spark, extract_paths[file_name], layout, read_columns
        )
        return extract_df.selectExpr(
            f"'{file_name}' AS file_name",
            "position",
            f"{layout[0]} AS first_cell",
            *select_exprs,
        )

    return union_all(
        run_concurrently(
            spark, {name: partial(read_extract, name) for name in extract_paths}
        ).values()
    )


def dashboard_refresh(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export the four extracts, rebuild the dashboard tables from them and return the headline metrics row."""
    store = Store(spark, target)
    return refresh_dashboard_from_files(
        store, write_extracts(open_tables(spark, source), store, as_of)
    )


def write_extracts(tables: Tables, store: Store, as_of: date) -> dict[str, str]:
    """Write each extract as a directory of sorted part files, each with a header, and return the directory paths."""
    is_matched = F.col("exception_code") == "MATCHED"
    detail_df = build_detail_view(tables, as_of)
    export_columns = [
        name
        for name in detail_df.columns
        if any(name in layout for layout in EXTRACTS.values())
    ]
    detail_df = materialize(
        detail_df.filter(is_open() | is_matched).selectExpr(*export_columns)
    )
    sort_columns = ("break_open_date", RESULTS.key)
    reports = {
        OPEN_FILE: detail_df.filter(is_open()).orderBy(*sort_columns),
        AGED_FILE: get_overdue_breaks(detail_df).orderBy(*sort_columns),
        MATCHED_FILE: detail_df.filter(is_matched).orderBy(RESULTS.key),
        MONTHLY_FILE: monthly_summary(tables.spark, tables),
    }
    writers = {
        name: csv_writer(df.selectExpr(*EXTRACTS[name])) for name, df in reports.items()
    }
    return run_concurrently(
        store.spark,
        {name: partial(store.publish, name, writers[name]) for name in writers},
    )


def refresh_dashboard_from_files(store: Store, paths: Mapping[str, str]) -> DataFrame:
    """Build the dashboard tables from the four extracts at `paths`, which may have been produced externally.

    Writes the row count of each file, the three chart tables and the headline metrics, and returns the headline
    metrics. A missing or empty file is treated as an empty table and logs a warning.
    """
    spark = store.spark
    extracts = run_concurrently(
        spark, {name: partial(read_report_csv, spark, paths[name]) for name in EXTRACTS}
    )
    row_counts_df = store.replace(
        "extract_row_counts", count_rows_by_table(extracts, "file_name")
    )
    for row in row_counts_df.filter("row_count = 0").collect():
        log.warning("The extract %s is missing or empty.", row.file_name)

    def with_export_id(df: DataFrame) -> DataFrame:
        return df.withColumn("export_id", F.lit(0))

    def prepare_extract(
        file_name: str, columns: Sequence[str], required_column: str | None = None
    ) -> DataFrame:
        return with_export_id(
            conform_columns(extracts[file_name], columns, required_column)
        )

    builders = {
        "headline_figures": partial(
            headline_figures,
            with_export_id(row_counts_df),
            prepare_extract(OPEN_FILE, FACETS[OPEN_FILE]),
        ),
        "result_mix_by_month": partial(
            result_mix, prepare_extract(MONTHLY_FILE, ("month", *MONTHLY_COUNT_COLUMNS))
        ),
        "open_breaks_by_type": partial(
            breaks_by_type,
            prepare_extract(OPEN_FILE, FACETS[OPEN_FILE], "exception_code"),
        ),
        "aged_by_bucket": partial(
            aged_by_bucket,
            prepare_extract(AGED_FILE, FACETS[AGED_FILE], "aging_bucket"),
        ),
    }
    dashboard_tables = {
        name: df.drop("export_id")
        for name, df in run_concurrently(spark, builders).items()
    }
    return store.replace_each(dashboard_tables)["headline_figures"]
