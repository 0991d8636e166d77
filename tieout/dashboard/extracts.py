"""Parse the CSV extracts that desks deliver and map their varying headers to canonical column names.

The `report_extracts` table holds one row per CSV record, so a large file can be read by many tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.csv_records import cell_value, column_names, split_record
from tieout.functions.text import is_blank
from tieout.reports.layouts import AGED_FILE, EXTRACTS, OPEN_FILE
from tieout.schema import REPORT_EXTRACTS
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables

# Accepted header names for each canonical column, in order of preference.
COLUMN_ALIASES = {
    "exception_code": (
        "exception_code",
        "exception_type_code",
        "exception_type",
        "break_type",
    ),
    "priority": ("priority", "priority_level", "exception_priority"),
    "break_status": (
        "break_status",
        "status",
        "reconciliation_status",
        "result_status",
    ),
    "aging_bucket": ("aging_bucket", "age_bucket"),
    "month": (
        "reconciliation_month",
        "reporting_month",
        "month",
        "run_month",
        "period_month",
    ),
}

# The monthly counts are the only columns whose names are matched case-sensitively.
MONTHLY_COUNT_COLUMNS = (
    "matched_count",
    "unmatched_count",
    "mismatch_count",
    "duplicate_count",
)

_FILE_KEY = ("export_id", "file_name")
_LINE_BUCKET_BITS = 14
_BREAK_COLUMNS = (
    "reconciliation_result_id",
    "exception_code",
    "priority",
    "break_status",
    "aging_bucket",
    "fund_code",
    "account_number",
    "notes",
)


def extract_conform(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the open and aged breaks of all exports into `conformed_breaks`, using canonical column names."""
    breaks = parse_data_rows(
        read_extract_records(spark, source), [OPEN_FILE, AGED_FILE], _BREAK_COLUMNS
    )
    return Store(spark, target).replace("conformed_breaks", breaks)


def extract_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Count the data rows in each export's four extracts and flag those that are missing or empty."""
    is_non_blank = ~is_blank("line_text")
    file_name = F.col("file_name")
    record_counts = F.array(
        *(F.count_if(is_non_blank & (file_name == name)) for name in EXTRACTS)
    )
    return (
        read_extract_records(spark, source)
        .groupBy("export_id")
        .agg(F.map_from_arrays(F.lit(list(EXTRACTS)), record_counts).alias("files"))
        .selectExpr("export_id", "explode(files) AS (file_name, records)")
        .selectExpr(
            *_FILE_KEY,
            "greatest(records - 1, 0) AS row_count",
            "records <= 1 AS is_missing_or_empty",
        )
    )


def read_extract_records(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)[REPORT_EXTRACTS.name]


def parse_data_rows(
    records: DataFrame,
    file_names: Sequence[str],
    columns: Sequence[str],
    required: str | None = None,
) -> DataFrame:
    """Parse the data rows of the given files into export_id, file_name, line_no and `columns` as strings.

    A file's first non-blank record is its header. A value is null if the column is missing from the header, the
    record is too short or the cell is empty. Files whose header lacks the `required` column are skipped.
    """
    records = records.filter(
        F.col("file_name").isin(*file_names) & ~is_blank("line_text")
    )
    # Salt the join key with a line bucket and replicate the header per bucket, so large files don't skew the join.
    records = records.withColumn("stretch", F.shiftright("line_no", _LINE_BUCKET_BITS))
    column_indexes = (_header_index(name).alias(f"place_of_{name}") for name in columns)
    headers = materialize(
        records.groupBy(*_FILE_KEY)
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header"),
            F.collect_set("stretch").alias("stretches"),
        )
        .withColumn("last_to_first", F.reverse(column_names(F.col("header"))))
        .withColumn("in_lower_case", F.reverse(column_names(F.lower("header"))))
        .select(*_FILE_KEY, "header_no", "stretches", *column_indexes)
        .selectExpr("* EXCEPT (stretches)", "explode(stretches) AS stretch")
    )
    if required:
        headers = headers.filter(f"place_of_{required} IS NOT NULL")
    return (
        records.join(headers, [*_FILE_KEY, "stretch"])
        .filter("line_no > header_no")
        .withColumn("cells", split_record(F.col("line_text")))
        .selectExpr(
            *_FILE_KEY,
            "line_no",
            *(f"get(cells, place_of_{name}) AS {name}" for name in columns),
        )
        .withColumns({name: cell_value(F.col(name)) for name in columns})
    )


def conform_columns(
    report: DataFrame, columns: Sequence[str], required: str | None = None
) -> DataFrame:
    """Resolve canonical columns as `parse_data_rows` does, for a single report that is already a DataFrame."""

    def find_index(column: str) -> int | None:
        names = (
            report.columns
            if column in MONTHLY_COUNT_COLUMNS
            else map(str.lower, report.columns)
        )
        index_by_name = {name: index for index, name in enumerate(names)}
        return next(
            (
                index_by_name[alias]
                for alias in _get_aliases(column)
                if alias in index_by_name
            ),
            None,
        )

    positional = report.toDF(*(f"_{index}" for index in range(len(report.columns))))
    source_exprs = {
        column: "NULL" if find_index(column) is None else f"_{find_index(column)}"
        for column in columns
    }
    conformed = positional.selectExpr(
        *(f"string({expr}) AS {column}" for column, expr in source_exprs.items())
    )
    return conformed.filter(F.lit(required is None or find_index(required) is not None))


def _get_aliases(column: str) -> Sequence[str]:
    return COLUMN_ALIASES.get(column, (column,))


def _header_index(column: str) -> Column:
    """Return the header index of the column's first matching alias. Duplicate names resolve to the last one."""
    names_col = "last_to_first" if column in MONTHLY_COUNT_COLUMNS else "in_lower_case"
    matching_aliases = f"filter(array({', '.join(map(repr, _get_aliases(column)))}), name -> array_contains({names_col}, name))"
    return F.expr(
        f"int(size({names_col}) - array_position({names_col}, get({matching_aliases}, 0)))"
    )
