"""Dashboard filters and their available facet values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.dashboard.extracts import parse_data_rows, read_extract_records
from tieout.operators.groups import SkewAwareGroups
from tieout.reports.layouts import AGED_FILE, OPEN_FILE
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source

# The values selected in a filter. None, the default, selects all non-null values.
Selection = Sequence[str] | None

# Filter columns for each extract, in the order they are applied.
FACETS = {
    OPEN_FILE: ("exception_code", "priority", "break_status"),
    AGED_FILE: ("aging_bucket", "priority"),
}


def extract_facet_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct values of each facet per export, numbered in code point order."""
    columns = sorted({facet for facets in FACETS.values() for facet in facets})
    facet_keys = [
        f"{file_name}/{facet}"
        for file_name, facets in FACETS.items()
        for facet in facets
    ]
    facet_values = materialize(
        parse_data_rows(read_extract_records(spark, source), list(FACETS), columns)
        .unpivot(["export_id", "file_name"], columns, "facet", "value")
        .filter(
            F.col("value").isNotNull()
            & F.concat_ws("/", "file_name", "facet").isin(*facet_keys)
        )
        .distinct()
    )
    ranked = SkewAwareGroups.of(
        facet_values, ["export_id", "file_name", "facet"]
    ).with_position(facet_values, ["value"])
    return ranked.withColumn("position", F.expr("int(position)"))


def extract_filter_open_breaks(
    spark: SparkSession,
    source: Source,
    codes: Selection = None,
    priorities: Selection = ("High", "Medium"),
    statuses: Selection = None,
) -> DataFrame:
    """Filter each export's open breaks by code, priority and status, in that order."""
    return _filter_extract(
        read_extract_records(spark, source), OPEN_FILE, (codes, priorities, statuses)
    )


def extract_filter_aged_exceptions(
    spark: SparkSession,
    source: Source,
    buckets: Selection = None,
    priorities: Selection = None,
) -> DataFrame:
    """Filter each export's aged exceptions by bucket and priority, in that order."""
    return _filter_extract(
        read_extract_records(spark, source), AGED_FILE, (buckets, priorities)
    )


def apply_filters(rows: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Apply cascading filters per export, each to the output of the previous one.

    A filter keeps the rows whose value is selected. It is skipped for an export if its column is null in all
    remaining rows, since there are no values to select from.
    """

    def apply_sequentially(
        remaining: DataFrame, export_groups: SkewAwareGroups
    ) -> DataFrame:
        for column, selection in selections.items():
            value = F.col(column)
            is_selected = (
                value.isNotNull() if selection is None else value.isin(list(selection))
            )
            with_counts = export_groups.with_totals(
                export_groups.prepare(remaining), _values=F.count(value)
            )
            remaining = with_counts.filter(is_selected | (F.col("_values") == 0)).drop(
                "_values"
            )
        return remaining

    rows = materialize(rows)
    return SkewAwareGroups.of(rows, ["export_id"]).separately(rows, apply_sequentially)


def _filter_extract(
    records: DataFrame, file_name: str, selections: Sequence[Selection]
) -> DataFrame:
    facets = FACETS[file_name]
    rows = parse_data_rows(
        records, [file_name], ["reconciliation_result_id", *facets]
    ).drop("file_name")
    return apply_filters(rows, dict(zip(facets, selections, strict=True)))
