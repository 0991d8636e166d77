"""Jobs that write a set of reports from a single snapshot of the model."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import AS_OF
from tieout.functions.breaks import is_open
from tieout.operators.frames import count_rows_by_table, union_all
from tieout.quality.controls import control_summary
from tieout.quality.integrity import (
    FUND_MISMATCH,
    blank_reference_rows,
    fund_mismatch_rows,
    integrity_summary,
)
from tieout.quality.result_logic import (
    amount_difference_errors,
    date_difference_errors,
    result_logic_summary,
)
from tieout.reports import layouts
from tieout.reports.detail import build_detail_view
from tieout.reports.duplicates import (
    duplicate_external_groups,
    duplicate_internal_groups,
)
from tieout.reports.listings import (
    escalation_list,
    reconciliation_detail,
    results_with_code,
    worklist,
)
from tieout.reports.summaries import (
    exception_summary,
    monthly_summary,
    aggregate_result_counts,
    run_accuracy,
)
from tieout.session import run_concurrently
from tieout.sources.scratch import materialize, stage
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables
from tieout.transactions import IS_BOOKING, IS_LINE

ReportBuilders = Mapping[str, Callable[[], DataFrame]]

_REPORT_BY_CODE = {
    "MATCHED": "matched_transactions",
    "AMOUNT_MISMATCH": "amount_mismatches",
    "DATE_MISMATCH": "date_mismatches",
    "CURRENCY_MISMATCH": "currency_mismatches",
    "REFERENCE_MISMATCH": "reference_mismatches",
}
_MISMATCH_CODES = [code for code in _REPORT_BY_CODE if code != "MATCHED"]


def analysis_report_pack(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write all thirteen analysis reports, each as its own sorted table.

    The detail view is joined once, then read back for the match and break reports. The summaries share one
    aggregation of the results. Returns the row count of each report.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    detail_df = store.replace(
        "reconciliation_detail", reconciliation_detail(spark, tables, as_of)
    )
    breaks_df = _stage_report_breaks(detail_df)
    result_counts_df = stage(aggregate_result_counts(tables.results))
    inputs_by_code = {"MATCHED": detail_df} | {
        code: breaks_df.filter(F.col("mismatch") == code) for code in _MISMATCH_CODES
    }
    listings = {
        name: partial(results_with_code, inputs_by_code[code], code)
        for code, name in _REPORT_BY_CODE.items()
    }
    duplicates = {
        report.__name__: partial(report, spark, tables)
        for report in (duplicate_internal_groups, duplicate_external_groups)
    }
    summaries = {
        report.__name__: partial(report, spark, tables, tallies=result_counts_df)
        for report in (monthly_summary, exception_summary, run_accuracy)
    }
    outputs = _write_reports(
        store,
        {
            **listings,
            **_get_worklist_builders(breaks_df.filter("is_open")),
            **duplicates,
            **summaries,
        },
    )
    return count_rows_by_table(
        {"reconciliation_detail": detail_df, **outputs}, "report_name"
    )


def validation_suite(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the full validation report: three summaries, five drill-downs and two worklists.

    Failed checks never fail the job. Returns the count for each check and the row count of each list, as written.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    summaries = {
        "integrity_summary": partial(integrity_summary, spark, tables),
        "result_logic_summary": partial(result_logic_summary, spark, tables),
        "control_summary": partial(control_summary, spark, tables, as_of),
    }
    drill_downs = {
        "blank_internal_matching_reference": lambda: blank_reference_rows(
            spark, tables
        ).filter(IS_BOOKING),
        "blank_external_matching_reference": lambda: blank_reference_rows(
            spark, tables
        ).filter(IS_LINE),
        FUND_MISMATCH: partial(fund_mismatch_rows, spark, tables),
        "amount_mismatch_difference_incorrect": partial(
            amount_difference_errors, spark, tables
        ),
        "date_mismatch_difference_incorrect": partial(
            date_difference_errors, spark, tables
        ),
    }
    worklists = _get_worklist_builders(
        materialize(build_detail_view(tables, as_of).filter(is_open()))
    )
    outputs = _write_reports(store, {**summaries, **drill_downs, **worklists})

    sections = {
        name.removesuffix("_summary"): outputs[name].toDF("item", "row_count")
        for name in summaries
    }
    sections["drill_down"] = count_rows_by_table(
        {name: outputs[name] for name in drill_downs}, "item"
    )
    sections["worklist"] = count_rows_by_table(
        {name: outputs[name] for name in worklists}, "item"
    )
    return union_all(
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )


def _stage_report_breaks(detail_df: DataFrame) -> DataFrame:
    """Stage the detail needed by the mismatch reports and worklists, partitioned so each reads only its own rows."""
    report_columns = {*layouts.WORKLIST, *layouts.ESCALATION_LIST}.union(
        *(layouts.BY_CODE[code] for code in _MISMATCH_CODES)
    )
    code_col = F.col("exception_code")
    partition_columns = {
        "mismatch": F.when(code_col.isin(_MISMATCH_CODES), code_col),
        "is_open": is_open(),
    }
    breaks_df = detail_df.filter(code_col.isin(_MISMATCH_CODES) | is_open()).select(
        *sorted(report_columns.intersection(detail_df.columns))
    )
    return stage(
        breaks_df.withColumns(partition_columns), partition_by=list(partition_columns)
    )


def _get_worklist_builders(detail_df: DataFrame) -> ReportBuilders:
    return {
        "open_breaks_worklist": partial(worklist, detail_df),
        "aged_by_severity": partial(escalation_list, detail_df),
    }


def _write_reports(store: Store, builders: ReportBuilders) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return store.replace(name, builders[name]())

    return run_concurrently(
        store.spark, {name: partial(write_report, name) for name in builders}
    )
