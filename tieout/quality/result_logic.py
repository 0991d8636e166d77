"""Check that stored results are internally consistent and agree with the transactions they reference."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.breaks import is_closed, is_open, match_status_for_code
from tieout.quality.integrity import count_issues
from tieout.reports.detail import get_results_with_codes, with_transactions
from tieout.schema import EXCEPTION_TYPES, RESULTS, RUNS
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, Tables, open_tables
from tieout.transactions import (
    PAIR_ID_COLUMNS,
    explode_by_transaction,
    prefilter_tables,
)

_BOTH_FOUND = "found_booking_id IS NOT NULL AND found_line_id IS NOT NULL"
_EXPECTED_AMOUNT_DIFFERENCE = "abs(internal_amount - external_amount)"
_EXPECTED_DATE_DIFFERENCE = (
    "abs(datediff(internal_settlement_date, external_value_date))"
)

# A stored amount difference may have either sign; a stored date difference must be non-negative.
_WRONG_AMOUNT_DIFFERENCE = (
    f"{_BOTH_FOUND} AND NOT abs(amount_difference) <=> {_EXPECTED_AMOUNT_DIFFERENCE}"
)
_WRONG_DATE_DIFFERENCE = (
    f"{_BOTH_FOUND} AND NOT date_difference_days <=> {_EXPECTED_DATE_DIFFERENCE}"
)

_CROSS_CHECKED_CODES = ("AMOUNT_MISMATCH", "DATE_MISMATCH", "REFERENCE_MISMATCH")


def result_logic_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of failing results for each of the thirteen consistency checks.

    The results table is scanned once, staging only the rows that could fail a check.
    """
    tables = open_tables(spark, source)
    is_candidate = reduce(
        or_,
        _build_consistency_checks().values(),
        F.col("exception_code").isin(*_CROSS_CHECKED_CODES),
    )
    columns = [name for name in RESULTS.columns if name not in ("notes", "created_at")]
    candidates = stage(
        get_results_with_codes(tables, "left")
        .filter(is_candidate)
        .select(*columns, "exception_code")
    )
    return (
        _count_consistency_issues(candidates)
        .union(_count_cross_check_issues(candidates, tables))
        .orderBy("validation_check")
    )


def amount_difference_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Return amount mismatches whose stored difference is null or disagrees with their two transactions."""
    tables = open_tables(spark, source)
    return (
        _get_mismatches(get_results_with_codes(tables), tables, "AMOUNT_MISMATCH")
        .filter(_WRONG_AMOUNT_DIFFERENCE)
        .selectExpr(
            RESULTS.key,
            *PAIR_ID_COLUMNS,
            "internal_amount",
            "external_amount",
            "amount_difference AS stored_amount_difference",
            f"{_EXPECTED_AMOUNT_DIFFERENCE} AS calculated_amount_difference",
        )
        .orderBy(RESULTS.key)
    )


def date_difference_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Return date mismatches whose stored difference is null or disagrees with their two transactions."""
    tables = open_tables(spark, source)
    return (
        _get_mismatches(get_results_with_codes(tables), tables, "DATE_MISMATCH")
        .filter(_WRONG_DATE_DIFFERENCE)
        .selectExpr(
            RESULTS.key,
            *PAIR_ID_COLUMNS,
            "internal_settlement_date AS settlement_date",
            "external_value_date AS value_date",
            "date_difference_days AS stored_date_difference_days",
            f"{_EXPECTED_DATE_DIFFERENCE} AS calculated_date_difference_days",
        )
        .orderBy(RESULTS.key)
    )


def double_counted_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions in multiple results of a run, ignoring duplicates, which share a counterpart by design."""
    results = open_tables(spark, source).results.filter("match_status <> 'DUPLICATE'")
    group_columns = [RUNS.key, "side", "transaction_id"]
    return (
        explode_by_transaction(results, RUNS.key, RESULTS.key, EXCEPTION_TYPES.key)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("result_count"),
            F.count_distinct(EXCEPTION_TYPES.key).alias("exception_type_count"),
            F.min(RESULTS.key).alias("first_result_id"),
            F.max(RESULTS.key).alias("last_result_id"),
        )
        .filter("result_count > 1")
    )


def _count_consistency_issues(results: DataFrame) -> DataFrame:
    return count_issues(results, **_build_consistency_checks())


def _build_consistency_checks() -> dict[str, Column]:
    is_matched = F.expr("match_status = 'MATCHED'")
    is_one_sided = F.expr(
        "internal_transaction_id IS NULL OR external_transaction_id IS NULL"
    )
    open_date = F.col("break_open_date")
    resolved_date = F.col("break_resolved_date")
    expected_status = match_status_for_code(F.col("exception_code"))
    return dict(
        open_or_escalated_break_missing_open_date=is_open() & open_date.isNull(),
        resolved_or_closed_break_missing_resolved_date=is_closed()
        & resolved_date.isNull(),
        resolved_date_before_open_date=resolved_date < open_date,
        not_applicable_break_not_matched=F.expr("break_status = 'NOT_APPLICABLE'")
        & ~is_matched,
        matched_result_with_break_dates=is_matched
        & F.coalesce(open_date, resolved_date).isNotNull(),
        matched_result_missing_transaction_side=is_matched & is_one_sided,
        matched_result_has_nonzero_amount_difference=is_matched
        & F.expr("amount_difference <> 0"),
        matched_result_has_nonzero_date_difference=is_matched
        & F.expr("date_difference_days <> 0"),
        mismatch_result_missing_transaction_side=(expected_status == "MISMATCH")
        & is_one_sided,
        exception_code_match_status_inconsistency=expected_status
        != F.col("match_status"),
    )


def _count_cross_check_issues(results: DataFrame, tables: Tables) -> DataFrame:
    mismatches = _get_mismatches(results, tables, *_CROSS_CHECKED_CODES)
    return count_issues(
        mismatches.join(
            tables.runs.selectExpr(RUNS.key, "true AS run_exists"), RUNS.key, "left"
        ),
        amount_mismatch_difference_incorrect=F.expr(
            f"exception_code = 'AMOUNT_MISMATCH' AND {_WRONG_AMOUNT_DIFFERENCE}"
        ),
        date_mismatch_difference_incorrect=F.expr(
            f"exception_code = 'DATE_MISMATCH' AND {_WRONG_DATE_DIFFERENCE}"
        ),
        reference_mismatch_status_incorrect=F.expr(
            "exception_code = 'REFERENCE_MISMATCH' AND run_exists AND reference_status <> exception_code"
        ),
    )


def _get_mismatches(results: DataFrame, tables: Tables, *codes: str) -> DataFrame:
    mismatches = results.filter(F.col("exception_code").isin(*codes))
    return with_transactions(mismatches, prefilter_tables(tables, mismatches))
