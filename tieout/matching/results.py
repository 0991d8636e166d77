"""Build results from matching outcomes: run assignment, statuses, break carry-forward, aging and ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.defaults import AGING_THRESHOLD_DAYS
from tieout.functions.breaks import is_open, match_status_for_code
from tieout.functions.text import is_blank
from tieout.matching.rules import match_outstanding
from tieout.operators.frames import union_all
from tieout.operators.numbering import get_next_free_id, with_row_numbers
from tieout.schema import MONEY, RESULTS
from tieout.sources.store import Store
from tieout.sources.tables import Tables
from tieout.transactions import PAIR_ID_COLUMNS

REPLACED_RESULTS = "replaced_results"
OVERTURNED_RESULTS = "overturned_results"
REOPENED_BREAKS = "reopened_breaks"
WIDE_DIFFERENCES = "wide_differences"

# Columns that a break inherits from the open results it replaces, in addition to its age and escalation status.
CARRY_FORWARD_COLUMNS = ("prior_count", "notes_result_id", "notes")
_RESULT_COLUMNS = (
    "reconciliation_run_id",
    *PAIR_ID_COLUMNS,
    "exception_code",
    "exception_type_id",
    "exception_priority",
    "match_status",
    "break_status",
    "break_open_date",
    "amount_difference",
    "date_difference_days",
    *CARRY_FORWARD_COLUMNS,
)


def reconcile(tables: Tables, threshold_days: int = AGING_THRESHOLD_DAYS) -> DataFrame:
    """Build new results for all outstanding transactions, without assigning result ids."""
    return build_results(
        match_outstanding(tables), tables.results, tables, threshold_days
    )


def build_results(
    outcomes: DataFrame,
    stored_results: DataFrame,
    tables: Tables,
    threshold_days: int = AGING_THRESHOLD_DAYS,
) -> DataFrame:
    """Assign outcomes to runs, classify them, carry forward open breaks from `stored_results` and apply aging."""
    assigned_df = assign_runs(outcomes, tables.runs)
    classified_df = assigned_df.withColumn(
        "match_status", match_status_for_code(F.col("exception_code"))
    )
    aged_df = flag_aged_at_run_date(
        carry_forward_breaks(classified_df, stored_results), threshold_days
    )
    return aged_df.join(
        get_exception_types_by_code(tables.exception_types), "exception_code", "left"
    ).selectExpr(*_RESULT_COLUMNS)


def get_next_result_id(tables: Tables, store: Store, min_id: int = 1) -> int:
    """Return an id greater than every current or archived result id, and any referenced by an adjustment.

    Ids below `min_id` are not read.
    """
    archived_dfs = (
        store.read(name)
        for name in (REPLACED_RESULTS, OVERTURNED_RESULTS)
        if store.has(name)
    )
    used_ids = union_all(
        df.select(RESULTS.key)
        for df in (tables.results, tables.adjustments, *archived_dfs)
    )
    return max(
        get_next_free_id(used_ids.filter(F.col(RESULTS.key) >= min_id), RESULTS.key),
        min_id,
    )


def with_result_ids(results: DataFrame, first_id: int) -> DataFrame:
    """Assign deterministic, sequential ids to new results, ordered by run."""
    sort_columns = ["reconciliation_run_id", *PAIR_ID_COLUMNS, "exception_code"]
    return with_row_numbers(results, sort_columns, RESULTS.key, first_id)


def to_results_schema(
    results: DataFrame, created_at: date, *extra_columns: str
) -> DataFrame:
    """Conform new results to the results table schema, followed by `extra_columns`.

    An amount difference that overflows its column becomes null, so callers store such differences separately.
    """
    column_exprs = {name: F.col(name) for name in results.columns} | {
        "amount_difference": F.col("amount_difference").try_cast(MONEY),
        "created_at": F.lit(created_at),
    }
    schema_columns = (
        column_exprs.get(field.name, F.lit(None)).cast(field.dtype).alias(field.name)
        for field in RESULTS.fields
    )
    return results.select(*schema_columns, *extra_columns)


def explode_run_periods(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per `business_date` in its period, so a range join becomes an equi-join."""
    return runs.filter("period_start_date <= period_end_date").selectExpr(
        "reconciliation_run_id",
        "run_date",
        "explode(sequence(period_start_date, period_end_date)) AS business_date",
    )


def assign_runs(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the latest run whose period contains each outcome's date, or null if there is none."""
    # The lookup has at most one row per calendar day, regardless of the number of runs.
    latest_run = F.max(F.struct("run_date", "reconciliation_run_id")).alias("run")
    run_by_date = (
        explode_run_periods(runs)
        .groupBy("business_date")
        .agg(latest_run)
        .select("business_date", "run.*")
    )
    return outcomes.join(run_by_date, "business_date", "left")


def carry_forward_breaks(outcomes: DataFrame, stored_results: DataFrame) -> DataFrame:
    """Set each break's status and open date. Already open breaks keep their open date, escalation and latest notes."""
    note_entry = F.when(
        ~is_blank("notes"), F.struct("created_at", RESULTS.key, "notes")
    )
    prior_breaks = (
        stored_results.filter(is_open())
        .groupBy(*PAIR_ID_COLUMNS)
        .agg(
            F.expr("min(break_open_date) AS first_seen"),
            F.expr("bool_or(break_status = 'ESCALATED') AS escalated"),
            F.count("*").alias("priors"),
            F.max(note_entry).alias("noted"),
        )
    )
    return join_on_pair_ids(outcomes, prior_breaks).selectExpr(
        "* EXCEPT (first_seen, escalated, priors, noted)",
        "CASE WHEN match_status = 'MATCHED' THEN 'NOT_APPLICABLE' WHEN escalated THEN 'ESCALATED' "
        "ELSE 'OPEN' END AS break_status",
        "if(match_status = 'MATCHED', NULL, coalesce(first_seen, run_date)) AS break_open_date",
        "coalesce(priors, 0) AS prior_count",
        f"if(match_status = 'MATCHED', NULL, noted.{RESULTS.key}) AS notes_result_id",
        "if(match_status = 'MATCHED', NULL, noted.notes) AS notes",
    )


def flag_aged_at_run_date(outcomes: DataFrame, threshold_days: int) -> DataFrame:
    """Reclassify unmatched breaks as AGED_OPEN_BREAK if they are older than `threshold_days` at their run date."""
    is_overdue = F.expr("match_status = 'UNMATCHED'") & (
        F.datediff("run_date", "break_open_date") > threshold_days
    )
    exception_code = F.when(is_overdue, "AGED_OPEN_BREAK").otherwise(
        F.col("exception_code")
    )
    return outcomes.withColumn("exception_code", exception_code)


def get_exception_types_by_code(exception_types: DataFrame) -> DataFrame:
    """Return the type id and priority for each exception code, deduplicated by lowest id."""
    first_type = F.min(F.struct("exception_type_id", "exception_priority")).alias(
        "first"
    )
    return (
        exception_types.groupBy("exception_code")
        .agg(first_type)
        .select("exception_code", "first.*")
    )


def join_on_pair_ids(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join on both transaction ids using null-safe equality."""
    key_aliases = {name: f"_{name}" for name in PAIR_ID_COLUMNS}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())
