"""The reconciliation job and its results table, partitioned by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.defaults import AGING_THRESHOLD_DAYS
from tieout.matching.results import CARRY_FORWARD_COLUMNS, reconcile, with_result_ids
from tieout.operators.numbering import get_next_free_id
from tieout.schema import BOOKINGS, LINES, RESULTS, RUNS
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables
from tieout.transactions import (
    get_all_transactions,
    explode_by_transaction,
    outstanding,
)

RUN_RESULTS = "run_results"
_RUN_RESULTS_SCHEMA = """reconciliation_result_id bigint, reconciliation_run_id bigint, internal_transaction_id bigint,
    external_transaction_id bigint, exception_code string, exception_type_id bigint, exception_priority string,
    match_status string, break_status string, break_open_date date, amount_difference decimal(19,2),
    date_difference_days int"""


class IncompleteRunError(RuntimeError):
    """Raised when outstanding transactions are missing from the results."""


def reconciliation_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    threshold_days: int = AGING_THRESHOLD_DAYS,
    only_run: int | None = None,
) -> DataFrame:
    """Reconcile all outstanding transactions and write the results, partitioned by run.

    Outcomes are assigned to runs and classified; breaks that were already open keep their age and escalation.
    Nothing is written unless every outstanding transaction appears in a result. Outcomes dated outside every run's
    period are also written to `outcomes_without_run`. Rerunning the job overwrites all previous results.

    With `only_run`, only that run's results are replaced. Other runs keep their results and the transactions in them,
    and all remaining transactions are rematched; an outcome dated in another run is appended to that run.
    Use `read_run_results` to read the results with these replacements applied.
    """
    storage = Books.open(spark, source, target)
    tables, store = storage.tables, storage.store
    if only_run is None:
        results = _build_new_results(tables, tables.results, threshold_days)
        stored_results = store.replace(RUN_RESULTS, results, partition_by=[RUNS.key])
    else:
        stored_results = _replace_run(tables, store, only_run, threshold_days)
    store.replace(
        "outcomes_without_run", stored_results.filter(F.col(RUNS.key).isNull())
    )
    return stored_results


def validate_completeness(results: DataFrame, tables: Tables) -> None:
    outstanding_df = outstanding(get_all_transactions(tables), tables.results)
    missing_count = outstanding_df.join(
        explode_by_transaction(results).distinct(),
        ["transaction_id", "side"],
        "left_anti",
    ).count()
    if missing_count:
        raise IncompleteRunError(
            f"{missing_count} outstanding transactions are in no result."
        )


def read_run_results(store: Store) -> DataFrame:
    """Read the stored results, applying all single-run replacements in order."""
    results = store.read(RUN_RESULTS, _RUN_RESULTS_SCHEMA)
    replacement_store = _get_replacement_store(store)
    for name in replacement_store.names():
        other_run_results = results.filter(
            ~F.col(RUNS.key).eqNullSafe(int(name.partition("_run_")[2]))
        )
        results = replacement_store.read(name, _RUN_RESULTS_SCHEMA).unionByName(
            other_run_results
        )
    return results


def _build_new_results(
    tables: Tables, used_ids: DataFrame, threshold_days: int
) -> DataFrame:
    results = with_result_ids(
        reconcile(tables, threshold_days).drop(*CARRY_FORWARD_COLUMNS),
        get_next_free_id(used_ids, RESULTS.key),
    )
    validate_completeness(results, tables)
    return results


def _replace_run(
    tables: Tables, store: Store, run_id: int, threshold_days: int
) -> DataFrame:
    """Recompute one run. Each outstanding transaction ends up in another run's results or the new ones, never both."""
    existing_results = read_run_results(store)
    other_run_results = existing_results.filter(~F.col(RUNS.key).eqNullSafe(run_id))
    unassigned_transactions = {
        table.name: tables[table.name].join(
            other_run_results.select(table.key).distinct(), table.key, "left_anti"
        )
        for table in (BOOKINGS, LINES)
    }
    used_ids = existing_results.select(RESULTS.key).union(
        tables.results.select(RESULTS.key)
    )
    results = _build_new_results(
        tables.replacing(**unassigned_transactions), used_ids, threshold_days
    )
    replacement_store = _get_replacement_store(store)
    replacement_store.replace(
        f"{len(replacement_store.names()):06d}_run_{run_id}", results
    )
    return read_run_results(store)


def _get_replacement_store(store: Store) -> Store:
    """Return the store for single-run replacements, nested in the results path so a full overwrite supersedes them."""
    return Store(store.spark, f"{store.paths(RUN_RESULTS)[0]}/_replaced_runs")
