"""Incrementally update a completed close without a full recompute.

Reconciling the items a close left open reproduces the same results, so a delivery can only affect a scope bounded by
the matching rules. The first four rules match within one reference, so a changed transaction can affect both its old
and its new reference. The last rule matches the remaining transactions within one cash key, which extends the scope
to the cash key of every transaction in those references, and no further. These transactions form the *rematch scope*.
To find which of them reach the last rule, the other transactions in their references are also matched as context,
but their stored results are left unchanged.

Outstanding transactions are persisted in `open_items`, so computing the scope never scans the ledger.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.codes import EXTERNAL, INTERNAL
from tieout.defaults import AS_OF
from tieout.functions.breaks import is_open
from tieout.ingest.staged import merge_staged_transactions
from tieout.matching.overturns import (
    InvalidatedMatches,
    filter_results_by_transactions,
    find_invalidated_matches,
)
from tieout.matching.results import (
    OVERTURNED_RESULTS,
    REPLACED_RESULTS,
    WIDE_DIFFERENCES,
    to_results_schema,
    build_results,
    get_next_result_id,
    with_result_ids,
)
from tieout.matching.rules import match
from tieout.operators.numbering import get_next_free_id
from tieout.operators.pruning import KeySet
from tieout.plans.close import (
    PROVENANCE_COLUMNS,
    CloseOperation,
    period_close,
    report_wide_differences,
)
from tieout.plans.open_items import OpenItems, write_open_items, get_open_items_label
from tieout.reports.summaries import monthly_summary, apply_monthly_summary_delta
from tieout.schema import BOOKINGS, EXCEPTION_TYPES, LINES, RESULTS, RUNS, TRANSACTIONS
from tieout.session import run_concurrently
from tieout.sources.scratch import stage
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables
from tieout.transactions import (
    PAIR_ID_COLUMNS,
    NON_COMPARED_COLUMNS,
    get_all_transactions,
    union_transactions,
    explode_by_transaction,
    outstanding,
)

MONTHLY_SUMMARY = "monthly_summary"
RESULT_CHANGES = "result_changes"

_RESULT_DIFF_COLUMNS = [
    *PAIR_ID_COLUMNS,
    "exception_code",
    RUNS.key,
    "match_status",
    "break_status",
    "break_open_date",
    "amount_difference",
    "date_difference_days",
]
_RESULT_CONTENT_COLUMNS = [*_RESULT_DIFF_COLUMNS, "exception_type_id", "notes"]


def incremental_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    delivery: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply late-arriving and corrected transactions to a closed target, recomputing only the affected results.

    Staged bookings and lines in the `delivery` directory (default: the source) are merged or quarantined exactly once.
    Invalidated matches move to `overturned_results`, and superseded open results move to `replaced_results`. The
    results table then equals that of a full reconciliation, but all other results keep their ids and data files.
    Everything is published atomically, along with the updated `monthly_summary`. Adjustments are not applied.

    If the target has not been closed yet, `period_close` runs first. If anything else has modified it since its last
    close, all outstanding transactions are reconciled again. See `period_close` for `strict`. Returns `result_changes`:
    each combination of result attributes whose row count changed, with its `count_before` and `count_after`.
    """
    books = Books.open(spark, source, target)
    close = CloseOperation("incremental", books, as_of)
    if not close.dates():
        period_close(spark, source, books.store.folder, as_of, strict)
    close.require_latest()
    is_undisturbed = close.is_undisturbed()
    revision = books.store.revision()

    with books.changing(strict) as pending:
        delivery_tables = open_tables(spark, delivery) if delivery else None
        setup_tasks = {
            "items": partial(
                _prepare_open_items, books.tables, pending.store, is_undisturbed
            ),
            "merge": partial(
                merge_staged_transactions, pending, as_of, delivery_tables
            ),
        }
        min_free_id = run_concurrently(spark, setup_tasks)["items"]
        invalidated = find_invalidated_matches(
            pending, revision if is_undisturbed else 0, NON_COMPARED_COLUMNS
        )
        invalidated_df = invalidated.matches.select(*RESULTS.columns)
        invalidated_ids = KeySet.of(invalidated_df, [RESULTS.key])
        tables = pending.tables.replacing(
            reconciliation_results=invalidated_ids.outside(pending.current(RESULTS))
        )

        change_dfs = (
            pending.changes(table).filter(F.col("revision") > revision)
            for table in TRANSACTIONS
        )
        stale_df, fresh_df = _get_affected_items(
            books.tables, *change_dfs, invalidated, invalidated_ids
        )
        open_items, breaks_df = OpenItems.after(
            pending.store, stale_df, fresh_df
        ), tables.results.filter(is_open())
        scope_ids, context_df = (
            _get_rematch_scope(open_items)
            if is_undisturbed
            else (None, open_items.whole())
        )
        outcomes_df = match(context_df.select(*fresh_df.columns))
        if scope_ids:
            breaks_df, outcomes_df = filter_results_by_transactions(
                breaks_df, *scope_ids
            ), filter_results_by_transactions(stage(outcomes_df), *scope_ids)
        old_df = stage(breaks_df)
        new_df = stage(build_results(outcomes_df, old_df, tables))
        settled_df = context_df.join(
            explode_by_transaction(new_df.filter(~is_open())),
            ["side", "transaction_id"],
            "left_semi",
        )

        before_df = stage(_enrich_results(old_df.unionByName(invalidated_df), pending))
        label = CloseOperation("incremental", pending, as_of).label()
        first_id = get_next_result_id(
            pending.tables,
            pending.store,
            max(min_free_id, get_next_free_id(before_df, RESULTS.key)),
        )
        write_tasks = {
            "results": partial(
                _replace_results,
                pending,
                before_df,
                invalidated_ids,
                new_df,
                first_id,
                as_of,
                label,
            ),
            "items": partial(open_items.update, settled_df, f"{label}.{first_id}"),
            "changes": partial(
                pending.store.replace,
                RESULT_CHANGES,
                _diff_results(before_df, new_df),
                label=label,
            ),
        }
        outputs = run_concurrently(spark, write_tasks)
        _update_monthly_summary(books, pending, *outputs["results"])
        return outputs["changes"]


def _prepare_open_items(tables: Tables, store: Store, is_undisturbed: bool) -> int:
    """Rebuild the open items unless the last close left them current. Return a lower bound for free result ids."""
    close_label, _, first_id = get_open_items_label(store).rpartition(".")
    if is_undisturbed and close_label == store.labels(RESULTS.name)[-1]:
        return int(first_id)
    write_open_items(store, outstanding(get_all_transactions(tables), tables.results))
    return 1


def _get_affected_items(
    before: Tables,
    booking_changes_df: DataFrame,
    line_changes_df: DataFrame,
    invalidated: InvalidatedMatches,
    invalidated_ids: KeySet,
) -> tuple[DataFrame, DataFrame]:
    """Return the outstanding items before and after the merge, among transactions that were merged or lost a match.

    Avoids rescanning the ledger: the change log has the before and after images of the merged transactions, and
    `invalidated` has the rest.
    """
    booking_ids, line_ids = (
        KeySet.of(
            changes_df.select(table.key).union(invalidated.matches.select(table.key)),
            [table.key],
        )
        for table, changes_df in (
            (BOOKINGS, booking_changes_df),
            (LINES, line_changes_df),
        )
    )
    settled_results_df = before.results.filter(~is_open()).select(
        RESULTS.key, *PAIR_ID_COLUMNS, "break_status"
    )
    settled_results_df = stage(
        filter_results_by_transactions(settled_results_df, booking_ids, line_ids)
    )
    preimage_df, postimage_df = (
        union_transactions(
            *(
                changes_df.filter(F.isnotnull(image_col)).select(f"{image_col}.*")
                for changes_df in (booking_changes_df, line_changes_df)
            )
        )
        for image_col in ("was", "now")
    )
    affected_df = union_transactions(
        booking_ids.within(invalidated.bookings), line_ids.within(invalidated.lines)
    )
    unchanged_df = stage(
        affected_df.join(postimage_df, ["side", "transaction_id"], "left_anti")
    )
    before_df = unchanged_df.unionByName(preimage_df)
    after_df = unchanged_df.unionByName(postimage_df)

    def stage_outstanding(
        transactions_df: DataFrame, results_df: DataFrame
    ) -> DataFrame:
        return stage(outstanding(transactions_df, results_df))

    tasks = {
        "stale": partial(stage_outstanding, before_df, settled_results_df),
        "fresh": partial(
            stage_outstanding, after_df, invalidated_ids.outside(settled_results_df)
        ),
    }
    outputs = run_concurrently(before.spark, tasks)
    return outputs["stale"], outputs["fresh"]


def _get_rematch_scope(open_items: OpenItems) -> tuple[list[KeySet], DataFrame]:
    """Return the booking and line ids to rematch, and all outstanding transactions that share their references."""
    changed_dfs = open_items.stale, open_items.fresh
    scope_df = open_items.sharing(
        "cash", *changed_dfs, open_items.sharing("reference", *changed_dfs)
    )
    scope_ids = [
        KeySet.of(
            scope_df.filter(F.col("side") == side).select(
                F.col("transaction_id").alias(key)
            ),
            [key],
        )
        for side, key in zip((INTERNAL, EXTERNAL), PAIR_ID_COLUMNS, strict=True)
    ]
    return scope_ids, open_items.sharing("reference", scope_df)


def _enrich_results(results_df: DataFrame, books: Books) -> DataFrame:
    """Add `exception_code` to stored results and restore any amount difference that overflowed its column."""
    result_ids = KeySet.of(results_df, [RESULTS.key])
    store = books.store
    stored_codes_df = result_ids.within(
        store.read(RESULTS.name, f"{RESULTS.key} bigint, exception_code string")
    )
    overflow_df = result_ids.within(
        store.read_or_empty(
            WIDE_DIFFERENCES, f"{RESULTS.key} bigint, amount_difference decimal(19,2)"
        )
    )
    code_lookup_df = books.source.exception_types.selectExpr(
        "exception_type_id", "exception_code AS listed_code"
    )
    return (
        results_df.withColumn("row", F.struct(*RESULTS.columns))
        .join(stored_codes_df, RESULTS.key)
        .join(
            overflow_df.withColumnRenamed("amount_difference", "wide"),
            RESULTS.key,
            "left",
        )
        .join(code_lookup_df, "exception_type_id", "left")
        .withColumn("exception_code", F.coalesce("exception_code", "listed_code"))
        .withColumn("amount_difference", F.coalesce("amount_difference", "wide"))
        .select(RESULTS.key, *_RESULT_CONTENT_COLUMNS, "row")
    )


def _diff_results(before: DataFrame, after: DataFrame) -> DataFrame:
    combined_df = before.select(
        *_RESULT_DIFF_COLUMNS, F.lit(False).alias("is_new")
    ).union(after.select(*_RESULT_DIFF_COLUMNS, F.lit(True)))
    count_exprs = (
        F.expr("count_if(NOT is_new) AS count_before"),
        F.expr("count_if(is_new) AS count_after"),
    )
    return (
        combined_df.groupBy(*_RESULT_DIFF_COLUMNS)
        .agg(*count_exprs)
        .filter("count_before <> count_after")
    )


def _replace_results(
    books: Books,
    before: DataFrame,
    withdrawn: KeySet,
    new: DataFrame,
    first_id: int,
    as_of: date,
    label: str,
) -> tuple[DataFrame, DataFrame]:
    """Archive superseded and invalidated results, and insert new results that differ from every open one.

    Returns the removed rows and the inserted rows.
    """
    store = books.store
    content_col = F.struct(*_RESULT_CONTENT_COLUMNS).alias("content")
    open_df = withdrawn.outside(before)
    new = new.select("*", content_col)
    existing_df = open_df.groupBy(content_col).agg(
        F.min(RESULTS.key).alias(RESULTS.key)
    )
    added_df = with_result_ids(
        stage(new.join(existing_df, "content", "left_anti").drop("content")), first_id
    )
    replaced_df = stage(
        open_df.join(
            existing_df.join(new, "content", "left_semi"), RESULTS.key, "left_anti"
        ).select("row.*")
    )
    invalidated_df = withdrawn.within(before).select("row.*")
    inserts_df = to_results_schema(added_df, as_of, *PROVENANCE_COLUMNS)
    write_tasks = {
        "replaced": partial(
            store.append,
            REPLACED_RESULTS,
            replaced_df.withColumn("replaced_on", F.lit(as_of)),
        ),
        "overturned": partial(store.append, OVERTURNED_RESULTS, invalidated_df),
        "wide": partial(report_wide_differences, store, added_df),
        "table": partial(
            books.update, RESULTS, inserts_df, replaced_df.union(invalidated_df), label
        ),
    }
    run_concurrently(store.spark, write_tasks)
    return replaced_df.union(invalidated_df), inserts_df.select(*RESULTS.columns)


def _update_monthly_summary(
    before: Books, after: Books, removed_df: DataFrame, added_df: DataFrame
) -> None:
    """Update the monthly summary, whose label records the version of the tables it was computed from.

    If the label matches the version before this close, only the delta is applied. Otherwise it is fully recomputed.
    """
    store, tables = after.store, after.tables
    old_version, new_version = (
        snapshot.version(RESULTS.name, RUNS.name, EXCEPTION_TYPES.name)
        for snapshot in (before.tables, tables)
    )
    if store.labels(MONTHLY_SUMMARY)[-1:] == [old_version]:
        summary_df = apply_monthly_summary_delta(
            store.read(MONTHLY_SUMMARY), removed_df, added_df, tables
        )
    else:
        summary_df = monthly_summary(store.spark, tables)
    store.replace(MONTHLY_SUMMARY, summary_df, label=new_version)
