"""Idempotent, restartable period close jobs.

A close always starts from the current tables in the target, and publishes its results in a write labelled with its
as-of date and input versions. These labels determine what a rerun does:

- Interrupted before publishing: resume after the last completed stage, unless an input has changed.
- Published, with no changes since: rewrite only the reports.
- An input or the results have changed since: run the close again on the current tables.
- A later close is published: write nothing. Return the reports originally written, or raise `SupersededCloseError`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.defaults import AS_OF
from tieout.functions.breaks import days_open, is_open
from tieout.ingest.staged import merge_staged_transactions
from tieout.matching.corrections import resolve_open_breaks
from tieout.matching.lifecycle import close_adjusted_breaks
from tieout.matching.results import (
    REPLACED_RESULTS,
    WIDE_DIFFERENCES,
    to_results_schema,
    get_next_result_id,
    reconcile,
    with_result_ids,
)
from tieout.operators.numbering import get_next_free_id
from tieout.quality.result_logic import result_logic_summary
from tieout.reports.listings import open_breaks_worklist
from tieout.reports.summaries import exception_summary, monthly_summary
from tieout.schema import ADJUSTMENTS, BOOKINGS, EXCEPTION_TYPES, LINES, RESULTS, RUNS
from tieout.session import run_concurrently
from tieout.sources.store import Store, source_file_column
from tieout.sources.tables import Source, Tables
from tieout.transactions import PAIR_ID_COLUMNS

log = logging.getLogger(__name__)

# Stored with each new result, in addition to the declared schema.
PROVENANCE_COLUMNS = {
    "exception_code": "string",
    "prior_count": "bigint",
    "notes_result_id": "bigint",
}

_MATCHING_INPUT_TABLES = [
    table.name for table in (BOOKINGS, LINES, RUNS, EXCEPTION_TYPES)
]
_MAX_MONEY_VALUE = Decimal("9999999999999999.99")


class SupersededCloseError(RuntimeError):
    """Raised when a close has already been published for a later date."""


def period_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Close the period: apply adjustments, reconcile outstanding transactions, validate and report monthly accuracy.

    Breaks still open after the adjustments are archived in `replaced_results` and replaced by new results that inherit
    their age, escalation and latest notes. Writes the final `reconciliation_results`, `result_logic_summary` and
    `monthly_summary` to the target, and returns `monthly_summary`. The job is idempotent and restartable: it never
    applies a stage twice, recomputes if its inputs have changed, and never overwrites a later close. With `strict`, it
    fails if an inserted or updated result would violate a constraint, for example by not belonging to any run.
    """
    close = CloseOperation("period", Books.open(spark, source, target), as_of, strict)
    reports = {
        job.__name__: partial(job, spark)
        for job in (result_logic_summary, monthly_summary)
    }
    return close.run(lambda tables: tables.results.filter(is_open()), reports)[
        "monthly_summary"
    ]


def break_lifecycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Resolve breaks using new transactions, corrections and adjustments, reconcile the rest, and report open breaks.

    Equivalent to `resolve_breaks` followed by `period_close`, but publishes the results once. It is also idempotent.
    Also writes the `open_breaks_worklist`, `exception_summary` and `result_logic_summary` of the final table.
    Returns `remaining_breaks` with each break's age, the number of open results it replaced and its latest notes.
    If the close fails `strict` validation, the merge of valid staged rows is not rolled back.
    """
    books = Books.open(spark, source, target)
    close = CloseOperation("lifecycle", books, as_of, strict)
    if not close.later_dates():
        merge_staged_transactions(books, as_of)
    reports = {
        "remaining_breaks": lambda _: _get_remaining_breaks(books.store, as_of),
        "open_breaks_worklist": partial(open_breaks_worklist, spark, as_of=as_of),
        "exception_summary": partial(exception_summary, spark),
        "result_logic_summary": partial(result_logic_summary, spark),
    }
    return close.run(partial(resolve_open_breaks, as_of=as_of), reports)[
        "remaining_breaks"
    ]


@dataclass(frozen=True)
class CloseOperation:
    """A single close and its status relative to the closes already published to the target."""

    kind: str
    books: Books
    as_of: date
    strict: bool = False

    def label(self) -> str:
        tables = self.books.tables
        versions = f"{tables.version(ADJUSTMENTS.name)}.{tables.version(*_MATCHING_INPUT_TABLES)}"
        return f"close.{self.as_of:%Y%m%d}.{self.kind}.{versions}"

    def dates(self) -> list[date]:
        labels = self.books.store.labels(RESULTS.name)
        return [
            date.fromisoformat(label.split(".")[1])
            for label in labels
            if label.startswith("close.")
        ]

    def later_dates(self) -> list[date]:
        return [close_date for close_date in self.dates() if close_date > self.as_of]

    def require_latest(self) -> None:
        if later_dates := self.later_dates():
            raise SupersededCloseError(
                f"The books are closed as of {max(later_dates)}, and were not closed as of {self.as_of} on these inputs."
            )

    def is_undisturbed(self) -> bool:
        """Return whether the results were last written by a close and its matching inputs are unchanged."""
        latest_label = "".join(self.books.store.labels(RESULTS.name)[-1:])
        return latest_label.startswith("close.") and latest_label.endswith(
            self.books.tables.version(*_MATCHING_INPUT_TABLES)
        )

    def run(
        self,
        get_open_breaks: Callable[[Tables], DataFrame],
        reports: Mapping[str, Callable[[Tables], DataFrame]],
    ) -> dict[str, DataFrame]:
        """Publish the close and its reports. `get_open_breaks` returns the open results, and may resolve some of them."""
        store, label = self.books.store, self.label()
        if (later_dates := self.later_dates()) and all(
            label in store.labels(name) for name in reports
        ):
            log.warning(
                "The close of %s stands. Returning what was reported on %s.",
                max(later_dates),
                self.as_of,
            )
            return {name: store.read_labelled(name, label) for name in reports}
        self.require_latest()

        if store.labels(RESULTS.name)[-1:] != [label]:
            with self.books.changing(self.strict) as pending:
                self._publish(pending, get_open_breaks, label)
        closed_tables = self.books.tables

        def write_report(name: str) -> DataFrame:
            return store.replace(name, reports[name](closed_tables), label=label)

        return run_concurrently(
            store.spark, {name: partial(write_report, name) for name in reports}
        )

    def _publish(
        self, books: Books, get_open_breaks: Callable[[Tables], DataFrame], label: str
    ) -> None:
        """Run the adjustment and reconciliation stages and write the results. Stages store only the changed results."""
        tables = books.tables
        store = books.store
        as_of = self.as_of
        stage_store = Store(
            store.spark,
            f"{store.folder}/_stages/{label}.{tables.version(RESULTS.name)}",
        )
        settled_df = tables.results.filter(~is_open()).select(*RESULTS.columns)
        adjusted_df = stage_store.once(
            "adjusted",
            lambda: close_adjusted_breaks(
                get_open_breaks(tables), tables.adjustments, as_of
            ),
        ).select(*RESULTS.columns)
        adjusted_tables = tables.replacing(
            reconciliation_results=settled_df.union(adjusted_df)
        )

        def build_new_results() -> DataFrame:
            # No id up to the newest break's is available, so the search can skip earlier results.
            first_id = get_next_result_id(
                tables, store, get_next_free_id(adjusted_df, RESULTS.key)
            )
            return with_result_ids(reconcile(adjusted_tables), first_id)

        new_results_df = stage_store.once("reconciled", build_new_results)
        history_df = adjusted_df.filter(is_open()).withColumn(
            "replaced_on", F.lit(as_of)
        )
        writes = {
            "history": partial(store.append, REPLACED_RESULTS, history_df),
            "wide differences": partial(report_wide_differences, store, new_results_df),
            "results": partial(
                _replace_open_results,
                books,
                adjusted_df,
                to_results_schema(new_results_df, as_of, *PROVENANCE_COLUMNS),
                label,
            ),
        }
        run_concurrently(store.spark, writes)


def _replace_open_results(
    books: Books, adjusted: DataFrame, added: DataFrame, label: str
) -> None:
    """Replace the open results, writing them to separate files so the next close does not rewrite settled history."""
    store = books.store
    results_df = books.current(RESULTS)
    split_by_status_df = added.filter(~is_open()).union(added.filter(is_open()))
    output_df = adjusted.filter(~is_open()).unionByName(
        split_by_status_df, allowMissingColumns=True
    )
    if not store.has(RESULTS.name):
        settled_df = results_df.filter(~is_open()).select(*RESULTS.columns)
        store.replace(
            RESULTS.name,
            settled_df.unionByName(output_df, allowMissingColumns=True),
            label=label,
        )
        return
    affected_files = [
        file
        for (file,) in results_df.filter(is_open())
        .select(source_file_column())
        .distinct()
        .collect()
    ]
    if affected_files:
        output_df = (
            store.read_files(RESULTS.name, affected_files, output_df.schema)
            .filter(~is_open())
            .union(output_df)
        )
    store.patch(RESULTS.name, affected_files, output_df, label)


def report_wide_differences(store: Store, new: DataFrame) -> None:
    # Filter on the raw column so the predicate is pushed down and files with no overflowing values are skipped.
    overflow_df = new.filter(
        ~F.col("amount_difference").between(-_MAX_MONEY_VALUE, _MAX_MONEY_VALUE)
    )
    if count := overflow_df.count():
        store.append(
            WIDE_DIFFERENCES,
            overflow_df.select(RESULTS.key, *PAIR_ID_COLUMNS, "amount_difference"),
        )
        log.warning(
            "%d amount differences do not fit the results table. They are in wide_differences.",
            count,
        )


def _get_remaining_breaks(store: Store, as_of: date) -> DataFrame:
    results_df = store.read(
        RESULTS.name,
        ", ".join([RESULTS.ddl, *map(" ".join, PROVENANCE_COLUMNS.items())]),
    )
    return results_df.filter(is_open()).select(
        *PAIR_ID_COLUMNS,
        "exception_code",
        RUNS.key,
        "match_status",
        "break_status",
        "break_open_date",
        days_open(as_of).alias("days_open"),
        "prior_count",
        "notes_result_id",
        "notes",
    )
