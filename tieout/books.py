"""Shared current-state tables for all jobs on a target, and the single write path that updates them.

Bookings, lines and results are read from the source until a job first writes them to the target, and from the target
after that. Updates commit atomically and rewrite only the files that contain changed rows. Whenever a job replaces a
transaction, its before (`was`) and after (`now`) images are appended to the `<table>_changes` change log.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.breaks import is_open
from tieout.operators.pruning import KeySet, cluster_by, is_clustered
from tieout.quality.gate import ConstraintError, ValidationResult, validate_rows
from tieout.schema import (
    BOOKINGS,
    LEDGER_FEED,
    LINES,
    RESULTS,
    STAGED,
    STATEMENT_FEED,
    TRANSACTIONS,
    Table,
)
from tieout.session import run_concurrently
from tieout.sources.scratch import stage
from tieout.sources.store import Store, source_file_column
from tieout.sources.tables import Source, Tables, open_tables

MERGED_TABLES = (BOOKINGS, LINES, RESULTS)
PLUS_ONE_MICROSECOND = "+ INTERVAL 1 MICROSECOND"


def changes_name(table: Table) -> str:
    return f"{table.name}_changes"


def taken_name(table: Table) -> str:
    """Return the name of the table that tracks which staged rows have been merged or quarantined."""
    return f"{STAGED[table].name}_taken"


def quarantine_name(table: Table) -> str:
    return f"{STAGED[table].name}_quarantine"


@dataclass(frozen=True)
class Books:
    """A job's source tables and target store."""

    source: Tables
    store: Store

    @classmethod
    def open(cls, spark: SparkSession, source: Source, target: str | None) -> Books:
        return cls(open_tables(spark, source).reopened(), Store(spark, target))

    @property
    def tables(self) -> Tables:
        """A snapshot of all tables, unaffected by later writes."""
        return self.source.with_stored(self.store, *MERGED_TABLES)

    def current(self, table: Table) -> DataFrame:
        return self.source.with_stored(self.store, table)[table.name]

    @contextmanager
    def changing(self, strict: bool = False) -> Iterator[Books]:
        """Yield a `Books` whose writes are committed atomically when the block exits.

        If `strict`, every inserted or updated booking, line and result must satisfy its table's constraints.
        On a violation nothing is committed, and the invalid rows are reported through `refuse`.
        """
        original_paths = {
            table: self.store.paths(table.name) for table in MERGED_TABLES if strict
        }
        with self.store.together() as store:
            pending = Books(self.source, store)
            yield pending
            for table in (
                table
                for table in original_paths
                if store.paths(table.name) != original_paths[table]
            ):
                validation = validate_rows(
                    self._altered(table, pending),
                    table,
                    pending.current(table),
                    pending.tables,
                )
                if not validation.passed:
                    self.refuse(validation)

    def refuse(self, validation: ValidationResult) -> None:
        """Write the invalid rows to `<table>_refused` and raise `ConstraintError`."""
        self.store.replace(f"{validation.table.name}_refused", validation.offending)
        raise ConstraintError(validation)

    def changes(self, table: Table) -> DataFrame:
        """Return the change log: one row per merge and updated or inserted transaction. `was` is null for inserts.

        Changes committed together share a `revision`. Changes from the ledger feed carry their `message`.
        `in_force_from` is the new version's effective time, which is never earlier than the previous version's.
        """
        row_type = f"struct<{table.ddl}>"
        schema = f"""{table.key} bigint, revision int, was {row_type}, now {row_type}, in_force_from timestamp_ntz,
            message struct<sent_at timestamp_ntz, {LEDGER_FEED.key} bigint>"""
        return self.store.read_or_empty(changes_name(table), schema)

    def beside_current(self, table: Table, incoming: DataFrame) -> DataFrame:
        """Left join staged rows, unique by key, to the stored row (`was`) and the outcome of earlier merges.

        The outcome columns are `last_message` (the last feed message merged), `was_corrected` (whether the row has
        been corrected since) and `stood` (the current version's effective time).
        """
        keys = KeySet.of(incoming, [table.key])
        stored = keys.within(self.current(table)).select(
            table.key, F.struct(*table.columns).alias("was")
        )
        merge_outcomes = get_merge_outcomes(
            keys.within(self.changes(table)), table
        ).drop("was")
        return incoming.join(stored, table.key, "left").join(
            merge_outcomes, table.key, "left"
        )

    def correct(self, table: Table, rows: DataFrame, as_of: date) -> None:
        """Upsert `rows`, which must be unique by key. Matched rows are replaced in full, effective from `as_of`."""
        if table not in TRANSACTIONS:
            self.update(table, rows.select(*table.columns), rows)
            return
        incoming = stage(rows.select(table.key, F.struct(*table.columns).alias("now")))
        replaced_at = f"greatest(TIMESTAMP_NTZ '{as_of}', now.created_at, coalesce(stood, was.created_at) {PLUS_ONE_MICROSECOND})"
        changed = self.beside_current(table, incoming).filter("NOT was <=> now")
        timestamped = changed.withColumn(
            "in_force_from", F.expr(f"if(was IS NULL, now.created_at, {replaced_at})")
        )
        self.apply(table, stage(timestamped))

    def apply(self, table: Table, changes: DataFrame) -> None:
        """Append staged `changes` to the change log and upsert their after images (`now`) into the table."""
        rows = changes.select("now.*")
        stored = self.source.copy_to_rewrite(table, self.store)
        if STATEMENT_FEED.key in stored.columns:
            feed_keys = KeySet.of(changes, [table.key]).within(
                stored.select(table.key, STATEMENT_FEED.key).dropna()
            )
            rows = rows.join(feed_keys, table.key, "left").select(*stored.columns)
        log_entries = changes.withColumn(
            "revision", F.lit(self.store.revision() + 1)
        ).to(self.changes(table).schema)
        with self.changing() as pending:
            writes = {
                "log": partial(
                    pending.store.append,
                    changes_name(table),
                    cluster_by(log_entries, table.key),
                ),
                "table": partial(pending.update, table, rows, changes),
            }
            run_concurrently(self.store.spark, writes)

    def update(
        self, table: Table, inserts: DataFrame, deletes: DataFrame, label: str = ""
    ) -> None:
        """Delete the rows whose keys are in `deletes` and add `inserts`. The first update copies the source table."""
        keys = KeySet.of(deletes, [table.key])
        sort_cols = [is_open(), table.key] if table is RESULTS else [table.key]
        if self.store.has(table.name):
            rewrite_affected_files(
                self.store,
                table.name,
                inserts,
                keys,
                sort_cols,
                label,
                is_open() if table is RESULTS else None,
            )
            return
        source = self.source[table.name].select(*table.columns)
        if table is not RESULTS and is_clustered(source, table.key):
            rows = _merge_preserving_order(
                keys.parts_outside(source), inserts, sort_cols
            )
        else:
            rows = cluster_by(
                keys.outside(source).unionByName(inserts, allowMissingColumns=True),
                *sort_cols,
            )
        self.store.replace(table.name, rows, label=label)

    def amend(self, results: DataFrame, *extra_cols: str) -> DataFrame:
        """Upsert `results` by key and return the full stored table, with `extra_cols` null on all other rows."""
        amended = stage(results.select(*RESULTS.columns, *extra_cols))
        self.update(RESULTS, amended.drop(*extra_cols), amended)
        return self.current(RESULTS).join(
            amended.select(RESULTS.key, *extra_cols), RESULTS.key, "left"
        )

    def forget_merges(self, *extra_tables: str) -> None:
        """Truncate the merge history tables, and any `extra_tables`, ahead of a full reload."""
        names = (
            get_name(table)
            for table in TRANSACTIONS
            for get_name in (changes_name, taken_name, quarantine_name)
        )
        for name in filter(self.store.has, (*names, *extra_tables)):
            self.store.replace(name, self.store.read(name).limit(0))

    def _altered(self, table: Table, pending: Books) -> DataFrame:
        """Return the rows inserted or updated in `pending`. Files shared by both versions are skipped."""
        old_paths, new_paths = (
            set(storage.store.paths(table.name)) for storage in (self, pending)
        )
        read_parquet = self.store.spark.read.schema(table.ddl).parquet
        written = read_parquet(
            *(
                path
                for path in new_paths - old_paths
                if path.rpartition("/")[0] not in old_paths
            )
        )
        return written.exceptAll(
            KeySet.of(written, [table.key])
            .within(self.current(table))
            .select(*table.columns)
        )


def get_merge_outcomes(changes: DataFrame, table: Table) -> DataFrame:
    """Aggregate the change log per transaction into the columns that `Books.beside_current` adds."""
    return changes.groupBy(table.key).agg(
        F.expr("max_by(now, revision) AS was"),
        F.expr("max(message) AS last_message"),
        F.expr("max_by(message IS NULL, revision) AS was_corrected"),
        F.expr("max(in_force_from) AS stood"),
    )


def rewrite_affected_files(
    store: Store,
    name: str,
    inserts: DataFrame,
    delete_keys: KeySet,
    sort_cols: Sequence[Column | str],
    label: str = "",
    split_condition: Column | None = None,
) -> None:
    """Apply inserts and deletes to a stored table, rewriting only the files that contain a deleted row.

    Retained rows keep their existing order, and inserted rows are sorted. Retained rows that match
    `split_condition` are written to separate files.
    """
    key_files = store.read(name, inserts.schema).select(
        *delete_keys.columns, source_file_column().alias("file")
    )
    files = [
        row.file
        for row in delete_keys.within(key_files).select("file").distinct().collect()
    ]
    if files:
        retained, *unsorted_parts = delete_keys.parts_outside(
            store.read_files(name, files, inserts.schema)
        )
        if split_condition is not None:
            retained = retained.filter(
                ~split_condition | split_condition.isNull()
            ).union(retained.filter(split_condition))
        store.patch(
            name,
            files,
            _merge_preserving_order([retained, *unsorted_parts], inserts, sort_cols),
            label,
        )
    elif label or not inserts.isEmpty():
        store.patch(name, files, cluster_by(inserts, *sort_cols), label)


def _merge_preserving_order(
    retained_parts: Sequence[DataFrame],
    inserts: DataFrame,
    sort_cols: Sequence[Column | str],
) -> DataFrame:
    """Union `retained_parts` and `inserts`. The first part is already sorted, so only the rest is shuffled."""
    sorted_part, *unsorted_parts = retained_parts
    for part in unsorted_parts:
        inserts = part.unionByName(inserts, allowMissingColumns=True)
    return sorted_part.unionByName(
        cluster_by(inserts, *sort_cols), allowMissingColumns=True
    )
