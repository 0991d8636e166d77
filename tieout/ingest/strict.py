"""Atomic writes with constraint enforcement: either all rows pass validation and are published, or none are."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.books import Books
from tieout.defaults import AS_OF
from tieout.ingest.staged import get_latest_valid_rows, with_rejection_reasons
from tieout.quality import rules
from tieout.quality.gate import (
    CONSTRAINT_KINDS,
    ConstraintError,
    ValidationResult,
    validate_rows,
    with_key_violations,
)
from tieout.schema import MODEL, STAGED, TABLES, Table
from tieout.session import run_concurrently
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, Tables, apply_defaults

_ATTEMPTS_SCHEMA = f"""table_name string, attempt string, rows_offered bigint,
    {", ".join(f"{kind}_count bigint" for kind in CONSTRAINT_KINDS)}, published boolean, rows_stored bigint"""


def upsert_validated(
    rows: DataFrame,
    table_name: str,
    target: str,
    source: Source | None = None,
    as_of: date = AS_OF,
) -> ValidationResult:
    """Validate the rows and upsert them by primary key into one of the nine model tables.

    Omitted columns take their defaults. The table and its parents are read from the target, falling back to the
    source and then to an empty table. If any row violates a constraint, the table is left unchanged, the offending
    rows are written to `<table>_refused` with their rejection reasons, and `ConstraintError` is raised.
    """
    return upsert_validated_tables({table_name: rows}, target, source, as_of)[
        table_name
    ]


def upsert_validated_tables(
    rows_by_table: Mapping[str, DataFrame],
    target: str,
    source: Source | None = None,
    as_of: date = AS_OF,
) -> dict[str, ValidationResult]:
    """Atomically upsert into several model tables, keyed by table name. See `upsert_validated`.

    Parent tables are written first, so a row may reference a parent in the same batch, e.g. a new fund, its accounts
    and their bookings. The first table with a violation aborts the whole batch, and an interrupted write leaves no
    partial changes either.
    """
    if unknown_tables := sorted(set(rows_by_table) - {table.name for table in MODEL}):
        raise ValueError(f"Not in the model: {', '.join(unknown_tables)}.")
    if not rows_by_table:
        return {}
    spark = next(iter(rows_by_table.values())).sparkSession
    results = {}
    storage = Books.open(spark, source or Tables(spark), target)
    with storage.changing() as pending:
        for table in (table for table in MODEL if table.name in rows_by_table):
            tables = _load_with_parent_tables(pending, table)
            result = validate_rows(
                apply_defaults(rows_by_table[table.name], table),
                table,
                tables[table.name],
                tables,
            )
            if not result.passed:
                storage.refuse(result)
            Books(tables, pending.store).correct(table, result.rows, as_of)
            results[table.name] = result
    return results


def strict_write(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Attempt an all-or-nothing upsert of each staged table into a stored copy of its model table.

    The ALL attempt submits every row. CLEAN then submits the latest valid row per key, excluding rows that conflict
    with another row's unique key. Returns, per table and attempt, the number of rows violating each kind of
    constraint, whether the rows were `published`, and the table's resulting row count. The offending rows of a
    rejected write are stored in `<table>_refused`.
    """
    storage = Books.open(spark, source, target)
    attempts = run_concurrently(
        spark,
        {
            table.name: partial(_run_write_attempts, storage, table, as_of)
            for table in STAGED
        },
    )
    return spark.createDataFrame(
        [attempt for table_attempts in attempts.values() for attempt in table_attempts],
        _ATTEMPTS_SCHEMA,
    )


def _load_with_parent_tables(books: Books, table: Table) -> Tables:
    required = [table, *(TABLES[key.parent] for key in table.foreign_keys)]
    available = books.source.with_stored(books.store, *required)
    missing = (spec for spec in required if not available.has(spec.name))
    return available.replacing(
        **{spec.name: available.spark.createDataFrame([], spec.ddl) for spec in missing}
    )


def _try_upsert(
    books: Books, table: Table, rows: DataFrame, as_of: date
) -> ValidationResult:
    result = validate_rows(rows, table, books.current(table), books.source)
    if not result.passed:
        books.refuse(result)
    books.correct(table, result.rows, as_of)
    return result


def _run_write_attempts(books: Books, table: Table, as_of: date) -> list[tuple]:
    def run_attempt(name: str, rows: DataFrame) -> tuple:
        try:
            result = _try_upsert(books, table, rows, as_of)
        except ConstraintError as error:
            result = error.inspection
        return (
            table.name,
            name,
            result.rows_offered,
            *result.counts.values(),
            result.passed,
            books.current(table).count(),
        )

    books.store.once(table.name, lambda: books.source[table.name])
    staged = books.source[STAGED[table].name]
    all_rows_attempt = run_attempt("ALL", staged)
    valid_rows = stage(
        get_latest_valid_rows(
            with_rejection_reasons(staged, table, books.source), table
        )
    )
    flagged, key_rules = with_key_violations(valid_rows, table, books.current(table))
    return [
        all_rows_attempt,
        run_attempt("CLEAN", flagged.filter(rules.reasons(key_rules).isNull())),
    ]
