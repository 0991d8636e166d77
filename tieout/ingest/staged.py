"""Ingestion of late-arriving and corrected rows, which source systems deliver typed but unvalidated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.books import Books, quarantine_name, taken_name
from tieout.operators.groups import top_n_per_group
from tieout.operators.pruning import build_range_filter
from tieout.quality import rules
from tieout.schema import STAGED, STAGED_ROW_ID, TRANSACTIONS, Table
from tieout.session import run_concurrently
from tieout.sources.scratch import stage
from tieout.sources.tables import Tables


def merge_staged_transactions(
    books: Books,
    as_of: date,
    delivery: Tables | None = None,
    sides: Sequence[Table] = TRANSACTIONS,
) -> None:
    """Merge staged bookings and lines from the source, or from `delivery`, into stored copies of the `sides` tables.

    The last delivered valid row for each id is upserted. Invalid rows are written to `staged_<table>_quarantine` with
    their rejection reasons. Each row is processed only once, regardless of other changes between merges, so a rerun
    cannot overwrite a later correction. A row is identified by its `staged_row_id` and a hash of its values.
    """
    with books.changing() as pending:
        merge = partial(_merge_staged_rows, pending, delivery or books.source, as_of)
        run_concurrently(
            books.store.spark, {table.name: partial(merge, table) for table in sides}
        )


def with_rejection_reasons(
    staged: DataFrame, table: Table, parent_tables: Tables
) -> DataFrame:
    """Add a `reasons` column with each staged row's validation failures, or null if the row is valid."""
    flagged, key_rules = rules.with_foreign_key_flags(
        staged, table, parent_tables, row_id=STAGED_ROW_ID
    )
    violations = rules.reasons(
        [*rules.column_rules(table.fields), *rules.check_rules(table), *key_rules]
    )
    return flagged.select(*staged.columns, violations.alias("reasons"))


def get_latest_valid_rows(validated: DataFrame, table: Table) -> DataFrame:
    latest = top_n_per_group(
        validated.filter("reasons IS NULL"), [table.key], [F.desc(STAGED_ROW_ID)]
    )
    return latest.select(*table.columns)


def _merge_staged_rows(
    books: Books, delivery: Tables, as_of: date, table: Table
) -> None:
    store = books.store
    dedup_key = [STAGED_ROW_ID, "fingerprint"]
    rows = delivery[STAGED[table].name].select(*STAGED[table].columns)
    rows = rows.withColumn(
        "fingerprint", F.xxhash64(F.to_json(F.struct(*table.columns)))
    )
    if store.has(taken_name(table)):
        rows = rows.join(
            store.read(taken_name(table)).filter(
                build_range_filter(rows, STAGED_ROW_ID)
            ),
            dedup_key,
            "left_anti",
        )
    validated = stage(with_rejection_reasons(rows, table, books.source))
    if store.has(table.name) and validated.isEmpty():
        return
    invalid_rows = validated.filter("reasons IS NOT NULL").drop("fingerprint")
    writes = {
        "taken": partial(store.append, taken_name(table), validated.select(*dedup_key)),
        "invalid": partial(store.append, quarantine_name(table), invalid_rows),
        "valid": partial(
            books.correct, table, get_latest_valid_rows(validated, table), as_of
        ),
    }
    run_concurrently(store.spark, writes)
