"""Full refresh of the data model from its source files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.matching.results import (
    OVERTURNED_RESULTS,
    REOPENED_BREAKS,
    REPLACED_RESULTS,
    WIDE_DIFFERENCES,
)
from tieout.operators.frames import union_all
from tieout.quality import rules
from tieout.schema import MODEL, Table
from tieout.session import run_concurrently
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables


def model_full_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite all nine model tables in the target, loading only rows that satisfy the declared constraints.

    A row is INVALID if it violates a rule of its own table, and otherwise ORPHANED if it references a row that
    was not loaded, so rejections cascade. Both are written to `<table>_quarantine` with their reasons. Columns missing
    from the source take their defaults. The history of previous merges and closes is cleared, so deliveries can be
    merged again. An interrupted refresh is safe to rerun. Returns the row counts per table.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    Books(tables, store).forget_merges(
        REPLACED_RESULTS, OVERTURNED_RESULTS, REOPENED_BREAKS, WIDE_DIFFERENCES
    )
    loaded_tables: dict[str, DataFrame] = {}
    count_dfs = []
    while pending_tables := [
        table for table in MODEL if table.name not in loaded_tables
    ]:
        ready_tables = [
            table
            for table in pending_tables
            if all(key.parent in loaded_tables for key in table.foreign_keys)
        ]
        load = partial(_load_table, tables, Tables(spark, **loaded_tables), store)
        outputs = run_concurrently(
            spark, {table.name: partial(load, table) for table in ready_tables}
        )
        for name, (loaded_df, quarantine_df) in outputs.items():
            loaded_tables[name] = loaded_df
            count_dfs.append(_count_load_statuses(name, loaded_df, quarantine_df))
    return union_all(count_dfs)


def _load_table(
    source: Tables, parents: Tables, store: Store, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Validate one table, write its valid and quarantined rows, and return both as read back."""
    row_violations = rules.reasons(
        [*rules.column_rules(table.fields), *rules.check_rules(table)]
    )
    source_df = source.with_defaults(table).withColumn("own_faults", row_violations)
    flagged_df, foreign_key_rules = rules.with_foreign_key_flags(
        source_df, table, parents, row_id=table.key
    )
    validated_df = flagged_df.withColumn(
        "reasons", rules.reasons(foreign_key_rules, "own_faults")
    ).selectExpr(
        *table.columns,
        "if(own_faults IS NULL, 'ORPHANED', 'INVALID') AS rejected_as",
        "reasons",
    )
    if foreign_key_rules:
        validated_df = materialize(validated_df)
    outputs = {
        table.name: validated_df.filter("reasons IS NULL").drop(
            "rejected_as", "reasons"
        ),
        f"{table.name}_quarantine": validated_df.filter("reasons IS NOT NULL"),
    }
    loaded_df, quarantine_df = store.replace_each(outputs).values()
    return loaded_df, quarantine_df


def _count_load_statuses(
    table_name: str, loaded_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    statuses_df = loaded_df.select(F.lit("LOADED").alias("fate")).union(
        quarantine_df.select("rejected_as")
    )
    return statuses_df.selectExpr(
        f"'{table_name}' AS table_name",
        "count(*) AS rows_read",
        *(
            f"count_if(fate = '{status}') AS rows_{status.lower()}"
            for status in ("LOADED", "INVALID", "ORPHANED")
        ),
    )
