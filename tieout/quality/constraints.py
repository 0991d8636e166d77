"""Find rows that violate the model's relational constraints. These jobs run on any copy of the nine tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.frames import find_duplicate_keys, union_all
from tieout.quality import rules
from tieout.schema import MODEL, TABLES, Field, Table
from tieout.sources.tables import Source, Tables, open_tables


def orphan_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows that reference a missing parent, across all thirteen foreign keys. Null keys are ignored."""
    tables = open_tables(spark, source)
    return union_all(
        _find_orphans(tables, table, field)
        for table in MODEL
        for field in table.foreign_keys
    )


def domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return values outside the model's twelve allowed-value lists. Comparison is case- and whitespace-sensitive."""
    violation_dfs = _find_violations(
        open_tables(spark, source),
        lambda table: rules.allowed_value_rules(table.fields),
    )
    return union_all(violation_dfs).drop("problem")


def check_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows that violate a range or row-level check, such as a negative amount or a reversed period."""
    return union_all(
        violations_df.selectExpr(
            "table_name", "column_name AS constraint_name", "string(row_id) AS row_key"
        )
        for violations_df in _find_violations(
            open_tables(spark, source), rules.check_rules
        )
    )


def model_column_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return NOT NULL and maximum-length violations across all nine tables."""

    def get_column_rules(table: Table) -> list[rules.Rule]:
        return [*rules.required_rules(table.fields), *rules.length_rules(table.fields)]

    return union_all(
        violations_df.selectExpr(
            "table_name", "string(row_id) AS row_key", "column_name", "problem"
        )
        for violations_df in _find_violations(
            open_tables(spark, source), get_column_rules
        )
    )


def model_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate values in the model's nine primary keys and three unique keys."""
    tables = open_tables(spark, source)
    return union_all(
        find_duplicate_keys(tables[table.name].dropna(subset=key), key).select(
            F.lit(table.name).alias("table_name"),
            F.lit(", ".join(key)).alias("key_name"),
            F.concat_ws(", ", *key).alias("key_value"),
            "row_count",
        )
        for table in MODEL
        for key in ((table.key,), *table.unique)
    )


def _find_violations(
    tables: Tables, get_rules: Callable[[Table], list[rules.Rule]]
) -> list[DataFrame]:
    tables_with_rules = ((table, get_rules(table)) for table in MODEL)
    return [
        rules.find_violations(tables[table.name], table, table_rules)
        for table, table_rules in tables_with_rules
        if table_rules
    ]


def _find_orphans(tables: Tables, table: Table, field: Field) -> DataFrame:
    child_df = tables[table.name].selectExpr(
        f"{table.key} AS row_id", f"{field.name} AS parent_key"
    )
    parent_df = tables[field.parent].selectExpr(
        f"{TABLES[field.parent].key} AS parent_key"
    )
    return (
        child_df.filter("parent_key IS NOT NULL")
        .join(parent_df, "parent_key", "left_anti")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "row_id",
            f"'{field.name}' AS column_name",
            "string(parent_key) AS missing_value",
        )
    )
