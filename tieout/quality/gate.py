"""Validate rows against all of a table's constraints before any are published."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import find_duplicate_keys
from tieout.operators.skew import join_lookup
from tieout.quality import rules
from tieout.quality.rules import Rule
from tieout.schema import Table
from tieout.sources.scratch import materialize, stage
from tieout.sources.tables import Tables

CONSTRAINT_KINDS = ("null", "length", "check", "foreign_key", "key")

_OBSERVATION_NAME = "constraints"


@dataclass(frozen=True)
class ValidationResult:
    """Validated `rows` with a `reasons` column, and the number of violating rows for each of `CONSTRAINT_KINDS`."""

    table: Table
    rows: DataFrame
    rows_offered: int
    counts: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.counts.values())

    @property
    def offending(self) -> DataFrame:
        return self.rows.filter("reasons IS NOT NULL")


class ConstraintError(ValueError):
    """Raised when a write violates table constraints. The `inspection` attribute holds the invalid rows."""

    def __init__(self, result: ValidationResult):
        summary = ", ".join(
            f"{kind} {count}" for kind, count in result.counts.items() if count
        )
        super().__init__(
            f"Refused {result.rows_offered} rows for {result.table.name}. Violations: {summary}."
        )
        self.inspection = result


def validate_rows(
    incoming_df: DataFrame, table: Table, existing_df: DataFrame, parent_tables: Tables
) -> ValidationResult:
    """Validate rows to be upserted into `existing_df`, counting violations in the pass that materializes them."""
    key_flagged_df, key_rules = with_key_violations(
        incoming_df.select(*table.columns), table, existing_df
    )
    flagged_df, fk_rules = rules.with_foreign_key_flags(
        key_flagged_df.withColumn("_row", F.xxhash64("*")), table, parent_tables, "_row"
    )
    rules_by_kind = (
        rules.required_rules(table.fields),
        rules.length_rules(table.fields),
        [*rules.allowed_value_rules(table.fields), *rules.check_rules(table)],
        fk_rules,
        key_rules,
    )
    count_exprs = (
        F.count_if(
            F.expr(" OR ".join(["false", *(f"({rule.broken})" for rule in kind_rules)]))
        ).alias(kind)
        for kind, kind_rules in zip(CONSTRAINT_KINDS, rules_by_kind, strict=True)
    )
    # Observe by name: an `Observation` object would make the session unserializable, which breaks MLlib models.
    observed_df = flagged_df.observe(_OBSERVATION_NAME, F.count(F.lit(1)), *count_exprs)
    reasons = rules.reasons(
        [rule for kind_rules in rules_by_kind for rule in kind_rules]
    )
    validated_df = observed_df.select(*table.columns, reasons.alias("reasons"))
    materialized_df = materialize(validated_df)
    metrics = (
        validated_df._jdf.queryExecution().observedMetrics().apply(_OBSERVATION_NAME)
    )
    row_count, *counts = map(metrics.getLong, range(metrics.size()))
    return ValidationResult(
        table,
        materialized_df,
        row_count,
        dict(zip(CONSTRAINT_KINDS, counts, strict=True)),
    )


def with_key_violations(
    incoming_df: DataFrame, table: Table, existing_df: DataFrame
) -> tuple[DataFrame, list[Rule]]:
    """Flag primary keys duplicated within the batch, and unique keys used by another incoming or existing row.

    Returns the flagged rows and the rules that evaluate the flags. Keys containing a null never conflict.
    """
    non_null_pk_df = incoming_df.dropna(subset=[table.key])
    duplicate_keys = {
        ("REPEATED", table.key): find_duplicate_keys(non_null_pk_df, [table.key])
    }
    for unique_key in table.unique:
        all_keys_df = (
            non_null_pk_df.select(table.key, *unique_key)
            .union(existing_df.select(table.key, *unique_key))
            .dropna()
        )
        duplicate_keys["TAKEN", *unique_key] = find_duplicate_keys(
            all_keys_df.distinct(), unique_key
        )

    key_rules = []
    for index, ((problem, *columns), keys_df) in enumerate(duplicate_keys.items()):
        flags_df = stage(keys_df.selectExpr(*columns, f"true AS _fault{index}"))
        incoming_df = join_lookup(
            incoming_df, flags_df, columns, F.xxhash64(*table.columns), "left"
        )
        key_rules.append(
            Rule(
                " and ".join(columns),
                problem,
                f"_fault{index} AND {table.key} IS NOT NULL",
            )
        )
    return incoming_df, key_rules
