"""Row-level validation rules built from schema constraints, used to report violations and rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import parse_amount, parse_date
from tieout.operators.joins import join_nullable_key
from tieout.schema import MONEY, TABLES, Field, Table
from tieout.sources.tables import Tables

# Maps each type that is parsed from text to its parser and the problem code to report when parsing fails.
_TEXT_PARSERS = {MONEY: (parse_amount, "BAD_AMOUNT"), "date": (parse_date, "BAD_DATE")}


class Rule(NamedTuple):
    """A validation rule. `subject` is a column or check name, and `broken` is the SQL predicate for a violation.

    As with SQL constraints, a row passes if the predicate evaluates to null.
    """

    subject: str
    problem: str
    broken: str


def required_rules(fields: Sequence[Field]) -> list[Rule]:
    return [Rule(f.name, "MISSING", f"{f.name} IS NULL") for f in fields if f.required]


def length_rules(fields: Sequence[Field]) -> list[Rule]:
    return [
        Rule(f.name, "TOO_LONG", f"length({f.name}) > {f.max_length}")
        for f in fields
        if f.max_length
    ]


def allowed_value_rules(fields: Sequence[Field]) -> list[Rule]:
    allowed_values = {
        f.name: ", ".join(f"'{value}'" for value in f.allowed)
        for f in fields
        if f.allowed
    }
    return [
        Rule(name, "NOT_LISTED", f"{name} NOT IN ({values_sql})")
        for name, values_sql in allowed_values.items()
    ]


def column_rules(fields: Sequence[Field]) -> list[Rule]:
    return [
        *required_rules(fields),
        *length_rules(fields),
        *allowed_value_rules(fields),
    ]


def check_rules(table: Table) -> list[Rule]:
    return [
        Rule(name, "FAILED", f"NOT ({condition})")
        for name, condition in table.checks.items()
    ]


def with_parsed_columns(
    raw_df: DataFrame, fields: Sequence[Field]
) -> tuple[DataFrame, list[Rule]]:
    """Parse amounts and dates into `_parsed_<name>` columns. Also returns the rules that detect parse failures."""
    parsers = {
        field.name: _TEXT_PARSERS[field.dtype]
        for field in fields
        if field.dtype in _TEXT_PARSERS
    }
    parsed_df = raw_df.withColumns(
        {f"_parsed_{name}": parse(F.col(name)) for name, (parse, _) in parsers.items()}
    )
    return parsed_df, [
        Rule(name, problem, f"{name} IS NOT NULL AND _parsed_{name} IS NULL")
        for name, (_, problem) in parsers.items()
    ]


def with_foreign_key_flags(
    df: DataFrame, table: Table, parent_tables: Tables, row_id: str
) -> tuple[DataFrame, list[Rule]]:
    """Look up every foreign key. Returns the rows with one flag per key, and the rules that evaluate the flags."""
    rules = []
    for field in table.foreign_keys:
        flag_column = f"_found_{field.name}"
        parent_key = TABLES[field.parent].key
        parent_keys_df = parent_tables[field.parent].selectExpr(
            f"{parent_key} AS {field.name}", f"true AS {flag_column}"
        )
        df = join_nullable_key(df, parent_keys_df, field.name, spread_by=row_id)
        rules.append(
            Rule(
                field.name,
                "UNKNOWN",
                f"{field.name} IS NOT NULL AND {flag_column} IS NULL",
            )
        )
    return df, rules


def reasons(rules: Sequence[Rule], *prior_reason_columns: str) -> Column:
    """Format the violated rules as text such as `amount: MISSING; direction: NOT_LISTED`, or null if there are none.

    Any reasons in `prior_reason_columns` are prepended.
    """
    reason_exprs = (
        f"if({rule.broken}, '{rule.subject}: {rule.problem}', NULL)" for rule in rules
    )
    return F.expr(
        f"nullif(concat_ws('; ', {', '.join([*prior_reason_columns, *reason_exprs])}), '')"
    )


def find_violations(df: DataFrame, table: Table, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per violation, with table_name, row_id, column_name, problem and the value as a string."""
    columns = set(df.columns)

    def build_violation_sql(rule: Rule) -> str:
        value = rule.subject if rule.subject in columns else "NULL"
        fields = f"'{rule.subject}' AS column_name, '{rule.problem}' AS problem, string({value}) AS value"
        return f"if({rule.broken}, struct({fields}), NULL)"

    violations_sql = f"inline(array({', '.join(map(build_violation_sql, rules))}))"
    exploded_df = df.selectExpr(
        f"'{table.name}' AS table_name", f"{table.key} AS row_id", violations_sql
    )
    return exploded_df.filter("problem IS NOT NULL")
