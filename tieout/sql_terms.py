"""Shared SQL fragments for the `expected_sql` modules.

Each job package has an `expected_sql` module that defines the expected output of its jobs in plain, unoptimized
DuckDB SQL, with one constant named after each job. Tests compare job output against it; no job runs this SQL.
"""

import re
from collections.abc import Iterable

OPEN = "break_status IN ('OPEN', 'ESCALATED')"
CLOSED = "break_status IN ('RESOLVED', 'CLOSED_AS_TIMING', 'CLOSED_AS_VALID')"
TODAY = "DATE '2026-06-29'"

TRANSACTIONS = """(
    SELECT 'INTERNAL' AS side, internal_transaction_id AS id, transaction_reference AS raw_reference,
           settlement_date AS dated, fund_id::VARCHAR AS origin, account_id, matching_reference, transaction_type,
           direction, currency_code, amount, created_at
    FROM internal_transactions
    UNION ALL
    SELECT 'EXTERNAL', external_transaction_id, external_reference, value_date, statement_reference, account_id,
           matching_reference, transaction_type, direction, currency_code, amount, created_at
    FROM external_transactions)"""

UNMATCHED_REFERENCE_TRANSACTIONS = f"""(
    SELECT * FROM {TRANSACTIONS} t
    WHERE trim(matching_reference, ' ') = '' OR NOT EXISTS (
        SELECT 1 FROM {TRANSACTIONS} o
        WHERE o.side <> t.side AND o.account_id = t.account_id AND o.matching_reference = t.matching_reference))"""

SIGNED_AMOUNT = (
    "CASE direction WHEN 'IN' THEN amount WHEN 'OUT' THEN -amount ELSE 0 END"
)


def outstanding(results: str = "reconciliation_results") -> str:
    return f"""(
    SELECT t.* FROM {TRANSACTIONS} t ANTI JOIN (
        SELECT 'INTERNAL' AS side, internal_transaction_id AS id FROM {results} WHERE NOT {OPEN}
        UNION ALL SELECT 'EXTERNAL', external_transaction_id FROM {results} WHERE NOT {OPEN}) USING (side, id))"""


def substitute_tables(sql: str, **replacements: str) -> str:
    """Replace table names in `sql` with the given replacements, such as CTE names."""
    return re.sub(
        rf"\b({'|'.join(replacements)})\b", lambda match: replacements[match[0]], sql
    )


def blank(expr: str) -> str:
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def in_list_sql(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


def is_valid_date(expr: str) -> str:
    is_iso_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')"
    return f"({is_iso_format} AND {expr} >= '0001' AND TRY_CAST({expr} AS DATE) IS NOT NULL)"


def percent(part: str, total: str) -> str:
    return f"(((20000 * ({part}) + ({total})) // nullif(2 * ({total}), 0))::INTEGER * 0.01)::DECIMAL(5, 2)"


def aging_bucket(days: str) -> str:
    return f"""CASE WHEN {days} > 90 THEN 'AGED_OVER_90_DAYS' WHEN {days} > 30 THEN 'AGED_31_TO_90_DAYS'
        WHEN {days} > 10 THEN 'AGED_11_TO_30_DAYS' WHEN {days} > 5 THEN 'AGED_6_TO_10_DAYS' ELSE 'NOT_AGED' END"""


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def counts(label: str, count: str, **relations: str) -> str:
    """Build a query that returns one row per keyword argument, with the row count of its FROM clause."""
    return union(
        f"SELECT '{name}' AS {label}, count(*) AS {count} FROM {sql}"
        for name, sql in relations.items()
    )
