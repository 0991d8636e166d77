"""DuckDB SQL queries that define the expected output of the end-to-end jobs."""

from tieout.dashboard.expected_sql import is_urgent, strip_sql
from tieout.matching.expected_sql import (
    ADJUSTED_RESULTS,
    RESOLVED_STATE,
    UPDATED_TRANSACTIONS,
    exact_match_sql,
    new_results_sql,
    with_updated_transactions,
)
from tieout.quality import expected_sql as quality
from tieout.reports import expected_sql as reports
from tieout.schema import MODEL, TABLES, Table
from tieout.sql_terms import OPEN, TODAY, blank, counts, substitute_tables, union


def _load_status_cte(table: Table) -> str:
    """Build a CTE with each row's key and load status: loaded, invalid or orphaned."""
    foreign_key_checks = "".join(
        f""" AND ({field.name} IS NULL OR {field.name} IN (
            SELECT {TABLES[field.parent].key} FROM fate_of_{field.parent} WHERE fate = 'loaded'))"""
        for field in table.foreign_keys
    )
    return f"""fate_of_{table.name} AS MATERIALIZED (
        SELECT {table.key}, CASE
            WHEN {table.key}::VARCHAR IN (SELECT row_key FROM invalid WHERE table_name = '{table.name}') THEN 'invalid'
            WHEN true {foreign_key_checks} THEN 'loaded' ELSE 'orphaned' END AS fate
        FROM {table.name})"""


MODEL_FULL_REFRESH = f"""
WITH invalid AS MATERIALIZED (
    SELECT table_name, row_key FROM ({quality.CHECK_RULE_VIOLATIONS})
    UNION SELECT table_name, row_key FROM ({quality.MODEL_COLUMN_VIOLATIONS})
    UNION SELECT table_name, row_id::VARCHAR FROM ({quality.DOMAIN_VIOLATIONS})),
{", ".join(map(_load_status_cte, MODEL))}
""" + union(
    f"""SELECT '{table.name}' AS table_name, count(*) AS rows_read, count(*) FILTER (fate = 'loaded') AS rows_loaded,
               count(*) FILTER (fate = 'invalid') AS rows_invalid, count(*) FILTER (fate = 'orphaned') AS rows_orphaned
        FROM fate_of_{table.name}"""
    for table in MODEL
)

PERIOD_CLOSE = f"""
WITH adjusted AS MATERIALIZED {ADJUSTED_RESULTS},
closed AS (
    SELECT reconciliation_run_id, exception_type_id, match_status, break_status FROM adjusted WHERE NOT {OPEN}
    UNION ALL
    SELECT reconciliation_run_id, exception_type_id, match_status, break_status FROM ({new_results_sql("adjusted")}))
{reports.monthly_summary_sql("closed")}"""

BREAK_LIFECYCLE = f"""
WITH {RESOLVED_STATE},
adjusted AS MATERIALIZED {substitute_tables(ADJUSTED_RESULTS, reconciliation_results="resolved")},
priors AS (
    SELECT internal_transaction_id AS booking_id, external_transaction_id AS line_id, count(*) AS prior_count,
           first({{'id': reconciliation_result_id, 'text': notes}}
                 ORDER BY created_at DESC, reconciliation_result_id DESC) FILTER (NOT {blank("notes")}) AS noted
    FROM adjusted WHERE {OPEN} GROUP BY ALL)
SELECT internal_transaction_id, external_transaction_id, exception_code, reconciliation_run_id, match_status,
       break_status, break_open_date, ({TODAY} - break_open_date)::INTEGER AS days_open,
       coalesce(prior_count, 0) AS prior_count, noted.id AS notes_result_id, noted.text AS notes
FROM ({with_updated_transactions(new_results_sql("adjusted"))}) LEFT JOIN priors
  ON booking_id IS NOT DISTINCT FROM internal_transaction_id AND line_id IS NOT DISTINCT FROM external_transaction_id
WHERE {OPEN}"""

_PAIR_MATCHES = f"""EXISTS (
    SELECT 1 FROM internal_transactions b, external_transactions l
    WHERE b.internal_transaction_id = r.internal_transaction_id
      AND l.external_transaction_id = r.external_transaction_id AND {exact_match_sql("b")})"""

INCREMENTAL_CLOSE = f"""
WITH adjusted AS MATERIALIZED {ADJUSTED_RESULTS},
old_table AS MATERIALIZED (
    SELECT r.*, exception_code FROM adjusted r LEFT JOIN exception_types USING (exception_type_id) WHERE NOT {OPEN}
    UNION ALL BY NAME SELECT * FROM ({new_results_sql("adjusted")})),
{UPDATED_TRANSACTIONS},
remaining AS MATERIALIZED (
    SELECT * FROM old_table r
    WHERE NOT (match_status = 'MATCHED' AND {_PAIR_MATCHES} AND NOT {with_updated_transactions(_PAIR_MATCHES)})),
new_table AS (
    SELECT * FROM remaining WHERE NOT {OPEN} UNION ALL BY NAME SELECT * FROM ({with_updated_transactions(new_results_sql("remaining"))}))
SELECT internal_transaction_id, external_transaction_id, exception_code, reconciliation_run_id, match_status,
       break_status, break_open_date, amount_difference, date_difference_days,
       count(*) FILTER (is_old) AS count_before, count(*) FILTER (NOT is_old) AS count_after
FROM (SELECT *, true AS is_old FROM old_table UNION ALL BY NAME SELECT *, false AS is_old FROM new_table)
GROUP BY ALL HAVING count_before <> count_after"""

_WORKLISTS = {
    "open_breaks_worklist": f"({reports.OPEN_BREAKS_WORKLIST})",
    "aged_by_severity": f"({reports.AGED_BY_SEVERITY})",
}

ANALYSIS_REPORT_PACK = counts(
    "report_name",
    "row_count",
    reconciliation_detail=f"({reports.RECONCILIATION_DETAIL})",
    matched_transactions=f"({reports.MATCHED_TRANSACTIONS})",
    amount_mismatches=f"({reports.AMOUNT_MISMATCHES})",
    date_mismatches=f"({reports.DATE_MISMATCHES})",
    currency_mismatches=f"({reports.CURRENCY_MISMATCHES})",
    reference_mismatches=f"({reports.REFERENCE_MISMATCHES})",
    duplicate_internal_groups=f"({reports.DUPLICATE_INTERNAL_GROUPS})",
    duplicate_external_groups=f"({reports.DUPLICATE_EXTERNAL_GROUPS})",
    monthly_summary=f"({reports.MONTHLY_SUMMARY})",
    exception_summary=f"({reports.EXCEPTION_SUMMARY})",
    run_accuracy=f"({reports.RUN_ACCURACY})",
    **_WORKLISTS,
)

VALIDATION_SUITE = f"""
WITH checks(section, item, row_count) AS MATERIALIZED (
    SELECT 'integrity', * FROM ({quality.INTEGRITY_SUMMARY})
    UNION ALL SELECT 'result_logic', * FROM ({quality.RESULT_LOGIC_SUMMARY}))
SELECT * FROM checks
UNION ALL SELECT 'control', * FROM ({quality.CONTROL_SUMMARY})
UNION ALL SELECT 'worklist', * FROM ({counts("item", "row_count", **_WORKLISTS)})
UNION ALL SELECT 'drill_down', item, row_count FROM checks
          WHERE regexp_matches(item, '^blank_|_fund_mismatch$|_difference_incorrect$')"""

EXPORT_REPORT_EXTRACTS = union(
    [
        *(
            f"""SELECT '{file_name}' AS file_name, row_number() OVER (ORDER BY {order_by} reconciliation_result_id) AS position,
                       reconciliation_result_id::VARCHAR AS first_cell, run_date::VARCHAR AS run_date,
                       internal_amount::VARCHAR AS internal_amount, external_amount::VARCHAR AS external_amount,
                       nullif(external_reference, '') AS external_reference, nullif({notes_expr}, '') AS notes
                FROM ({reports.RECONCILIATION_DETAIL}) WHERE {condition}"""
            for file_name, condition, order_by, notes_expr in (
                ("matched_transactions.csv", "exception_code = 'MATCHED'", "", "''"),
                ("open_breaks.csv", OPEN, "break_open_date NULLS FIRST,", "notes"),
                (
                    "aged_exceptions.csv",
                    f"{OPEN} AND days_open > 5",
                    "break_open_date,",
                    "notes",
                ),
            )
        ),
        f"""SELECT 'monthly_summary.csv', row_number() OVER (ORDER BY reconciliation_month),
                   reconciliation_month::VARCHAR, NULL, NULL, NULL, NULL, NULL
            FROM ({reports.MONTHLY_SUMMARY})""",
    ]
)

DASHBOARD_REFRESH = f"""
SELECT count(*) FILTER ({OPEN}) AS open_breaks, count(*) FILTER ({OPEN} AND days_open > 5) AS aged_exceptions,
       count(*) FILTER ({OPEN} AND {is_urgent("exception_priority")}) AS high_priority_breaks,
       count(*) FILTER ({OPEN} AND upper({strip_sql("exception_code")}) = 'REFERENCE_MISMATCH') AS reference_mismatches,
       count(*) FILTER (exception_code = 'MATCHED') AS matched_transactions,
       count(DISTINCT date_trunc('month', period_end_date)) AS months_reported
FROM ({reports.RECONCILIATION_DETAIL})"""

BUCKET_TRANSACTIONS = """
SELECT 'internal_transactions' AS table_name, count(*) AS row_count FROM internal_transactions
UNION ALL SELECT 'external_transactions', count(*) FROM external_transactions
"""
