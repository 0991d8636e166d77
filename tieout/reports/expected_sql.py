"""DuckDB reference queries that define the expected output of each report."""

from tieout.reports import layouts
from tieout.sql_terms import (
    CLOSED,
    OPEN,
    TODAY,
    TRANSACTIONS,
    aging_bucket,
    blank,
    percent,
    union,
)


def reportable_results_sql(results_table: str = "reconciliation_results") -> str:
    return f"""(SELECT * FROM {results_table} JOIN exception_types USING (exception_type_id)
                JOIN (SELECT * EXCLUDE (created_at) FROM reconciliation_runs) USING (reconciliation_run_id))"""


def monthly_summary_sql(results_table: str) -> str:
    return f"""
    SELECT *, {percent("matched_count", "total_results")} AS reconciliation_accuracy_pct FROM (
        SELECT period_end_date - (day(period_end_date) - 1)::INTEGER AS reconciliation_month,
               count(*) AS total_results,
               {", ".join(f"count_if(match_status = '{name.upper()}')::BIGINT AS {name}_count" for name in _OUTCOMES)},
               count_if({OPEN})::BIGINT AS open_break_count, count_if({CLOSED})::BIGINT AS closed_break_count
        FROM {reportable_results_sql(results_table)} GROUP BY ALL)"""


def _transaction_side_sql(
    prefix: str, reference_column: str, *date_columns: str
) -> str:
    columns = (
        "matching_reference",
        "transaction_type",
        "direction",
        "amount",
        "account_id",
        "booking_date",
        *date_columns,
    )
    return f"""(SELECT {prefix}_transaction_id, {reference_column} AS {prefix}_reference,
                       currency_code AS {prefix}_currency, {", ".join(f"{c} AS {prefix}_{c}" for c in columns)}
                FROM {prefix}_transactions)"""


_OUTCOMES = ("matched", "unmatched", "mismatch", "duplicate")
_PRIORITY_RANK = (
    "coalesce(list_position(['High', 'Medium', 'Low'], exception_priority), 4)"
)

_DETAIL = f"""(
    SELECT r.* EXCLUDE (internal_transaction_id, external_transaction_id), b.*, l.*,
           a.* EXCLUDE (fund_id), f.fund_id, fund_code, fund_name,
           ({TODAY} - break_open_date)::INTEGER AS days_open, 5 AS aging_threshold_days,
           days_open - 5 AS days_over_aging_threshold, {aging_bucket("days_open")} AS aging_bucket,
           CASE WHEN coalesce(internal_reference, external_reference) IS NULL THEN 'UNKNOWN'
               WHEN external_reference IS NULL THEN 'INTERNAL_ONLY' WHEN internal_reference IS NULL THEN 'EXTERNAL_ONLY'
               ELSE if(internal_reference = external_reference, 'EXACT_REFERENCE_MATCH',
                       if(internal_matching_reference = external_matching_reference,
                          'NORMALIZED_REFERENCE_MATCH', 'REFERENCE_MISMATCH')) END AS reference_status
    FROM {reportable_results_sql()} r
    LEFT JOIN {_transaction_side_sql("internal", "transaction_reference", "trade_date", "settlement_date")} b
        ON b.internal_transaction_id = r.internal_transaction_id
    LEFT JOIN {_transaction_side_sql("external", "external_reference", "value_date")} l
        ON l.external_transaction_id = r.external_transaction_id
    LEFT JOIN accounts a ON a.account_id = coalesce(internal_account_id, external_account_id)
    LEFT JOIN funds f ON f.fund_id = a.fund_id)"""


def _listing_sql(
    columns: tuple[str, ...], condition: str, order_by: str | None = None
) -> str:
    position_sql = f"row_number() OVER (ORDER BY {order_by}, reconciliation_result_id) AS position, "
    return f"SELECT {position_sql if order_by else ''}{', '.join(columns)} FROM {_DETAIL} WHERE {condition}"


def _listing_by_code_sql(code: str) -> str:
    return _listing_sql(layouts.BY_CODE[code], f"exception_code = '{code}'")


RECONCILIATION_DETAIL = _listing_sql(layouts.DETAIL, "true")
OPEN_BREAKS = _listing_sql(layouts.OPEN_BREAKS, OPEN)
AGED_EXCEPTIONS = _listing_sql(layouts.AGED_EXCEPTIONS, f"{OPEN} AND days_open > 5")
OPEN_BREAKS_WORKLIST = _listing_sql(
    layouts.WORKLIST, OPEN, f"{_PRIORITY_RANK}, days_open DESC NULLS FIRST"
)
AGED_BY_SEVERITY = _listing_sql(
    layouts.ESCALATION_LIST, f"{OPEN} AND days_open > 5", "days_open DESC"
)
MATCHED_TRANSACTIONS = _listing_by_code_sql("MATCHED")
AMOUNT_MISMATCHES = _listing_by_code_sql("AMOUNT_MISMATCH")
DATE_MISMATCHES = _listing_by_code_sql("DATE_MISMATCH")
CURRENCY_MISMATCHES = _listing_by_code_sql("CURRENCY_MISMATCH")
REFERENCE_MISMATCHES = _listing_by_code_sql("REFERENCE_MISMATCH")

MONTHLY_SUMMARY = monthly_summary_sql("reconciliation_results")

_TOTAL_DIFFERENCE_CENTS = "(sum(amount_difference) * 100)::HUGEINT"
EXCEPTION_SUMMARY = f"""
SELECT exception_code, exception_name, exception_priority, count(*) AS exception_count,
       count_if({OPEN})::BIGINT AS open_count, count_if({CLOSED})::BIGINT AS closed_count,
       ((sign({_TOTAL_DIFFERENCE_CENTS}) * ((2 * abs({_TOTAL_DIFFERENCE_CENTS}) // count(amount_difference) + 1) // 2))::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(18, 2) AS average_amount_difference,
       min(break_open_date) AS earliest_break_open_date, max(break_open_date) AS latest_break_open_date
FROM {reportable_results_sql()} WHERE exception_code <> 'MATCHED' GROUP BY ALL"""

RUN_ACCURACY = f"""
SELECT {", ".join(layouts.RUN)}, count(*) AS total_results,
       count_if(match_status = 'MATCHED')::BIGINT AS matched_count, total_results - matched_count AS exception_count,
       {percent("matched_count", "total_results")} AS reconciliation_accuracy_pct,
       count_if({OPEN})::BIGINT AS unresolved_break_count, count_if({CLOSED})::BIGINT AS resolved_or_closed_break_count
FROM {reportable_results_sql()} GROUP BY {", ".join(layouts.RUN)}"""


def _duplicate_groups_sql(prefix: str, key_columns: str) -> str:
    return f"""
    SELECT {key_columns}, len(ids) AS duplicate_count, array_to_string(list_sort(ids), ', ') AS {prefix}_transaction_ids
    FROM (SELECT {key_columns}, list({prefix}_transaction_id) AS ids FROM {prefix}_transactions GROUP BY ALL)
    WHERE len(ids) > 1"""


_MOVEMENT_COLUMNS = "transaction_type, direction, currency_code, amount"
DUPLICATE_INTERNAL_GROUPS = _duplicate_groups_sql(
    "internal",
    f"fund_id, account_id, transaction_reference, matching_reference, {_MOVEMENT_COLUMNS}, settlement_date",
)
DUPLICATE_EXTERNAL_GROUPS = _duplicate_groups_sql(
    "external",
    f"account_id, external_reference, matching_reference, statement_reference, {_MOVEMENT_COLUMNS}, value_date",
)

DUPLICATE_REVIEW = f"""
SELECT side, id AS transaction_id, min(id) OVER copies AS group_id, account_id, currency_code, amount,
       count(*) OVER copies AS duplicate_count, row_number() OVER (copies ORDER BY id) AS copy_no,
       if({blank("matching_reference")}, 0, count(*) OVER alike - count(*) OVER own_side) AS counterpart_count,
       if(copy_no = 1, 'ORIGINAL', if(copy_no <= counterpart_count, 'CONFIRMED', 'SURPLUS')) AS verdict
FROM {TRANSACTIONS}
WINDOW alike AS (PARTITION BY account_id, matching_reference, {_MOVEMENT_COLUMNS}, dated),
       own_side AS (PARTITION BY account_id, matching_reference, {_MOVEMENT_COLUMNS}, dated, side),
       copies AS (PARTITION BY account_id, matching_reference, {_MOVEMENT_COLUMNS}, dated, side, raw_reference, origin)
QUALIFY duplicate_count > 1"""

PUBLISH_REPORTING_VIEWS = union(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, {column_count} AS column_count FROM ({query})"
    for name, query, column_count in (
        ("vw_reconciliation_detail", RECONCILIATION_DETAIL, 44),
        ("vw_open_breaks", OPEN_BREAKS, 33),
        ("vw_aged_exceptions", AGED_EXCEPTIONS, 24),
        ("vw_monthly_reconciliation_summary", MONTHLY_SUMMARY, 9),
        ("vw_exception_summary", EXCEPTION_SUMMARY, 9),
        ("vw_reconciliation_accuracy", RUN_ACCURACY, 11),
    )
)
