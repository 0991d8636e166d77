"""DuckDB reference queries that define the expected output of the data quality jobs."""

from tieout.codes import CODES_BY_MATCH_STATUS
from tieout.reports import expected_sql as reports
from tieout.schema import MODEL, TABLES
from tieout.sql_terms import (
    CLOSED,
    OPEN,
    TRANSACTIONS,
    blank,
    counts,
    in_list_sql,
    union,
)

_FIELDS = [(table, field) for table in MODEL for field in table.fields]

ORPHAN_VIOLATIONS = union(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS row_id, '{field.name}' AS column_name,
               {field.name}::VARCHAR AS missing_value
        FROM {table.name} WHERE {field.name} IS NOT NULL
         AND {field.name} NOT IN (SELECT {TABLES[field.parent].key} FROM {field.parent})"""
    for table, field in _FIELDS
    if field.parent
)

DOMAIN_VIOLATIONS = union(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS row_id, '{field.name}' AS column_name, {field.name} AS value
        FROM {table.name} WHERE NOT {in_list_sql(field.name, field.allowed)}"""
    for table, field in _FIELDS
    if field.allowed
)

_BOTH_IDS_NULL = "internal_transaction_id IS NULL AND external_transaction_id IS NULL"

CHECK_RULE_VIOLATIONS = union(
    f"""SELECT '{table}' AS table_name, 'chk_{table}_{rule}' AS constraint_name, {TABLES[table].key}::VARCHAR AS row_key
        FROM {table} WHERE {violation_condition}"""
    for table, rule, violation_condition in (
        ("currencies", "decimal_places", "decimal_places < 0 OR decimal_places > 6"),
        ("internal_transactions", "amount", "amount < 0"),
        ("external_transactions", "amount", "amount < 0"),
        ("manual_adjustments", "amount", "adjustment_amount < 0"),
        ("reconciliation_runs", "period", "period_end_date < period_start_date"),
        ("reconciliation_results", "has_transaction", _BOTH_IDS_NULL),
        (
            "reconciliation_results",
            "break_dates",
            "break_resolved_date < break_open_date",
        ),
    )
)

MODEL_COLUMN_VIOLATIONS = union(
    f"""SELECT '{table.name}' AS table_name, {table.key}::VARCHAR AS row_key, '{field.name}' AS column_name,
               '{problem}' AS problem
        FROM {table.name} WHERE {violation_condition}"""
    for table, field in _FIELDS
    for is_applicable, problem, violation_condition in (
        (field.required, "MISSING", f"{field.name} IS NULL"),
        (field.max_length, "TOO_LONG", f"length({field.name}) > {field.max_length}"),
    )
    if is_applicable
)

MODEL_KEY_VIOLATIONS = union(
    f"""SELECT '{table.name}' AS table_name, '{", ".join(key)}' AS key_name,
               concat_ws(', ', {", ".join(key)}) AS key_value, count(*) AS row_count
        FROM {table.name} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)}
        GROUP BY {", ".join(key)} HAVING count(*) > 1"""
    for table in MODEL
    for key in ((table.key,), *table.unique)
)

BLANK_REFERENCE_ROWS = f"""
SELECT side, id AS transaction_id, raw_reference, matching_reference
FROM {TRANSACTIONS} WHERE {blank("matching_reference")}"""

FUND_MISMATCH_ROWS = """
SELECT internal_transaction_id, b.fund_id AS transaction_fund_id, a.fund_id AS account_fund_id, account_id,
       transaction_reference
FROM internal_transactions b JOIN accounts a USING (account_id) WHERE transaction_fund_id <> account_fund_id"""

_RESULTS_WITH_CODES = (
    "reconciliation_results JOIN exception_types USING (exception_type_id)"
)
TWO_SIDED_RESULTS = f"""{_RESULTS_WITH_CODES} JOIN internal_transactions b USING (internal_transaction_id)
    JOIN external_transactions l USING (external_transaction_id)"""

AMOUNT_DIFFERENCE_ERRORS = f"""
SELECT reconciliation_result_id, internal_transaction_id, external_transaction_id, b.amount AS internal_amount,
       l.amount AS external_amount, amount_difference AS stored_amount_difference,
       abs(b.amount::DECIMAL(19, 2) - l.amount)::DECIMAL(19, 2) AS calculated_amount_difference
FROM {TWO_SIDED_RESULTS}
WHERE exception_code = 'AMOUNT_MISMATCH' AND abs(amount_difference) IS DISTINCT FROM calculated_amount_difference"""

DATE_DIFFERENCE_ERRORS = f"""
SELECT reconciliation_result_id, internal_transaction_id, external_transaction_id, settlement_date, value_date,
       date_difference_days AS stored_date_difference_days,
       abs(value_date - settlement_date)::INTEGER AS calculated_date_difference_days
FROM {TWO_SIDED_RESULTS}
WHERE exception_code = 'DATE_MISMATCH' AND date_difference_days IS DISTINCT FROM calculated_date_difference_days"""

DOUBLE_COUNTED_TRANSACTIONS = union(
    f"""SELECT reconciliation_run_id, '{side.upper()}' AS side, {side}_transaction_id AS transaction_id,
               count(*) AS result_count, count(DISTINCT exception_type_id) AS exception_type_count,
               min(reconciliation_result_id) AS first_result_id, max(reconciliation_result_id) AS last_result_id
        FROM reconciliation_results WHERE match_status <> 'DUPLICATE' AND transaction_id IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1"""
    for side in ("internal", "external")
)

_IN_UNSUPPORTED_CURRENCIES = (
    "IN (SELECT currency_code FROM currencies WHERE NOT is_supported)"
)

INTEGRITY_SUMMARY = counts(
    "validation_check",
    "issue_count",
    blank_internal_matching_reference=f"({BLANK_REFERENCE_ROWS}) WHERE side = 'INTERNAL'",
    blank_external_matching_reference=f"({BLANK_REFERENCE_ROWS}) WHERE side = 'EXTERNAL'",
    unsupported_fund_base_currency=f"funds WHERE base_currency {_IN_UNSUPPORTED_CURRENCIES}",
    unsupported_account_currency=f"accounts WHERE currency_code {_IN_UNSUPPORTED_CURRENCIES}",
    unsupported_internal_transaction_currency=f"internal_transactions WHERE currency_code {_IN_UNSUPPORTED_CURRENCIES}",
    unsupported_external_transaction_currency=f"external_transactions WHERE currency_code {_IN_UNSUPPORTED_CURRENCIES}",
    internal_transaction_account_fund_mismatch=f"({FUND_MISMATCH_ROWS})",
    invalid_reconciliation_run_period="reconciliation_runs WHERE period_end_date < period_start_date",
    manual_adjustment_without_reason=f"manual_adjustments WHERE {blank('adjustment_reason')}",
)

_RESULTS_WHERE = "reconciliation_results WHERE"
_MATCHED_RESULTS_WHERE = f"{_RESULTS_WHERE} match_status = 'MATCHED' AND"
_ONE_SIDED = "(internal_transaction_id IS NULL OR external_transaction_id IS NULL)"
_CODE_CONDITION_BY_STATUS = {
    status: in_list_sql("exception_code", codes)
    for status, codes in CODES_BY_MATCH_STATUS.items()
}
_WRONG_STATUS = " OR ".join(
    f"{condition} AND match_status <> '{status}'"
    for status, condition in _CODE_CONDITION_BY_STATUS.items()
)

RESULT_LOGIC_SUMMARY = counts(
    "validation_check",
    "issue_count",
    open_or_escalated_break_missing_open_date=f"{_RESULTS_WHERE} {OPEN} AND break_open_date IS NULL",
    resolved_or_closed_break_missing_resolved_date=f"{_RESULTS_WHERE} {CLOSED} AND break_resolved_date IS NULL",
    resolved_date_before_open_date=f"{_RESULTS_WHERE} break_resolved_date < break_open_date",
    not_applicable_break_not_matched=f"{_RESULTS_WHERE} break_status = 'NOT_APPLICABLE' AND match_status <> 'MATCHED'",
    matched_result_with_break_dates=f"{_MATCHED_RESULTS_WHERE} coalesce(break_open_date, break_resolved_date) IS NOT NULL",
    matched_result_missing_transaction_side=f"{_MATCHED_RESULTS_WHERE} {_ONE_SIDED}",
    matched_result_has_nonzero_amount_difference=f"{_MATCHED_RESULTS_WHERE} amount_difference <> 0",
    matched_result_has_nonzero_date_difference=f"{_MATCHED_RESULTS_WHERE} date_difference_days <> 0",
    mismatch_result_missing_transaction_side=f"{_RESULTS_WITH_CODES} WHERE {_CODE_CONDITION_BY_STATUS['MISMATCH']} AND {_ONE_SIDED}",
    exception_code_match_status_inconsistency=f"{_RESULTS_WITH_CODES} WHERE {_WRONG_STATUS}",
    amount_mismatch_difference_incorrect=f"({AMOUNT_DIFFERENCE_ERRORS})",
    date_mismatch_difference_incorrect=f"({DATE_DIFFERENCE_ERRORS})",
    reference_mismatch_status_incorrect=(
        f"({reports.REFERENCE_MISMATCHES}) WHERE reference_status <> 'REFERENCE_MISMATCH'"
    ),
)

CONTROL_SUMMARY = counts(
    "control_check",
    "result_count",
    open_or_escalated_breaks=f"({reports.OPEN_BREAKS})",
    aged_exceptions=f"({reports.AGED_EXCEPTIONS})",
    high_priority_open_or_escalated_breaks=f"({reports.OPEN_BREAKS}) WHERE exception_priority = 'High'",
    reference_mismatches=f"({reports.REFERENCE_MISMATCHES})",
    internal_duplicate_groups=f"({reports.DUPLICATE_INTERNAL_GROUPS})",
    external_duplicate_groups=f"({reports.DUPLICATE_EXTERNAL_GROUPS})",
)
