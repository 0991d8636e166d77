"""Output columns for each report and CSV extract, in the order downstream consumers expect."""


def _split_columns(names: str) -> tuple[str, ...]:
    return tuple(names.split())


RUN = _split_columns("""
    reconciliation_run_id run_date period_start_date period_end_date run_status
""")

DETAIL = _split_columns("""
    reconciliation_result_id reconciliation_run_id run_date period_start_date period_end_date run_status
    exception_code exception_name exception_priority match_status break_status break_open_date break_resolved_date
    days_open fund_id fund_code fund_name account_id account_number account_name account_type
    internal_transaction_id external_transaction_id internal_reference external_reference
    internal_matching_reference external_matching_reference reference_status internal_transaction_type
    external_transaction_type internal_direction external_direction internal_currency external_currency
    internal_amount external_amount internal_trade_date internal_settlement_date internal_booking_date
    external_value_date external_booking_date amount_difference date_difference_days notes
""")

OPEN_BREAKS = _split_columns("""
    reconciliation_result_id run_date period_start_date period_end_date exception_code exception_name
    exception_priority match_status break_status break_open_date days_open fund_code fund_name account_number
    account_name internal_transaction_id external_transaction_id internal_reference external_reference
    internal_matching_reference external_matching_reference reference_status internal_transaction_type
    external_transaction_type internal_direction external_direction internal_currency external_currency
    internal_amount external_amount amount_difference date_difference_days notes
""")

AGED_EXCEPTIONS = _split_columns("""
    reconciliation_result_id run_date exception_code exception_name exception_priority match_status break_status
    break_open_date days_open fund_code account_number internal_reference external_reference
    internal_matching_reference external_matching_reference reference_status internal_currency external_currency
    internal_amount external_amount notes aging_threshold_days days_over_aging_threshold aging_bucket
""")

WORKLIST = _split_columns("""
    reconciliation_result_id run_date exception_code exception_priority break_status days_open fund_code
    account_number internal_reference external_reference reference_status internal_amount external_amount notes
""")

ESCALATION_LIST = _split_columns("""
    reconciliation_result_id run_date exception_code exception_priority break_status break_open_date days_open
    aging_threshold_days days_over_aging_threshold aging_bucket fund_code account_number internal_reference
    external_reference reference_status notes
""")

# Output columns for the reports that cover a single exception code.
BY_CODE = {
    "MATCHED": _split_columns("""
        reconciliation_result_id run_date fund_code account_number internal_reference external_reference
        internal_matching_reference external_matching_reference reference_status internal_amount external_amount
        internal_currency external_currency
    """),
    "AMOUNT_MISMATCH": _split_columns("""
        reconciliation_result_id run_date fund_code account_number internal_reference external_reference
        reference_status internal_amount external_amount amount_difference break_status notes
    """),
    "DATE_MISMATCH": _split_columns("""
        reconciliation_result_id run_date fund_code account_number internal_reference external_reference
        reference_status internal_settlement_date external_value_date date_difference_days break_status notes
    """),
    "CURRENCY_MISMATCH": _split_columns("""
        reconciliation_result_id run_date fund_code account_number internal_reference external_reference
        reference_status internal_currency external_currency internal_amount external_amount break_status notes
    """),
    "REFERENCE_MISMATCH": _split_columns("""
        reconciliation_result_id run_date fund_code account_number internal_reference external_reference
        internal_matching_reference external_matching_reference reference_status internal_amount external_amount
        internal_currency external_currency break_status notes
    """),
}

OPEN_FILE = "open_breaks.csv"
AGED_FILE = "aged_exceptions.csv"
MATCHED_FILE = "matched_transactions.csv"
MONTHLY_FILE = "monthly_summary.csv"

EXTRACTS = {
    OPEN_FILE: _split_columns("""
        reconciliation_result_id run_date exception_code exception_name exception_priority match_status break_status
        break_open_date days_open fund_code account_number internal_reference external_reference reference_status
        internal_amount external_amount notes
    """),
    AGED_FILE: _split_columns("""
        reconciliation_result_id run_date exception_code exception_name exception_priority break_status
        break_open_date days_open aging_threshold_days days_over_aging_threshold aging_bucket fund_code
        account_number internal_reference external_reference reference_status internal_amount external_amount notes
    """),
    MATCHED_FILE: _split_columns("""
        reconciliation_result_id run_date fund_code account_number internal_reference external_reference
        internal_matching_reference external_matching_reference reference_status internal_amount external_amount
        internal_currency external_currency match_status break_status
    """),
    MONTHLY_FILE: _split_columns("""
        reconciliation_month total_results matched_count unmatched_count mismatch_count duplicate_count
        open_break_count closed_break_count reconciliation_accuracy_pct
    """),
}
