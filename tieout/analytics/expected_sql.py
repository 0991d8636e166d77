"""DuckDB reference queries that define the expected output of the analytics jobs."""

from tieout.quality.expected_sql import TWO_SIDED_RESULTS
from tieout.sql_terms import (
    CLOSED,
    OPEN,
    SIGNED_AMOUNT,
    TODAY,
    TRANSACTIONS,
    aging_bucket,
    percent,
    union,
)

NET_AGGREGATES = f"""sum(if(side = 'INTERNAL', {SIGNED_AMOUNT}, 0)) AS ledger_net,
           sum(if(side = 'EXTERNAL', {SIGNED_AMOUNT}, 0)) AS statement_net"""

ACCOUNT_BALANCE_PROOF = f"""
SELECT *, sum(ledger_net) OVER so_far AS ledger_balance, sum(statement_net) OVER so_far AS statement_balance,
       sum(ledger_net - statement_net) OVER so_far AS balance_difference
FROM (SELECT account_id, currency_code, dated AS balance_date, {NET_AGGREGATES} FROM {TRANSACTIONS} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY account_id, currency_code ORDER BY balance_date)"""

_OPEN_BREAKS = f"""(
    SELECT break_open_date, coalesce(b.account_id, l.account_id) AS account_id, coalesce(b.amount, l.amount) AS amount,
           coalesce(b.currency_code, l.currency_code) AS break_currency
    FROM reconciliation_results LEFT JOIN internal_transactions b USING (internal_transaction_id)
    LEFT JOIN external_transactions l USING (external_transaction_id) WHERE {OPEN})"""

OPEN_BREAK_EXPOSURE = union(
    f"""SELECT '{level}' AS level, break_currency AS currency_code, {fund} AS fund_id, {bucket} AS aging_bucket,
               count(*) AS break_count, sum(abs(amount)) AS exposure_amount
        FROM {_OPEN_BREAKS} LEFT JOIN accounts USING (account_id) WHERE amount IS NOT NULL GROUP BY ALL"""
    for level, fund, bucket in (
        ("BUCKET", "fund_id", aging_bucket(f"{TODAY} - break_open_date")),
        ("FUND", "fund_id", "NULL"),
        ("CURRENCY", "NULL", "NULL"),
    )
)

TOP_BREAK_ACCOUNTS = f"""
SELECT fund_id, row_number() OVER (PARTITION BY fund_id ORDER BY open_count DESC, account_id)::INTEGER AS account_rank,
       account_id, account_number, open_count, oldest_open_date,
       {percent("open_count", "sum(open_count) OVER (PARTITION BY fund_id)")} AS fund_share_pct
FROM (SELECT fund_id, account_id, account_number, count(*) AS open_count, min(break_open_date) AS oldest_open_date
      FROM {_OPEN_BREAKS} JOIN accounts USING (account_id) GROUP BY ALL)
QUALIFY account_rank <= 5"""

_BREAK_LIFETIMES = f"""(
    SELECT exception_code, exception_priority, break_open_date AS opened,
           if({OPEN}, NULL, break_resolved_date) AS ended
    FROM reconciliation_results JOIN exception_types USING (exception_type_id)
    WHERE break_open_date IS NOT NULL AND ({OPEN} OR {CLOSED} AND break_resolved_date >= break_open_date))"""
_CALENDAR = f"(SELECT unnest(generate_series(DATE '2025-07-01', {TODAY}, INTERVAL 1 DAY))::DATE AS seen_on)"
_IS_UNRESOLVED = "opened <= seen_on AND (ended IS NULL OR ended > seen_on)"

BREAK_BACKLOG_DAILY = f"""
SELECT exception_code, seen_on AS backlog_date, count(*) FILTER (opened = seen_on) AS opened_count,
       count(*) FILTER (ended = seen_on) AS closed_count, count(*) FILTER ({_IS_UNRESOLVED}) AS backlog_count
FROM {_BREAK_LIFETIMES}, {_CALENDAR} GROUP BY ALL"""

MONTH_END_AGING = f"""
SELECT seen_on AS snapshot_date, exception_priority, {aging_bucket("seen_on - opened")} AS aging_bucket,
       count(*) AS break_count, max(seen_on - opened)::INTEGER AS oldest_age_days
FROM {_BREAK_LIFETIMES} JOIN {_CALENDAR} ON {_IS_UNRESOLVED} WHERE day(seen_on + 1) = 1 GROUP BY ALL"""

RESOLUTION_TIMES = f"""
SELECT exception_code, date_trunc('month', opened)::DATE AS opened_month, count(*) AS closed_count,
       count(*) FILTER (taken <= 5) AS within_threshold_count, avg(taken) AS mean_days,
       list_sort(list(taken))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(taken))[(9 * count(*) + 9) // 10] AS p90_days, max(taken) AS max_days
FROM (SELECT *, (ended - opened)::INTEGER AS taken FROM {_BREAK_LIFETIMES} WHERE ended IS NOT NULL) GROUP BY ALL"""

ADJUSTMENT_AUDIT_TRAIL = """
SELECT manual_adjustment_id, reconciliation_result_id, adjustment_date, adjustment_type, adjusted_by,
       row_number() OVER steps::INTEGER AS step_no,
       (adjustment_date - lag(adjustment_date) OVER steps)::INTEGER AS days_since_previous,
       coalesce(sum(adjustment_amount) OVER steps, 0) AS running_amount,
       CASE WHEN match_status IS NULL THEN 'NO_RESULT' WHEN break_open_date IS NULL THEN 'NO_OPEN_DATE'
            WHEN adjustment_date < break_open_date THEN 'BEFORE_OPEN'
            WHEN adjustment_date > break_resolved_date THEN 'AFTER_RESOLVED' ELSE 'IN_TIME' END AS timing
FROM manual_adjustments LEFT JOIN reconciliation_results USING (reconciliation_result_id)
WINDOW steps AS (PARTITION BY reconciliation_result_id ORDER BY adjustment_date, manual_adjustment_id)"""

PROVIDER_SCORECARD = f"""
WITH lines AS (
    SELECT *, external_transaction_id IN (SELECT external_transaction_id FROM reconciliation_results) AS reviewed,
           external_transaction_id IN (
               SELECT external_transaction_id FROM reconciliation_results WHERE match_status <> 'MATCHED') AS broken
    FROM external_transactions),
months AS (
    SELECT statement_source, date_trunc('month', value_date)::DATE AS value_month, count(*) AS line_count,
           count(*) FILTER (created_at::DATE > value_date + 5) AS late_count,
           count(*) FILTER (reviewed) AS reviewed_count,
           count(*) FILTER (reviewed AND broken IS NOT TRUE) AS matched_count,
           {percent("matched_count", "reviewed_count")} AS accuracy_pct
    FROM lines GROUP BY 1, 2)
SELECT m.*, (m.accuracy_pct - p.accuracy_pct)::DECIMAL(5, 2) AS change_pct
FROM months m LEFT JOIN months p
  ON p.statement_source = m.statement_source AND p.value_month + INTERVAL 1 MONTH = m.value_month"""

RUN_COVERAGE = union(
    f"""SELECT reconciliation_run_id, '{side.upper()}' AS side, count({date_column}) AS in_period_count,
               count(named) AS covered_count,
               count(*) FILTER (named IS NULL AND t.created_at::DATE > run_date) AS late_count,
               in_period_count - covered_count - late_count AS missed_count
        FROM reconciliation_runs
        LEFT JOIN {side}_transactions t ON {date_column} BETWEEN period_start_date AND period_end_date
        LEFT JOIN (SELECT DISTINCT reconciliation_run_id, {side}_transaction_id, 1 AS named FROM reconciliation_results)
            USING (reconciliation_run_id, {side}_transaction_id)
        GROUP BY reconciliation_run_id"""
    for side, date_column in (
        ("internal", "settlement_date"),
        ("external", "value_date"),
    )
)

AUDIT_SAMPLE = """
WITH population AS (
    SELECT internal_transaction_id, currency_code, amount,
           sum(amount) OVER (PARTITION BY currency_code ORDER BY internal_transaction_id) AS cumulative_amount,
           sum(amount) OVER (PARTITION BY currency_code) AS population_amount
    FROM internal_transactions WHERE amount > 0 AND internal_transaction_id IN (
        SELECT internal_transaction_id FROM reconciliation_results WHERE match_status = 'MATCHED'))
SELECT population.*, count(*)::INTEGER AS hit_count
FROM population JOIN range(1, 200, 2) points(odd)
  ON 200 * (cumulative_amount - amount) < population_amount * odd AND population_amount * odd <= 200 * cumulative_amount
GROUP BY ALL"""

FEE_SCHEDULE_FIT = f"""
SELECT statement_source, currency_code, count(*) AS pair_count, regr_intercept(shortfall, booked) AS fixed_fee,
       regr_slope(shortfall, booked) AS fee_rate
FROM (SELECT DISTINCT internal_transaction_id, external_transaction_id, statement_source, l.currency_code,
             b.amount AS booked, b.amount::DECIMAL(19, 2) - l.amount AS shortfall
      FROM {TWO_SIDED_RESULTS} WHERE exception_code = 'AMOUNT_MISMATCH' AND b.currency_code = l.currency_code)
WHERE shortfall > 0 AND 20 * shortfall <= booked
GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT booked) >= 2"""
