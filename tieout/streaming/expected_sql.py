"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from tieout.analytics.expected_sql import NET_AGGREGATES
from tieout.ingest.expected_sql import PARSED_MESSAGES, VALID_FEED_LINES
from tieout.matching.expected_sql import ADJUSTED_RESULTS, EXACT_FIELDS
from tieout.sql_terms import OPEN, TODAY, TRANSACTIONS, blank, outstanding

STREAM_STATEMENT_INTAKE = f"""
SELECT feed_line_id, if(amount IS NULL, 'QUARANTINED', 'ACCEPTED') AS outcome, received_at, matching_reference, amount,
       value_date
FROM (SELECT DISTINCT feed_line_id, received_at FROM statement_feed)
LEFT JOIN ({VALID_FEED_LINES}) USING (feed_line_id)"""

STREAM_LEDGER_STATE = f"""
SELECT internal_transaction_id, message_id, sent_at, account_id, transaction_status, amount AS amount_text,
       count(*) OVER booking AS version_count, min(sent_at) OVER booking AS first_sent_at
FROM {PARSED_MESSAGES} WHERE body IS NOT NULL WINDOW booking AS (PARTITION BY internal_transaction_id)
QUALIFY row_number() OVER (booking ORDER BY sent_at DESC, message_id DESC) = 1"""

STREAM_EXACT_MATCH = f"""
WITH queues AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY side, {EXACT_FIELDS} ORDER BY id) AS place
    FROM {outstanding()} WHERE NOT {blank("matching_reference")})
SELECT b.id AS internal_transaction_id, l.id AS external_transaction_id, account_id, matching_reference, currency_code,
       amount, dated AS match_date
FROM queues b JOIN queues l USING ({EXACT_FIELDS}, place) WHERE b.side = 'INTERNAL' AND l.side = 'EXTERNAL'"""

STREAM_OVERDUE_BOOKINGS = f"""
SELECT internal_transaction_id, account_id, settlement_date + 5 AS deadline_date, first_line_at,
       if(first_line_at IS NULL, 'WAITING', 'CONFIRMED_LATE') AS alert_state
FROM internal_transactions LEFT JOIN (
    SELECT account_id, matching_reference, min(created_at) AS first_line_at FROM external_transactions
    WHERE NOT {blank("matching_reference")} GROUP BY ALL) USING (account_id, matching_reference)
WHERE deadline_date < {TODAY} AND coalesce(first_line_at::DATE > deadline_date, true)"""

STREAM_DUPLICATE_ALERTS = f"""
SELECT id AS external_transaction_id, first(id) OVER copies AS original_id,
       row_number() OVER copies::INTEGER AS copy_no, account_id, amount, created_at
FROM {TRANSACTIONS} WHERE side = 'EXTERNAL'
WINDOW copies AS (PARTITION BY raw_reference, origin, {EXACT_FIELDS} ORDER BY created_at, id) QUALIFY copy_no > 1"""

STREAM_BREAK_CLOSURE = f"""
SELECT reconciliation_run_id, count(*) AS open_before_count,
       count(*) FILTER (break_status = 'CLOSED_AS_TIMING') AS timing_count,
       count(*) FILTER (break_status = 'RESOLVED') AS resolved_count, count(*) FILTER ({OPEN}) AS still_open_count,
       max(break_resolved_date) FILTER (NOT {OPEN}) AS last_closed_date
FROM {ADJUSTED_RESULTS} WHERE {OPEN} OR closing_adjustment_id IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_CONTROL_TOTALS = f"""
SELECT fund_id, t.currency_code, dated AS business_date, count(*) FILTER (side = 'INTERNAL') AS booking_count,
       count(*) FILTER (side = 'EXTERNAL') AS line_count, {NET_AGGREGATES}, ledger_net - statement_net AS net_difference
FROM {TRANSACTIONS} t JOIN accounts USING (account_id) GROUP BY 1, 2, 3"""
