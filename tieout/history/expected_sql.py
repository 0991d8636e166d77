"""DuckDB SQL queries that define the expected output of the history jobs."""

from tieout.ingest.expected_sql import LEDGER_FEED_LOAD
from tieout.matching.expected_sql import UPDATED_TRANSACTIONS, exact_match_sql
from tieout.sql_terms import SIGNED_AMOUNT, TODAY, blank, in_list_sql
from tieout.transactions import COMPARED_COLUMNS

_BOOKING_VALUE_COLUMNS = """fund_id, account_id, transaction_reference, matching_reference, transaction_type, direction, currency_code,
    amount, trade_date, settlement_date, booking_date, source_system, transaction_status"""

BOOKING_HISTORY = f"""
WITH states AS (
    SELECT NULL::BIGINT AS message_id, * FROM internal_transactions
    UNION ALL BY NAME
    SELECT m.* FROM ({LEDGER_FEED_LOAD}) m LEFT JOIN internal_transactions s USING (internal_transaction_id)
    WHERE s.created_at IS NULL OR s.created_at <= m.created_at),
counted AS (
    SELECT *, struct_pack({_BOOKING_VALUE_COLUMNS}) AS content FROM states
    QUALIFY row_number() OVER (
        PARTITION BY internal_transaction_id, created_at ORDER BY message_id DESC NULLS LAST) = 1),
opening AS (
    SELECT * FROM counted
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY internal_transaction_id ORDER BY created_at))
SELECT internal_transaction_id, row_number() OVER in_time AS version_no, created_at AS valid_from,
       lead(created_at) OVER in_time AS valid_to, message_id, {_BOOKING_VALUE_COLUMNS}
FROM opening WINDOW in_time AS (PARTITION BY internal_transaction_id ORDER BY created_at)"""

LEDGER_AS_OF = f"FROM ({BOOKING_HISTORY}) WHERE valid_from <= {TODAY} AND coalesce(valid_to > {TODAY}, true)"

BOOKING_AMENDMENTS = f"""
WITH texts AS (
    SELECT internal_transaction_id, version_no, valid_from, message_id,
           {", ".join(f"{name}::VARCHAR AS {name}" for name in _BOOKING_VALUE_COLUMNS.split(","))}
    FROM ({BOOKING_HISTORY})),
cells AS MATERIALIZED (
    SELECT *, lag(new_value) OVER (PARTITION BY internal_transaction_id, field ORDER BY version_no) AS old_value
    FROM texts UNPIVOT INCLUDE NULLS (new_value FOR field IN ({_BOOKING_VALUE_COLUMNS})))
SELECT internal_transaction_id, version_no, valid_from AS changed_at, message_id, field, old_value, new_value,
       {in_list_sql("field", COMPARED_COLUMNS)} AS affects_matching,
       EXISTS (SELECT 1 FROM reconciliation_results r WHERE r.internal_transaction_id = c.internal_transaction_id
               AND match_status = 'MATCHED' AND r.created_at < c.valid_from) AS after_match,
       (SELECT min(later.valid_from) FROM cells later
        WHERE later.internal_transaction_id = c.internal_transaction_id AND later.field = c.field
          AND later.version_no > c.version_no AND later.new_value IS NOT DISTINCT FROM c.old_value) AS undone_at
FROM cells c WHERE version_no > 1 AND old_value IS DISTINCT FROM new_value"""

POINT_IN_TIME_MATCH_AUDIT = f"""
WITH compared AS (
    SELECT reconciliation_result_id, r.internal_transaction_id, r.external_transaction_id, version_no, valid_from,
           l.external_transaction_id IS NOT NULL AS has_line, {exact_match_sql("b")} AS agrees, valid_to IS NULL AS is_now,
           valid_from > r.created_at AS is_later, NOT is_later AND (is_now OR valid_to > r.created_at) AS is_then
    FROM reconciliation_results r LEFT JOIN ({BOOKING_HISTORY}) b USING (internal_transaction_id)
    LEFT JOIN external_transactions l ON l.external_transaction_id = r.external_transaction_id
    WHERE match_status = 'MATCHED')
SELECT reconciliation_result_id, internal_transaction_id, external_transaction_id,
       max(version_no) FILTER (is_then) AS version_then, max(version_no) AS version_now,
       CASE WHEN NOT has_line OR version_now IS NULL THEN 'SIDE_MISSING' WHEN version_then IS NULL THEN 'NOT_YET_BOOKED'
            WHEN bool_or(agrees AND is_then) THEN if(bool_or(agrees AND is_now), 'HOLDS', 'OVERTURNED')
            ELSE if(bool_or(agrees AND is_now), 'MENDED', 'WRONG') END AS finding,
       if(bool_or(agrees AND is_then), min(valid_from) FILTER (is_later AND NOT agrees), NULL) AS first_broken_at
FROM compared GROUP BY reconciliation_result_id, internal_transaction_id, external_transaction_id, has_line"""

_LINE_VALUE_COLUMNS = """account_id, external_reference, matching_reference, statement_reference, transaction_type, direction,
    currency_code, amount, value_date, booking_date, counterparty, statement_source"""

LINE_HISTORY = f"""
WITH {UPDATED_TRANSACTIONS},
line_states AS (
    SELECT *, created_at AS valid_from FROM external_transactions
    UNION ALL
    SELECT n.*, if(s.created_at IS NULL, n.created_at,
                   greatest({TODAY}::TIMESTAMP, n.created_at, s.created_at + INTERVAL 1 MICROSECOND))
    FROM updated_lines n LEFT JOIN external_transactions s USING (external_transaction_id)),
changing AS (
    SELECT * FROM (SELECT *, struct_pack({_LINE_VALUE_COLUMNS}) AS content FROM line_states)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY external_transaction_id ORDER BY valid_from))
SELECT external_transaction_id, row_number() OVER in_time AS version_no, valid_from,
       lead(valid_from) OVER in_time AS valid_to, {_LINE_VALUE_COLUMNS}
FROM changing WINDOW in_time AS (PARTITION BY external_transaction_id ORDER BY valid_from)"""

MATCH_TIMELINES = f"""
WITH pieces AS (
    SELECT reconciliation_result_id, internal_transaction_id, external_transaction_id, {exact_match_sql("b")} AS holds,
           greatest(b.valid_from, l.valid_from) AS since, b.version_no AS booking_version, l.version_no AS line_version,
           concat_ws(',', if(b.account_id <> l.account_id, 'account_id', NULL),
                     if(b.amount <> l.amount, 'amount', NULL),
                     if(b.currency_code <> l.currency_code, 'currency_code', NULL),
                     if(b.direction <> l.direction, 'direction', NULL),
                     if(b.matching_reference <> l.matching_reference OR {blank("l.matching_reference")},
                        'matching_reference', NULL),
                     if(settlement_date <> value_date, 'settlement_date', NULL),
                     if(b.transaction_type <> l.transaction_type, 'transaction_type', NULL)) AS differing_fields
    FROM reconciliation_results JOIN ({BOOKING_HISTORY}) b USING (internal_transaction_id)
    JOIN ({LINE_HISTORY}) l USING (external_transaction_id)
    WHERE match_status = 'MATCHED' AND coalesce(since < least(b.valid_to, l.valid_to), true)),
spells AS (
    SELECT * FROM pieces QUALIFY differing_fields IS DISTINCT FROM
        lag(differing_fields) OVER (PARTITION BY reconciliation_result_id ORDER BY since))
SELECT reconciliation_result_id, internal_transaction_id, external_transaction_id,
       row_number() OVER in_turn AS spell_no, since AS valid_from, lead(since) OVER in_turn AS valid_to,
       booking_version, line_version, holds, differing_fields
FROM spells WINDOW in_turn AS (PARTITION BY reconciliation_result_id ORDER BY since)"""

_RESTATEMENT_CONDITIONS = {
    "reported": "stood",
    "withdrawn": "stood > stands",
    "added": "stood < stands",
    "restated": "stands",
}

LEDGER_RESTATEMENTS = f"""
SELECT account_id, currency_code, date_trunc('month', settlement_date)::DATE AS settlement_month,
       {", ".join(f"count(*) FILTER ({condition}) AS {category}_count" for category, condition in _RESTATEMENT_CONDITIONS.items())},
       {", ".join(f"sum(if({condition}, {SIGNED_AMOUNT}, 0)) AS {category}_net" for category, condition in _RESTATEMENT_CONDITIONS.items())}
FROM (SELECT *, last_day(settlement_date) + 1 AS ended,
             valid_from < ended AND coalesce(valid_to >= ended, true) AS stood,
             valid_from < {TODAY} AND coalesce(valid_to >= {TODAY}, true) AS stands
      FROM ({BOOKING_HISTORY}))
WHERE ended <= {TODAY} GROUP BY ALL HAVING bool_or(stood <> stands)"""
