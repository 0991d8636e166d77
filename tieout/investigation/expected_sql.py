"""Expected results of the investigation jobs, written as brute-force DuckDB SQL that compares all pairs."""

from tieout.sql_terms import (
    OPEN,
    UNMATCHED_REFERENCE_TRANSACTIONS,
    TODAY,
    TRANSACTIONS,
    blank,
    outstanding,
)

_UNMATCHED_CTES = f"""strays AS MATERIALIZED {UNMATCHED_REFERENCE_TRANSACTIONS},
b AS (SELECT * FROM strays WHERE side = 'INTERNAL'), l AS (SELECT * FROM strays WHERE side = 'EXTERNAL')"""

MISSING_COUNTERPARTS = f"""
SELECT t.account_id, t.currency_code, side, count(*) AS transaction_count, count(s.dated) AS stray_count,
       sum(s.amount) AS stray_amount, min(s.dated) AS oldest_stray_date
FROM {TRANSACTIONS} t LEFT JOIN {UNMATCHED_REFERENCE_TRANSACTIONS} s USING (side, id) GROUP BY ALL HAVING stray_count > 0"""

WRONG_ACCOUNT_CANDIDATES = f"""
WITH {_UNMATCHED_CTES}
SELECT b.id AS internal_transaction_id, l.id AS external_transaction_id, matching_reference,
       b.account_id AS booked_account_id, l.account_id AS stated_account_id,
       abs(b.dated - l.dated)::INTEGER AS date_difference_days, count(*) OVER (PARTITION BY b.id) AS candidate_count
FROM b JOIN l USING (matching_reference, currency_code, direction, amount) WHERE NOT {blank("matching_reference")}
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY date_difference_days, l.id) = 1"""

PARTIAL_SETTLEMENTS = f"""
WITH sole AS (
    SELECT * FROM internal_transactions WHERE NOT {blank("matching_reference")}
    QUALIFY count(*) OVER (PARTITION BY account_id, matching_reference, currency_code, direction) = 1)
SELECT internal_transaction_id, account_id, currency_code, count(*) AS line_count, b.amount AS booked_amount,
       sum(l.amount) AS settled_amount, b.amount - settled_amount AS remaining_amount,
       min(value_date) AS first_value_date, max(value_date) AS last_value_date,
       ['OVER', 'FULL', 'SHORT'][sign(remaining_amount) + 2] AS settlement_state
FROM sole b JOIN external_transactions l USING (account_id, matching_reference, currency_code, direction)
GROUP BY internal_transaction_id, account_id, currency_code, b.amount
HAVING count(*) > 1 AND bool_and(l.amount < b.amount)"""

BATCHED_PAYOUTS = f"""
WITH {_UNMATCHED_CTES},
batches AS (
    SELECT account_id, transaction_type, direction, currency_code, dated AS settlement_date, sum(amount) AS amount,
           count(*) AS booking_count, min(id) AS first_booking_id
    FROM b GROUP BY ALL HAVING count(*) > 1)
SELECT id AS external_transaction_id, settlement_date, account_id, currency_code, dated AS value_date, l.amount,
       booking_count, first_booking_id
FROM l JOIN batches USING (account_id, transaction_type, direction, currency_code, amount)
WHERE dated - settlement_date BETWEEN 0 AND 2"""

TOLERANCE_CANDIDATES = f"""
WITH {_UNMATCHED_CTES},
pairs AS (
    SELECT b.id AS internal_transaction_id, l.id AS external_transaction_id,
           (b.amount::DECIMAL(19, 2) - l.amount)::DECIMAL(19, 2) AS amount_difference,
           abs(b.dated - l.dated)::INTEGER AS date_difference_days
    FROM b JOIN l USING (account_id, currency_code, direction)
    WHERE date_difference_days <= 3 AND 100 * abs(amount_difference) <= abs(b.amount))
SELECT internal_transaction_id,
       row_number() OVER (PARTITION BY internal_transaction_id
           ORDER BY abs(amount_difference), date_difference_days, external_transaction_id)::INTEGER AS candidate_rank,
       external_transaction_id, amount_difference, date_difference_days
FROM pairs QUALIFY candidate_rank <= 3"""

# DuckDB computes edit distance on bytes, so each pair is first re-encoded with one ASCII character per code point.
REFERENCE_TYPO_CANDIDATES = f"""
WITH cleaned AS MATERIALIZED (
    SELECT *,
           [if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN string_split(trim(matching_reference, ' '), '')] AS chars,
           list_distinct(chars) AS alphabet
    FROM {UNMATCHED_REFERENCE_TRANSACTIONS} WHERE NOT {blank("matching_reference")})
SELECT b.id AS internal_transaction_id, l.id AS external_transaction_id,
       b.matching_reference AS internal_matching_reference, l.matching_reference AS external_matching_reference,
       levenshtein(
           array_to_string([chr(list_position(b.alphabet, c)) FOR c IN b.chars], ''),
           array_to_string([chr(coalesce(list_position(b.alphabet, c), 127)) FOR c IN l.chars], '')
       )::INTEGER AS edit_distance
FROM cleaned b JOIN cleaned l USING (account_id, currency_code, amount)
WHERE b.side = 'INTERNAL' AND l.side = 'EXTERNAL'
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY edit_distance, abs(b.dated - l.dated), l.id) = 1
    AND edit_distance <= 2"""

REPEATED_STATEMENT_IMPORTS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, statement_reference) AS size
    FROM (SELECT DISTINCT account_id, statement_reference,
                 (external_reference, transaction_type, direction, currency_code, amount, value_date) AS item
          FROM external_transactions))
SELECT account_id, one.statement_reference AS first_statement, other.statement_reference AS second_statement,
       one.size AS first_item_count, other.size AS second_item_count, count(*) AS shared_item_count,
       count(*) / (one.size + other.size - count(*)) AS overlap
FROM items one JOIN items other USING (account_id, item) WHERE first_statement < second_statement
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2 AND overlap >= 0.5"""

STATEMENT_GAPS = """
WITH line_days AS (SELECT DISTINCT account_id, value_date FROM external_transactions)
SELECT b.account_id, min(settlement_date) AS first_date, max(settlement_date) AS last_date,
       count(DISTINCT settlement_date) AS silent_day_count, count(*) AS booking_count, value_date AS next_line_date
FROM internal_transactions b ASOF LEFT JOIN line_days l ON l.account_id = b.account_id AND settlement_date <= value_date
WHERE settlement_date IS DISTINCT FROM value_date GROUP BY ALL HAVING silent_day_count >= 3"""

UNUSUAL_STATEMENT_AMOUNTS = """
WITH peers AS (
    SELECT account_id, currency_code, transaction_type, list_sort(list(amount)) AS amounts, count(*) AS line_count
    FROM external_transactions GROUP BY ALL HAVING count(*) >= 10),
medians AS (SELECT *, amounts[(line_count + 1) // 2] AS median_amount FROM peers),
spreads AS (
    SELECT * EXCLUDE (amounts),
           list_sort([abs(a::DECIMAL(19, 2) - median_amount) FOR a IN amounts])[(line_count + 1) // 2] AS spread
    FROM medians)
SELECT external_transaction_id, account_id, currency_code, transaction_type, amount, median_amount,
       spread::DECIMAL(19, 2) AS median_deviation, line_count
FROM external_transactions JOIN spreads USING (account_id, currency_code, transaction_type)
WHERE amount > median_amount + 10 * spread"""

OPEN_BREAK_CAUSES = f"""
WITH pairs(cause, booking_id, line_id) AS MATERIALIZED (
    SELECT 'WRONG_ACCOUNT', internal_transaction_id, external_transaction_id FROM ({WRONG_ACCOUNT_CANDIDATES})
    UNION ALL
    SELECT 'MISTYPED_REFERENCE', internal_transaction_id, external_transaction_id FROM ({REFERENCE_TYPO_CANDIDATES})
    UNION ALL
    SELECT 'PARTIAL_SETTLEMENT', internal_transaction_id, external_transaction_id
    FROM internal_transactions
    JOIN external_transactions USING (account_id, matching_reference, currency_code, direction)
    WHERE internal_transaction_id IN (SELECT internal_transaction_id FROM ({PARTIAL_SETTLEMENTS}))
    UNION ALL
    SELECT 'BATCHED_PAYOUT', s.id, external_transaction_id
    FROM (SELECT external_transaction_id, settlement_date AS dated FROM ({BATCHED_PAYOUTS}))
    JOIN external_transactions USING (external_transaction_id)
    JOIN {UNMATCHED_REFERENCE_TRANSACTIONS} s USING (account_id, transaction_type, direction, currency_code, dated) WHERE s.side = 'INTERNAL'
    UNION ALL
    SELECT 'MISSING_STATEMENT', internal_transaction_id, NULL
    FROM internal_transactions JOIN ({STATEMENT_GAPS}) USING (account_id)
    WHERE settlement_date BETWEEN first_date AND last_date
    UNION ALL
    SELECT 'REPEATED_IMPORT', NULL, external_transaction_id
    FROM external_transactions JOIN ({REPEATED_STATEMENT_IMPORTS}) USING (account_id)
    WHERE statement_reference IN (first_statement, second_statement)),
evidence AS (
    SELECT reconciliation_result_id, cause, 'INTERNAL' AS side
    FROM reconciliation_results JOIN pairs ON booking_id = internal_transaction_id
    UNION
    SELECT reconciliation_result_id, cause, 'EXTERNAL'
    FROM reconciliation_results JOIN pairs ON line_id = external_transaction_id)
SELECT reconciliation_result_id, coalesce(cause, 'UNEXPLAINED') AS cause,
       if(count(side) = 2, 'BOTH', min(side)) AS evidence_side, exception_code
FROM reconciliation_results LEFT JOIN exception_types USING (exception_type_id)
LEFT JOIN evidence USING (reconciliation_result_id) WHERE {OPEN} GROUP BY ALL"""

_DAILY_KEY = "account_id, transaction_type, direction, currency_code, dated"

SLIPPED_REFERENCES = f"""
WITH remaining AS (
    SELECT * FROM {TRANSACTIONS} WHERE NOT {blank("matching_reference")}
    QUALIFY count(DISTINCT side) OVER (PARTITION BY {_DAILY_KEY}, matching_reference, amount) = 1),
bookings AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {_DAILY_KEY} ORDER BY matching_reference, id) AS place,
           count(*) OVER (PARTITION BY {_DAILY_KEY}, matching_reference) AS holders
    FROM remaining WHERE side = 'INTERNAL'),
named AS (
    SELECT {_DAILY_KEY}, l.id AS line_id, l.amount, b.id AS named_booking_id, place AS named_place
    FROM remaining l JOIN bookings b USING ({_DAILY_KEY}, matching_reference) WHERE l.side = 'EXTERNAL' AND holders = 1),
slips AS (
    SELECT {_DAILY_KEY}, id, place, named_booking_id, named_place - place AS slip_offset, min(line_id) AS line_id
    FROM bookings JOIN named USING ({_DAILY_KEY}, amount) GROUP BY ALL),
series AS (SELECT *, place - row_number() OVER (PARTITION BY {_DAILY_KEY}, slip_offset ORDER BY place) AS run FROM slips),
runs AS (
    SELECT id AS internal_transaction_id, line_id AS external_transaction_id, named_booking_id, account_id, slip_offset,
           min_by(id, place) OVER whole AS first_booking_id, count(*) OVER whole AS run_length
    FROM series WINDOW whole AS (PARTITION BY {_DAILY_KEY}, slip_offset, run))
SELECT * FROM runs WHERE run_length > 1
QUALIFY row_number() OVER (
    PARTITION BY internal_transaction_id ORDER BY run_length DESC, abs(slip_offset), slip_offset DESC) = 1"""

_ALLOCATION_KEY = "account_id, currency_code, direction"

OLDEST_FIRST_ALLOCATION = f"""
WITH queued AS MATERIALIZED (
    SELECT *, sum(amount) OVER (PARTITION BY side, {_ALLOCATION_KEY} ORDER BY dated, id) AS upto
    FROM {UNMATCHED_REFERENCE_TRANSACTIONS} SEMI JOIN {outstanding()} USING (side, id) WHERE amount > 0),
paid AS MATERIALIZED (
    SELECT b.id AS internal_transaction_id, l.id AS external_transaction_id, {_ALLOCATION_KEY}, 'ALLOCATED' AS state,
           least(b.upto, l.upto) - greatest(b.upto - b.amount, l.upto - l.amount) AS amount,
           (l.dated - b.dated)::INTEGER AS days_late
    FROM queued b JOIN queued l USING ({_ALLOCATION_KEY})
    WHERE b.side = 'INTERNAL' AND l.side = 'EXTERNAL' AND b.upto - b.amount < l.upto AND l.upto - l.amount < b.upto),
used AS (
    SELECT 'INTERNAL' AS side, internal_transaction_id AS id, sum(amount) AS used FROM paid GROUP BY ALL
    UNION ALL SELECT 'EXTERNAL', external_transaction_id, sum(amount) FROM paid GROUP BY ALL)
SELECT * FROM paid
UNION ALL
SELECT if(side = 'INTERNAL', id, NULL), if(side = 'EXTERNAL', id, NULL), {_ALLOCATION_KEY},
       if(side = 'INTERNAL', 'UNPAID', 'UNAPPLIED'), amount - coalesce(used, 0) AS remainder, NULL
FROM queued LEFT JOIN used USING (side, id) WHERE remainder > 0"""

_CLOSURE_CTES = """daily AS (
    SELECT statement_source, currency_code, value_date AS day, count(*) AS lines
    FROM external_transactions GROUP BY ALL),
days AS (
    SELECT DISTINCT statement_source, currency_code,
           unnest(generate_series(date_trunc('month', day), last_day(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily),
closures AS (
    SELECT statement_source, currency_code, day FROM days LEFT JOIN daily USING (statement_source, currency_code, day)
    WHERE isodow(day) <= 5
    QUALIFY 5 * coalesce(lines, 0) < median(coalesce(lines, 0)) OVER (
        PARTITION BY statement_source, currency_code, date_trunc('month', day)))"""

DATE_BREAK_CAUSES = f"""
WITH {_CLOSURE_CTES},
breaks AS (
    SELECT reconciliation_result_id, statement_source, l.currency_code, settlement_date, value_date,
           least(settlement_date, value_date) AS earlier, greatest(settlement_date, value_date) AS later
    FROM reconciliation_results JOIN exception_types USING (exception_type_id)
    JOIN internal_transactions USING (internal_transaction_id)
    JOIN external_transactions l USING (external_transaction_id)
    WHERE exception_code = 'DATE_MISMATCH'),
counted AS (
    SELECT * EXCLUDE (earlier, later), (value_date - settlement_date)::INTEGER AS calendar_days,
           len([day FOR day IN range(earlier, later, INTERVAL 1 DAY) IF isodow(day) > 5])::INTEGER AS weekend_days,
           (SELECT count(*) FROM closures c
            WHERE c.statement_source = b.statement_source AND c.currency_code = b.currency_code
              AND day >= earlier AND day < later)::INTEGER AS closure_days
    FROM breaks b)
SELECT *, abs(calendar_days) - weekend_days - closure_days AS business_days,
       CASE WHEN calendar_days = 0 THEN 'NO_GAP' WHEN calendar_days < 0 THEN 'EARLY'
            WHEN business_days > 1 THEN 'DELAY' WHEN business_days = 1 THEN 'CUT_OFF'
            WHEN closure_days > 0 THEN 'CLOSURE' ELSE 'WEEKEND' END AS cause
FROM counted"""

BUSINESS_DAY_AGING = f"""
WITH {_CLOSURE_CTES},
breaks AS (
    SELECT reconciliation_result_id,
           coalesce(l.statement_source, (
               SELECT statement_source FROM external_transactions o
               WHERE o.account_id = b.account_id AND o.currency_code = b.currency_code
               GROUP BY ALL ORDER BY count(*) DESC, statement_source LIMIT 1)) AS statement_source,
           coalesce(l.currency_code, b.currency_code) AS currency_code, break_open_date
    FROM reconciliation_results LEFT JOIN internal_transactions b USING (internal_transaction_id)
    LEFT JOIN external_transactions l USING (external_transaction_id)
    WHERE {OPEN} AND break_open_date <= {TODAY}),
counted AS (
    SELECT *, ({TODAY} - break_open_date)::INTEGER AS calendar_days,
           len([day FOR day IN range(break_open_date, {TODAY}, INTERVAL 1 DAY) IF isodow(day) > 5]) AS weekend_days,
           (SELECT count(*) FROM closures c
            WHERE c.statement_source = b.statement_source AND c.currency_code = b.currency_code
              AND day >= break_open_date AND day < {TODAY}) AS closure_days
    FROM breaks b)
SELECT *, calendar_days - weekend_days - closure_days AS business_days,
       if(calendar_days <= 5, 'NOT_AGED', if(business_days <= 5, 'DAYS_OFF', 'AGED')) AS aging
FROM counted"""
