"""DuckDB reference queries for the expected output of the matching jobs."""

from tieout.ingest.expected_sql import LEDGER_FEED_LOAD, LEDGER_UPSERT, is_valid
from tieout.schema import BOOKINGS, LINES, Table
from tieout.sql_terms import (
    OPEN,
    TODAY,
    TRANSACTIONS,
    blank,
    outstanding,
    substitute_tables,
    union,
)

_MOVEMENT_FIELDS = (
    "account_id, matching_reference, transaction_type, direction, currency_code"
)
EXACT_FIELDS = f"{_MOVEMENT_FIELDS}, amount, dated"
_HAS_REFERENCE = f"NOT {blank('b.matching_reference')}"

_PASSES = (
    ("MATCHED", EXACT_FIELDS, _HAS_REFERENCE),
    ("AMOUNT_MISMATCH", _MOVEMENT_FIELDS, f"{_HAS_REFERENCE} AND b.amount <> l.amount"),
    (
        "DATE_MISMATCH",
        f"{_MOVEMENT_FIELDS}, amount",
        f"{_HAS_REFERENCE} AND b.dated <> l.dated",
    ),
    (
        "CURRENCY_MISMATCH",
        "account_id, matching_reference",
        f"{_HAS_REFERENCE} AND b.currency_code <> l.currency_code",
    ),
    (
        "REFERENCE_MISMATCH",
        "account_id, transaction_type, currency_code, amount, dated",
        "b.matching_reference <> l.matching_reference",
    ),
)


def _build_pass_sql(step: int, code: str, join_key: str, condition: str) -> str:
    return f"""
    queue{step} AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY side, {join_key} ORDER BY amount, dated, id) AS place FROM free{step}),
    pairs{step} AS MATERIALIZED (
        SELECT b.id AS booking_id, l.id AS line_id, '{code}' AS code
        FROM queue{step} b JOIN queue{step} l USING ({join_key}, place)
        WHERE b.side = 'INTERNAL' AND l.side = 'EXTERNAL' AND {condition}),
    free{step + 1} AS MATERIALIZED (
        SELECT * FROM free{step} WHERE side = 'INTERNAL' AND id NOT IN (SELECT booking_id FROM pairs{step})
                                    OR side = 'EXTERNAL' AND id NOT IN (SELECT line_id FROM pairs{step}))"""


def _build_outcomes_sql(transactions: str) -> str:
    return f"""(
    WITH taken AS MATERIALIZED (
        SELECT *, min(id) OVER copies AS first_id, count(*) OVER copies AS size FROM {transactions}
        WINDOW copies AS (PARTITION BY side, origin, raw_reference, {EXACT_FIELDS})),
    free0 AS (SELECT * FROM taken WHERE id = first_id),
    {",".join(_build_pass_sql(step, *rule) for step, rule in enumerate(_PASSES))},
    bookings AS (SELECT * FROM taken WHERE side = 'INTERNAL'),
    lines AS (SELECT * FROM taken WHERE side = 'EXTERNAL'),
    plain AS MATERIALIZED (
        {union(f"SELECT * FROM pairs{step}" for step in range(len(_PASSES)))}
        UNION ALL
        SELECT if(side = 'INTERNAL', id, NULL), if(side = 'EXTERNAL', id, NULL), 'UNMATCHED_' || side
        FROM free{len(_PASSES)}),
    expanded AS (
        SELECT p.* FROM plain p LEFT JOIN bookings b ON b.id = booking_id LEFT JOIN lines l ON l.id = line_id
        WHERE greatest(b.size, l.size) = 1
        UNION ALL
        SELECT id, line_id, 'DUPLICATE_INTERNAL' FROM plain JOIN bookings ON first_id = booking_id WHERE size > 1
        UNION ALL
        SELECT booking_id, id, 'DUPLICATE_EXTERNAL' FROM plain JOIN lines ON first_id = line_id WHERE size > 1)
    SELECT booking_id AS internal_transaction_id, line_id AS external_transaction_id, code AS exception_code,
           (b.amount::DECIMAL(19, 2) - l.amount)::DECIMAL(19, 2) AS amount_difference,
           abs(b.dated - l.dated)::INTEGER AS date_difference_days, coalesce(b.dated, l.dated) AS dated
    FROM expanded LEFT JOIN bookings b ON b.id = booking_id LEFT JOIN lines l ON l.id = line_id)"""


def _build_same_ids_condition(left_alias: str, right_alias: str) -> str:
    return f"""{left_alias}.internal_transaction_id IS NOT DISTINCT FROM {right_alias}.internal_transaction_id
           AND {left_alias}.external_transaction_id IS NOT DISTINCT FROM {right_alias}.external_transaction_id"""


def new_results_sql(results_table: str) -> str:
    """Build the query for the results that a run adds to `results_table`, excluding their generated ids."""
    return f"""
    WITH outcomes AS {_build_outcomes_sql(outstanding(results_table))},
    run_of_day AS (
        SELECT dated, reconciliation_run_id, run_date
        FROM (SELECT DISTINCT dated FROM outcomes)
        JOIN reconciliation_runs ON dated BETWEEN period_start_date AND period_end_date
        QUALIFY row_number() OVER (PARTITION BY dated ORDER BY run_date DESC, reconciliation_run_id DESC) = 1),
    carried AS (
        SELECT o.*, min(p.break_open_date) AS first_seen, bool_or(p.break_status = 'ESCALATED') AS escalated
        FROM outcomes o LEFT JOIN (SELECT * FROM {results_table} WHERE {OPEN}) p ON {_build_same_ids_condition("o", "p")} GROUP BY ALL),
    opened AS (
        SELECT * EXCLUDE (exception_code),
               regexp_extract(exception_code, 'UNMATCHED|MISMATCH|DUPLICATE|MATCHED') AS match_status,
               if(match_status = 'MATCHED', 'NOT_APPLICABLE', if(escalated, 'ESCALATED', 'OPEN')) AS break_status,
               if(match_status = 'MATCHED', NULL, coalesce(first_seen, run_date)) AS break_open_date,
               if(match_status = 'UNMATCHED' AND run_date - break_open_date > 5, 'AGED_OPEN_BREAK', exception_code)
                   AS final_code
        FROM carried LEFT JOIN run_of_day USING (dated))
    SELECT reconciliation_run_id, internal_transaction_id, external_transaction_id, final_code AS exception_code,
           exception_type_id, exception_priority, match_status, break_status, break_open_date, amount_difference,
           date_difference_days
    FROM opened LEFT JOIN exception_types t ON t.exception_code = final_code"""


MATCH_TRANSACTIONS = (
    f"SELECT * EXCLUDE (dated) FROM {_build_outcomes_sql(outstanding())}"
)

RUN_RESULTS_WITHOUT_IDS = new_results_sql("reconciliation_results")

ADJUSTED_RESULTS = f"""(
    SELECT r.* REPLACE (
               CASE WHEN a.adjustment_type IS NULL THEN r.break_status
                    WHEN a.adjustment_type = 'TIMING_DIFFERENCE_CONFIRMED' THEN 'CLOSED_AS_TIMING'
                    ELSE 'RESOLVED' END AS break_status,
               coalesce(a.adjustment_date, r.break_resolved_date) AS break_resolved_date),
           a.manual_adjustment_id AS closing_adjustment_id
    FROM reconciliation_results r LEFT JOIN manual_adjustments a
      ON a.reconciliation_result_id = r.reconciliation_result_id AND r.{OPEN}
     AND a.adjustment_date BETWEEN coalesce(r.break_open_date, a.adjustment_date) AND {TODAY}
    QUALIFY row_number() OVER (
        PARTITION BY r.reconciliation_result_id ORDER BY a.adjustment_date DESC, a.manual_adjustment_id DESC) = 1)"""

APPLY_ADJUSTMENTS = f"""
SELECT reconciliation_result_id, match_status, break_status, break_open_date, break_resolved_date,
       closing_adjustment_id
FROM {ADJUSTED_RESULTS}"""

CLEAR_ARRIVED_BREAKS = f"""
WITH named AS (
    SELECT *, 'INTERNAL' AS side, internal_transaction_id AS id, external_transaction_id AS other_id
    FROM reconciliation_results
    UNION ALL SELECT *, 'EXTERNAL', external_transaction_id, internal_transaction_id FROM reconciliation_results),
one_sided AS (SELECT * FROM named WHERE {OPEN} AND other_id IS NULL),
referenced AS (SELECT * FROM {TRANSACTIONS} WHERE NOT {blank("matching_reference")}),
waiting AS (
    SELECT *, row_number() OVER (PARTITION BY side, {EXACT_FIELDS} ORDER BY id) AS place
    FROM referenced SEMI JOIN one_sided USING (side, id)),
arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY side, {EXACT_FIELDS} ORDER BY id) AS place
    FROM referenced ANTI JOIN named USING (side, id))
SELECT reconciliation_result_id, if(w.side = 'INTERNAL', w.id, a.id) AS internal_transaction_id,
       if(w.side = 'INTERNAL', a.id, w.id) AS external_transaction_id, a.side AS arrived_side, break_open_date,
       'RESOLVED' AS break_status, {TODAY} AS break_resolved_date
FROM waiting w JOIN arrivals a USING ({EXACT_FIELDS}, place) JOIN one_sided r ON r.side = w.side AND r.id = w.id
WHERE a.side <> w.side"""

FLAG_AGED_BREAKS = f"""
SELECT reconciliation_result_id, was.exception_code AS previous_code, 'AGED_OPEN_BREAK' AS exception_code,
       aged.exception_type_id, aged.exception_priority, break_status, break_open_date,
       ({TODAY} - break_open_date)::INTEGER AS days_open
FROM reconciliation_results r LEFT JOIN exception_types was ON was.exception_type_id = r.exception_type_id
LEFT JOIN exception_types aged ON aged.exception_code = 'AGED_OPEN_BREAK'
WHERE match_status = 'UNMATCHED' AND {OPEN} AND days_open > 5 AND previous_code IS DISTINCT FROM 'AGED_OPEN_BREAK'"""

RECORDED_RESULTS_AUDIT = f"""
SELECT reconciliation_result_id, r.internal_transaction_id, r.external_transaction_id,
       t.exception_code AS recorded_code, min(c.exception_code) AS computed_code,
       if(count(c.exception_code) > 0, 'OTHER_CODE', 'OTHER_PAIRING') AS finding
FROM reconciliation_results r JOIN exception_types t USING (exception_type_id)
LEFT JOIN {_build_outcomes_sql(TRANSACTIONS)} c ON {_build_same_ids_condition("r", "c")}
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (c.exception_code = t.exception_code
    OR t.exception_code = 'AGED_OPEN_BREAK' AND c.exception_code LIKE 'UNMATCHED%') = 0"""


def _with_staged_rows(table: Table) -> str:
    return f"""(
    SELECT * EXCLUDE (staged_row_id) FROM (
        SELECT * FROM staged_{table.name} WHERE {is_valid(table)}
        UNION ALL SELECT NULL, * FROM {table.name})
    QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY staged_row_id DESC NULLS LAST) = 1)"""


def _columns_equal_sql(booking_alias: str, *columns: str) -> str:
    return " AND ".join(
        f"{booking_alias}.{name} = l.{name.replace('settlement', 'value')}"
        for name in columns
    )


def exact_match_sql(booking_alias: str) -> str:
    """Build the predicate for an exact match between the aliased booking and the statement line `l`."""
    compared_columns = (*_MOVEMENT_FIELDS.split(", "), "amount", "settlement_date")
    return f"({_columns_equal_sql(booking_alias, *compared_columns)} AND NOT {blank('l.matching_reference')})"


def with_updated_transactions(sql: str) -> str:
    """Rewrite the query to read its transactions from the CTEs defined in `UPDATED_TRANSACTIONS`."""
    return substitute_tables(
        sql,
        internal_transactions="updated_bookings",
        external_transactions="updated_lines",
    )


UPDATED_TRANSACTIONS = f"""
updated_bookings AS MATERIALIZED {_with_staged_rows(BOOKINGS)},
updated_lines AS MATERIALIZED {_with_staged_rows(LINES)}"""

RESOLVED_STATE = f"""{UPDATED_TRANSACTIONS},
resolutions AS (
    SELECT reconciliation_result_id, internal_transaction_id, external_transaction_id, 'ARRIVED' AS resolution
    FROM ({with_updated_transactions(CLEAR_ARRIVED_BREAKS)})
    UNION ALL
    SELECT reconciliation_result_id, internal_transaction_id, external_transaction_id, 'CORRECTED'
    FROM reconciliation_results JOIN updated_bookings b USING (internal_transaction_id)
    JOIN updated_lines l USING (external_transaction_id)
    WHERE {OPEN} AND match_status = 'MISMATCH' AND {exact_match_sql("b")}),
resolved AS MATERIALIZED (
    SELECT r.* REPLACE (
               coalesce(n.internal_transaction_id, r.internal_transaction_id) AS internal_transaction_id,
               coalesce(n.external_transaction_id, r.external_transaction_id) AS external_transaction_id,
               if(resolution IS NULL, break_status, 'RESOLVED') AS break_status,
               if(resolution IS NULL, break_resolved_date, greatest({TODAY}, break_open_date)) AS break_resolved_date),
           resolution
    FROM reconciliation_results r LEFT JOIN resolutions n USING (reconciliation_result_id))"""

RESOLVE_BREAKS = f"WITH {RESOLVED_STATE} SELECT * EXCLUDE (reconciliation_run_id, created_at) FROM resolved"

_CHANGED_FIELDS = ", ".join(
    f"if(b.{name} <> was.{name}, '{name}', NULL)"
    for name in sorted([*_MOVEMENT_FIELDS.split(", "), "amount", "settlement_date"])
)

REOPEN_CHANGED_MATCHES = f"""
WITH winners AS (
    SELECT internal_transaction_id, first(message_id ORDER BY created_at DESC, message_id DESC) AS message_id
    FROM ({LEDGER_FEED_LOAD}) GROUP BY ALL),
overturned AS (
    SELECT reconciliation_result_id, internal_transaction_id AS booking_id, external_transaction_id AS line_id,
           message_id, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields,
           (b.amount::DECIMAL(19, 2) - l.amount)::DECIMAL(19, 2) AS difference,
           abs(b.settlement_date - l.value_date)::INTEGER AS days,
           CASE WHEN {_HAS_REFERENCE} AND {_columns_equal_sql("b", *_MOVEMENT_FIELDS.split(", "))}
                THEN [if(b.amount <> l.amount, 'AMOUNT_MISMATCH', 'DATE_MISMATCH')]
                WHEN {_columns_equal_sql("b", "account_id", "matching_reference")} AND b.currency_code <> l.currency_code
                THEN ['CURRENCY_MISMATCH']
                WHEN {_columns_equal_sql("b", "account_id", "transaction_type", "currency_code", "amount", "settlement_date")}
                     AND b.matching_reference <> l.matching_reference THEN ['REFERENCE_MISMATCH']
                ELSE ['UNMATCHED_INTERNAL', 'UNMATCHED_EXTERNAL'] END AS codes
    FROM reconciliation_results JOIN internal_transactions was USING (internal_transaction_id)
    JOIN ({LEDGER_UPSERT}) b USING (internal_transaction_id) JOIN winners USING (internal_transaction_id)
    JOIN external_transactions l USING (external_transaction_id)
    WHERE match_status = 'MATCHED' AND {exact_match_sql("was")} AND NOT {exact_match_sql("b")})
SELECT reconciliation_result_id AS overturned_result_id, code AS exception_code,
       if(code = 'UNMATCHED_EXTERNAL', NULL, booking_id) AS internal_transaction_id,
       if(code = 'UNMATCHED_INTERNAL', NULL, line_id) AS external_transaction_id, message_id, changed_fields,
       if(len(codes) = 1, difference, NULL) AS amount_difference,
       if(len(codes) = 1, days, NULL) AS date_difference_days, 'OPEN' AS break_status, {TODAY} AS break_open_date
FROM (SELECT *, unnest(codes) AS code FROM overturned)"""
