"""DuckDB reference queries for the machine learning jobs whose output can be computed exactly."""

from tieout.sql_terms import blank

REFERENCE_FORMAT_RULES = f"""
WITH pairs AS MATERIALIZED (
    SELECT DISTINCT internal_transaction_id, external_transaction_id, statement_source, external_reference AS raw,
           b.matching_reference AS target, value_date < DATE '2026-03-01' AS is_earlier
    FROM reconciliation_results JOIN internal_transactions b USING (internal_transaction_id)
    JOIN external_transactions USING (external_transaction_id)
    WHERE match_status = 'MATCHED' AND NOT {blank("b.matching_reference")}),
rules AS (
    SELECT statement_source AS source, left(raw, instr(raw, target) - 1) AS prefix,
           substring(raw, instr(raw, target) + length(target)) AS suffix, count(*) AS shown
    FROM pairs WHERE is_earlier AND contains(raw, target) GROUP BY ALL),
common AS (
    FROM rules WHERE shown >= 2
    AND 100 * shown >= (SELECT count(*) FROM pairs WHERE is_earlier AND statement_source = source))
SELECT internal_transaction_id, external_transaction_id, statement_source, prefix, suffix,
       substring(raw, length(prefix) + 1, length(raw) - length(prefix || suffix)) AS learned_reference,
       coalesce(nullif(regexp_extract(raw, 'TXN-[0-9]{{4}}-[0-9]+'), ''), trim(raw, ' ')) AS pattern_reference,
       coalesce(learned_reference = target, false) AS learned_correct, pattern_reference = target AS pattern_correct
FROM pairs LEFT JOIN common ON source = statement_source AND starts_with(raw, prefix) AND ends_with(raw, suffix)
                           AND length(raw) > length(prefix || suffix)
WHERE NOT is_earlier
QUALIFY row_number() OVER (
    PARTITION BY internal_transaction_id, external_transaction_id
    ORDER BY length(learned_reference), shown DESC, prefix) = 1"""
