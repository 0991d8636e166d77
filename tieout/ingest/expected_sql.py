"""DuckDB SQL queries that define the expected output of the feed jobs."""

from tieout import codes
from tieout.schema import STAGED, TABLES, Table
from tieout.sql_terms import blank, is_valid_date, in_list_sql, union

_EMBEDDED_REFERENCE_PATTERN = "'TXN-[0-9]{4}-[0-9]+'"
_IS_AMOUNT = r"regexp_full_match(amount, '-?[0-9]{1,16}(\.[0-9][0-9]?)?')"

_COMMON_MAX_LENGTHS = {
    "matching_reference": 100,
    "transaction_type": 50,
    "direction": 10,
    "currency_code": 3,
}
_MESSAGE_MAX_LENGTHS = {
    **_COMMON_MAX_LENGTHS,
    "transaction_reference": 100,
    "source_system": 100,
    "transaction_status": 50,
}
_LINE_MAX_LENGTHS = {
    **_COMMON_MAX_LENGTHS,
    "external_reference": 100,
    "statement_reference": 100,
    "counterparty": 255,
    "statement_source": 100,
}
_MESSAGE_DATE_COLUMNS = ("trade_date", "settlement_date", "booking_date")
_LINE_DATE_COLUMNS = ("value_date", "booking_date")
_COMMON_REQUIRED_COLUMNS = (
    "transaction_type",
    "direction",
    "currency_code",
    "amount",
    "booking_date",
)
_PAYLOAD_KEYS = (*_MESSAGE_MAX_LENGTHS, *_MESSAGE_DATE_COLUMNS, "amount")

PARSED_MESSAGES = f"""(
    SELECT * REPLACE (if(list_contains(json_keys(body), 'source_system'), source_system, 'LEDGER') AS source_system)
    FROM (SELECT *, {", ".join(f"body ->> '{key}' AS {key}" for key in _PAYLOAD_KEYS)}
          FROM (SELECT DISTINCT *,
                       if(json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]'), payload, NULL) AS body
                FROM ledger_feed)))"""

_FEED_LINES = "(SELECT DISTINCT * FROM statement_feed)"


def _derived_reference_sql(raw_column: str) -> str:
    return f"""CASE WHEN NOT {blank("matching_reference")} THEN matching_reference
        WHEN regexp_matches({raw_column}, {_EMBEDDED_REFERENCE_PATTERN}) THEN regexp_extract({raw_column}, {_EMBEDDED_REFERENCE_PATTERN}) ELSE trim({raw_column}, ' ') END"""


_IS_VALID_TRANSACTION = f"""
    length(matching_reference) <= 100 AND {in_list_sql("transaction_type", codes.TRANSACTION_TYPES)}
    AND direction IN ('IN', 'OUT') AND {_IS_AMOUNT} AND TRY_CAST(amount AS DECIMAL(18, 2)) >= 0
    AND {is_valid_date("booking_date")} AND length(currency_code) <= 3
    AND currency_code IN (SELECT currency_code FROM currencies) AND account_id IN (SELECT account_id FROM accounts)"""

LEDGER_FEED_LOAD = f"""
SELECT message_id, internal_transaction_id, fund_id, account_id, transaction_reference, matching_reference,
       transaction_type, direction, currency_code, TRY_CAST(amount AS DECIMAL(18, 2)) AS amount,
       TRY_CAST(trade_date AS DATE) AS trade_date, TRY_CAST(settlement_date AS DATE) AS settlement_date,
       TRY_CAST(booking_date AS DATE) AS booking_date, source_system, transaction_status, sent_at AS created_at
FROM (SELECT * REPLACE ({_derived_reference_sql("transaction_reference")} AS matching_reference) FROM {PARSED_MESSAGES})
WHERE {_IS_VALID_TRANSACTION} AND length(transaction_reference) <= 100 AND length(source_system) <= 100
  AND {in_list_sql("transaction_status", codes.TRANSACTION_STATUSES)} AND fund_id IN (SELECT fund_id FROM funds)
  AND {is_valid_date("settlement_date")} AND (trade_date IS NULL OR {is_valid_date("trade_date")})"""

# The lines that `statement_feed_load` appends, excluding the IDs it generates for them.
VALID_FEED_LINES = f"""
SELECT feed_line_id, account_id, external_reference, matching_reference, statement_reference, transaction_type,
       direction, currency_code, TRY_CAST(amount AS DECIMAL(18, 2)) AS amount,
       TRY_CAST(value_date AS DATE) AS value_date, TRY_CAST(booking_date AS DATE) AS booking_date, counterparty,
       statement_source, received_at AS created_at
FROM (SELECT * REPLACE ({_derived_reference_sql("external_reference")} AS matching_reference) FROM {_FEED_LINES})
WHERE {_IS_VALID_TRANSACTION} AND length(external_reference) <= 100 AND length(statement_reference) <= 100
  AND coalesce(length(counterparty), 0) <= 255 AND {in_list_sql("statement_source", codes.STATEMENT_SOURCES)}
  AND {is_valid_date("value_date")}"""

LEDGER_UPSERT = f"""
WITH winners AS (
    SELECT * EXCLUDE (message_id) FROM ({LEDGER_FEED_LOAD})
    QUALIFY row_number() OVER (PARTITION BY internal_transaction_id ORDER BY created_at DESC, message_id DESC) = 1),
changes AS (
    SELECT w.* REPLACE (coalesce(s.created_at, w.created_at) AS created_at),
           if(s.created_at IS NULL, 'INSERTED', 'UPDATED') AS action
    FROM winners w LEFT JOIN internal_transactions s USING (internal_transaction_id)
    WHERE s.created_at IS NULL OR s.created_at <= w.created_at)
SELECT * FROM changes
UNION ALL
SELECT *, 'KEPT' FROM internal_transactions ANTI JOIN changes USING (internal_transaction_id)"""

NORMALIZE_REFERENCES = f"""
SELECT table_name, row_id, raw_reference, {_derived_reference_sql("raw_reference")} AS matching_reference,
       CASE WHEN NOT {blank("given.matching_reference")} THEN 'SUPPLIED' WHEN raw_reference IS NULL THEN 'NONE'
            WHEN regexp_matches(raw_reference, {_EMBEDDED_REFERENCE_PATTERN}) THEN 'EXTRACTED' ELSE 'TRIMMED' END AS method
FROM (SELECT 'statement_feed', feed_line_id, external_reference, matching_reference FROM {_FEED_LINES}
      UNION ALL
      SELECT 'internal_transactions', internal_transaction_id, transaction_reference, matching_reference
      FROM internal_transactions WHERE {blank("matching_reference")}
      UNION ALL
      SELECT 'external_transactions', external_transaction_id, external_reference, matching_reference
      FROM external_transactions WHERE {blank("matching_reference")}
     ) given(table_name, row_id, raw_reference, matching_reference)"""


def _message_violations_sql(column: str, condition: str, more: str = "") -> str:
    return f"""SELECT 'ledger_feed' AS table_name, message_id AS row_id, '{column}' AS column_name {more}
        FROM messages WHERE {condition}"""


def _line_violations_sql(column: str, condition: str, more: str = "") -> str:
    return f"SELECT 'statement_feed', feed_line_id, '{column}' {more} FROM feed_lines WHERE {condition}"


_FEED_CTES = f"WITH messages AS MATERIALIZED {PARSED_MESSAGES}, feed_lines AS MATERIALIZED {_FEED_LINES}\n"
_PAYLOAD_REQUIRED_COLUMNS = (
    "transaction_reference",
    "settlement_date",
    "transaction_status",
    "source_system",
)
_LINE_REQUIRED_COLUMNS = (
    "account_id",
    "statement_reference",
    "external_reference",
    "value_date",
    "statement_source",
)

FEED_REQUIRED_VIOLATIONS = _FEED_CTES + union(
    [
        _message_violations_sql("payload", "body IS NULL"),
        *(
            _message_violations_sql(name, f"{name} IS NULL")
            for name in ("fund_id", "account_id")
        ),
        *(
            _message_violations_sql(name, f"body IS NOT NULL AND {name} IS NULL")
            for name in _COMMON_REQUIRED_COLUMNS + _PAYLOAD_REQUIRED_COLUMNS
        ),
        *(
            _line_violations_sql(name, f"{name} IS NULL")
            for name in _COMMON_REQUIRED_COLUMNS + _LINE_REQUIRED_COLUMNS
        ),
    ]
)

FEED_TYPE_VIOLATIONS = _FEED_CTES + union(
    build_sql(
        name,
        f"{name} IS NOT NULL AND NOT {valid_condition}",
        f", '{problem}' AS problem, {name} AS value",
    )
    for build_sql, max_lengths, date_columns in (
        (_message_violations_sql, _MESSAGE_MAX_LENGTHS, _MESSAGE_DATE_COLUMNS),
        (_line_violations_sql, _LINE_MAX_LENGTHS, _LINE_DATE_COLUMNS),
    )
    for name, problem, valid_condition in (
        ("amount", "BAD_AMOUNT", _IS_AMOUNT),
        *((name, "BAD_DATE", is_valid_date(name)) for name in date_columns),
        *(
            (name, "TOO_LONG", f"length({name}) <= {limit}")
            for name, limit in max_lengths.items()
        ),
    )
)

FEED_KEY_VIOLATIONS = """
SELECT key_name, key_value, count(*) AS row_count
FROM (SELECT 'message_id' AS key_name, message_id AS key_value FROM ledger_feed
      UNION ALL SELECT 'feed_line_id', feed_line_id FROM statement_feed
      UNION ALL SELECT 'internal_transaction_id', internal_transaction_id FROM internal_transactions
      UNION ALL SELECT 'internal_transaction_id', internal_transaction_id FROM (SELECT DISTINCT * FROM ledger_feed))
GROUP BY ALL HAVING count(*) > 1"""


def _violation_predicates(table: Table) -> dict[str, str]:
    """Map each constraint type, except primary and unique keys, to a predicate that is true for violating rows."""
    fields = table.fields
    constraints = {
        "null": [f"{field.name} IS NOT NULL" for field in fields if field.required],
        "length": [
            f"length({field.name}) <= {field.max_length}"
            for field in fields
            if field.max_length
        ],
        "check": [
            *(
                in_list_sql(field.name, field.allowed)
                for field in fields
                if field.allowed
            ),
            *table.checks.values(),
        ],
        "foreign_key": [
            f"({key.name} IS NULL OR {key.name} IN (SELECT {TABLES[key.parent].key} FROM {key.parent}))"
            for key in table.foreign_keys
        ],
    }
    return {
        kind: f"(({' AND '.join(['true', *conditions])}) IS FALSE)"
        for kind, conditions in constraints.items()
    }


def is_valid(table: Table) -> str:
    return f"NOT ({' OR '.join(_violation_predicates(table).values())})"


def _key_conflict_sql(table: Table, batch: str) -> str:
    """Build a predicate that is true if row `o` shares a unique key with another row in the table or the batch."""
    other_rows = (
        f"(SELECT * FROM {table.name} UNION ALL BY NAME SELECT * FROM {batch}) other"
    )
    conflicts = (
        f"""EXISTS (SELECT 1 FROM {other_rows} WHERE other.{table.key} <> o.{table.key}
                    AND {" AND ".join(f"other.{name} = o.{name}" for name in unique_key)})"""
        for unique_key in table.unique
    )
    return f"({' OR '.join(['false', *conflicts])})"


def _write_attempt_sql(table: Table, attempt: str, batch: str) -> str:
    has_duplicate_key = f"{table.key} IN (SELECT {table.key} FROM {batch} GROUP BY ALL HAVING count(*) > 1)"
    violations = _violation_predicates(table) | {
        "key": f"({has_duplicate_key} OR {_key_conflict_sql(table, batch)})"
    }
    return f"""SELECT '{table.name}' AS table_name, '{attempt}' AS attempt, count(*) AS rows_offered,
        {", ".join(f"count(*) FILTER (is_{kind}) AS {kind}_count" for kind in violations)},
        {" + ".join(f"{kind}_count" for kind in violations)} = 0 AS published,
        (SELECT count(*) FROM {table.name}) + if(published, count(*) FILTER (is_new), 0) AS rows_stored
    FROM (SELECT {", ".join(f"{predicate} AS is_{kind}" for kind, predicate in violations.items())},
                 {table.key} NOT IN (SELECT {table.key} FROM {table.name}) AS is_new
          FROM {batch} o)"""


def _clean_rows_sql(table: Table) -> str:
    latest = f"""(SELECT * FROM staged_{table.name} WHERE {is_valid(table)}
                  QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY staged_row_id DESC) = 1)"""
    return f"(SELECT * FROM {latest} o WHERE NOT {_key_conflict_sql(table, latest)})"


STRICT_WRITE = union(
    _write_attempt_sql(table, *attempt_args)
    for table in STAGED
    for attempt_args in (("ALL", STAGED[table].name), ("CLEAN", _clean_rows_sql(table)))
)
