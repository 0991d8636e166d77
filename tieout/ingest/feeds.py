"""Parse and validate raw feed rows into typed transactions, annotated with any rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.references import matching_reference
from tieout.functions.text import parse_json_object
from tieout.quality import rules
from tieout.schema import BOOKINGS, LEDGER_FEED, LINES, STATEMENT_FEED, Field, Table
from tieout.sources.tables import Tables

PAYLOAD_FIELDS = [
    f for f in BOOKINGS.fields if f.name not in (*LEDGER_FEED.columns, "created_at")
]


def read_deduplicated_feed(tables: Tables, feed: Table) -> DataFrame:
    """Read a feed, deduplicating on its key to drop redelivered rows."""
    return tables[feed.name].dropDuplicates([feed.key])


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add `is_readable` and the payload fields as strings. Defaults apply to missing keys, not to explicit nulls."""

    def build_field_expr(field: Field) -> str:
        raw_value = f"_members['{field.name}']"
        return (
            f"if(map_contains_key(_members, '{field.name}'), {raw_value}, {field.default})"
            if field.default
            else raw_value
        )

    field_exprs = (
        f"{build_field_expr(field)} AS {field.name}" for field in PAYLOAD_FIELDS
    )
    parsed = messages.withColumn("_members", parse_json_object(F.col("payload")))
    return parsed.selectExpr(
        "* EXCEPT (_members)", "_members IS NOT NULL AS is_readable", *field_exprs
    )


def validate_messages(messages: DataFrame, tables: Tables) -> DataFrame:
    """Validate ledger messages.

    Returns `message_id`, the typed booking columns, `reasons` and, for rejected rows, the raw message as `received`.
    """
    raw_df = parse_payloads(
        messages.selectExpr("*", "struct(*) AS received", "sent_at AS created_at")
    )
    validated = _validate_and_cast(
        raw_df, "transaction_reference", BOOKINGS, LEDGER_FEED, tables
    )
    reasons_expr = "if(is_readable, reasons, 'payload: NOT_A_JSON_OBJECT') AS reasons"
    return _keep_raw_if_rejected(
        validated.selectExpr(
            LEDGER_FEED.key, *BOOKINGS.columns, reasons_expr, "received"
        )
    )


def validate_feed_lines(feed: DataFrame, tables: Tables) -> DataFrame:
    """Validate statement feed rows.

    Returns `feed_line_id`, the typed line columns except the ID, `reasons` and, for rejected rows, the raw row as
    `received`.
    """
    raw_df = feed.selectExpr("*", "struct(*) AS received", "received_at AS created_at")
    validated = _validate_and_cast(
        raw_df, "external_reference", LINES, STATEMENT_FEED, tables
    )
    return _keep_raw_if_rejected(
        validated.selectExpr(
            STATEMENT_FEED.key, *LINES.columns[1:], "reasons", "received"
        )
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("reasons IS NULL").drop("reasons", "received")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the feed rows to quarantine, exactly as received, with their rejection reasons."""
    return validated.filter("reasons IS NOT NULL").select("received.*", "reasons")


def _validate_and_cast(
    raw_df: DataFrame,
    raw_reference_col: str,
    table: Table,
    feed: Table,
    parent_tables: Tables,
) -> DataFrame:
    """Validate raw strings against the schema, cast them, then evaluate the check and foreign key constraints."""
    fields = table.fields[1:]
    reference = matching_reference(
        F.col("matching_reference"), F.col(raw_reference_col)
    )
    parsed, format_rules = rules.with_parsed_columns(
        raw_df.withColumn("matching_reference", reference), fields
    )
    schema_reasons = rules.reasons([*rules.column_rules(fields), *format_rules])
    typed_columns = {
        rule.subject: F.col(f"_parsed_{rule.subject}") for rule in format_rules
    }
    typed = parsed.withColumns({"reasons": schema_reasons, **typed_columns})
    with_fk_flags, fk_rules = rules.with_foreign_key_flags(
        typed, table, parent_tables, row_id=feed.key
    )
    return with_fk_flags.withColumn(
        "reasons", rules.reasons([*rules.check_rules(table), *fk_rules], "reasons")
    )


def _keep_raw_if_rejected(validated: DataFrame) -> DataFrame:
    return validated.withColumn(
        "received", F.expr("if(reasons IS NULL, NULL, received)")
    )
