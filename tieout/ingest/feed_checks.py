"""Data quality checks that run on the feeds before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.ingest.feeds import PAYLOAD_FIELDS, parse_payloads
from tieout.operators.frames import find_duplicate_keys, union_all
from tieout.quality import rules
from tieout.schema import BOOKINGS, LEDGER_FEED, LINES, STATEMENT_FEED, Field, Table
from tieout.sources.tables import Source, open_tables

_ENVELOPE_FIELDS = [f for f in BOOKINGS.fields if f.name in LEDGER_FEED.columns]
_FEED_LINE_FIELDS = [f for f in LINES.fields if f.name in STATEMENT_FEED.columns]


def feed_required_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report required values missing from feed rows. An unparseable payload is reported once, not per key."""
    tables = open_tables(spark, source)
    payload_rules = [
        rule._replace(broken=f"is_readable AND {rule.broken}")
        for rule in _required_field_rules(PAYLOAD_FIELDS)
    ]
    message_rules = [
        *_required_field_rules(_ENVELOPE_FIELDS),
        rules.Rule("payload", "MISSING", "NOT is_readable"),
        *payload_rules,
    ]
    return _deduplicate_violations(
        rules.find_violations(
            parse_payloads(tables[LEDGER_FEED.name]), LEDGER_FEED, message_rules
        ),
        rules.find_violations(
            tables[STATEMENT_FEED.name],
            STATEMENT_FEED,
            _required_field_rules(_FEED_LINE_FIELDS),
        ),
    ).drop("problem", "value")


def feed_type_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report feed values that violate their target column's type or length: BAD_AMOUNT, BAD_DATE or TOO_LONG."""
    tables = open_tables(spark, source)

    def find_type_violations(
        raw_df: DataFrame, feed: Table, fields: list[Field]
    ) -> DataFrame:
        parsed, format_rules = rules.with_parsed_columns(raw_df, fields)
        return rules.find_violations(
            parsed, feed, [*format_rules, *rules.length_rules(fields)]
        )

    return _deduplicate_violations(
        find_type_violations(
            parse_payloads(tables[LEDGER_FEED.name]), LEDGER_FEED, PAYLOAD_FIELDS
        ),
        find_type_violations(
            tables[STATEMENT_FEED.name], STATEMENT_FEED, _FEED_LINE_FIELDS
        ),
    )


def feed_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report keys that redeliveries and new versions would duplicate if the feeds were appended as is."""
    tables = open_tables(spark, source)
    messages = tables[LEDGER_FEED.name]
    versions = messages.select(LEDGER_FEED.key, BOOKINGS.key).distinct()
    dfs_by_key = {
        LEDGER_FEED.key: messages,
        STATEMENT_FEED.key: tables[STATEMENT_FEED.name],
        BOOKINGS.key: versions.select(BOOKINGS.key).union(
            tables.bookings.select(BOOKINGS.key)
        ),
    }
    return union_all(
        find_duplicate_keys(df, [key]).selectExpr(
            f"'{key}' AS key_name", f"{key} AS key_value", "row_count"
        )
        for key, df in dfs_by_key.items()
    )


def _required_field_rules(fields: list[Field]) -> list[rules.Rule]:
    """Build the required-field rules, skipping `matching_reference` because it can be derived."""
    return rules.required_rules([f for f in fields if f.name != "matching_reference"])


def _deduplicate_violations(*violation_dfs: DataFrame) -> DataFrame:
    """Union the violations and drop the duplicates caused by redelivered rows.

    Deduplicating the violations shuffles far less data than deduplicating the feed rows.
    """
    return union_all(violation_dfs).distinct()
