"""Streaming ingestion of the statement and ledger feeds.

Records can be redelivered at any time, so deduplication uses no watermark and keeps all ids in Spark's state store.
Each batch is materialized before it is written, so the stateful operators run exactly once for both outputs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.ingest.feeds import (
    get_accepted_rows,
    validate_feed_lines,
    parse_payloads,
    get_rejected_rows,
)
from tieout.schema import BOOKINGS, LEDGER_FEED, STATEMENT_FEED
from tieout.session import run_concurrently
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables
from tieout.streaming.runner import DEFAULT_BATCHES, open_stream, run_batches
from tieout.streaming.sinks import UpsertTable

ACCEPTED_LINES = "accepted_lines"
QUARANTINED_LINES = "quarantined_lines"
UNREADABLE_MESSAGES = "unreadable_messages"

_SALT_BUCKETS = 1_024


def _deduplicate_feed(feed: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key`. A salted first pass spreads the duplicates of a hot key across many tasks."""
    salted = feed.withColumn(
        "_lane", F.spark_partition_id() % _SALT_BUCKETS
    ).dropDuplicates([key, "_lane"])
    return salted.drop("_lane").dropDuplicates([key])


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version_columns = (
        "message_id",
        "sent_at",
        "account_id",
        "transaction_status",
        "amount_text",
    )
    merged = versions.groupBy(BOOKINGS.key).agg(
        F.max_by(F.struct(*version_columns), F.struct("sent_at", "message_id")).alias(
            "latest"
        ),
        F.sum("version_count").alias("version_count"),
        F.min("first_sent_at").alias("first_sent_at"),
    )
    return merged.select(BOOKINGS.key, "latest.*", "version_count", "first_sent_at")


CURRENT_VERSIONS = UpsertTable("current_booking_versions", _get_latest_versions)


def stream_statement_intake(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest statement lines as a stream: deduplicate, validate, then accept or quarantine each line.

    Returns the outcome of every line processed so far, read from `accepted_lines` and `quarantined_lines`.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    line_id = STATEMENT_FEED.key

    def write_batch(feed: DataFrame, batch: int) -> None:
        validated = materialize(validate_feed_lines(feed, tables))
        outputs = {
            ACCEPTED_LINES: get_accepted_rows(validated),
            QUARANTINED_LINES: get_rejected_rows(validated),
        }
        run_concurrently(
            spark,
            {
                name: partial(store.append, name, df, batch)
                for name, df in outputs.items()
            },
        )

    deduplicated = _deduplicate_feed(
        open_stream(tables, STATEMENT_FEED, store, batches), line_id
    )
    run_batches(deduplicated, store, "statement_intake", write_batch)

    accepted = store.read(ACCEPTED_LINES).selectExpr(
        line_id,
        "'ACCEPTED' AS outcome",
        "created_at AS received_at",
        "matching_reference",
        "amount",
        "value_date",
    )
    quarantined = store.read(QUARANTINED_LINES).selectExpr(
        line_id, "'QUARANTINED' AS outcome", "received_at"
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True)


def stream_ledger_state(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the latest version of each booking from ledger messages, which may be late or duplicated.

    Messages whose payload is not a JSON object go to `unreadable_messages`; nothing else is validated.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)

    def write_batch(messages: DataFrame, batch: int) -> None:
        parsed = materialize(messages)
        versions = parsed.filter("is_readable").selectExpr(
            "*", "1L AS version_count", "sent_at AS first_sent_at"
        )
        unreadable = parsed.filter("NOT is_readable").select(*LEDGER_FEED.columns)
        writes = {
            "versions": partial(
                CURRENT_VERSIONS.upsert, store, _get_latest_versions(versions), batch
            ),
            "unreadable": partial(store.append, UNREADABLE_MESSAGES, unreadable, batch),
        }
        run_concurrently(spark, writes)

    deduplicated = _deduplicate_feed(
        open_stream(tables, LEDGER_FEED, store, batches), LEDGER_FEED.key
    )
    select_exprs = (
        *LEDGER_FEED.columns,
        "is_readable",
        "transaction_status",
        "amount AS amount_text",
    )
    run_batches(
        parse_payloads(deduplicated).selectExpr(*select_exprs),
        store,
        "ledger_state",
        write_batch,
    )
    return CURRENT_VERSIONS.read(store)
