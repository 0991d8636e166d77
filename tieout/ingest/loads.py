"""Idempotent batch loads of the ledger and statement feeds. Rerunning on the same target loads no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import PLUS_ONE_MICROSECOND, Books
from tieout.ingest.feeds import (
    get_accepted_rows,
    validate_feed_lines,
    validate_messages,
    read_deduplicated_feed,
    get_rejected_rows,
)
from tieout.operators.groups import top_n_per_group
from tieout.operators.numbering import assign_ids, get_next_free_id
from tieout.operators.skew import join_lookup
from tieout.schema import BOOKINGS, LEDGER_FEED, LINES, STATEMENT_FEED
from tieout.sources.scratch import materialize, stage
from tieout.sources.tables import Source


def ledger_feed_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse raw ledger messages into typed bookings, applying defaults and deriving matching references.

    Every valid version of a booking is stored in `booking_versions`, which is returned. Invalid messages are written
    to `ledger_feed_quarantine` with their payload and rejection reasons.
    """
    storage = Books.open(spark, source, target)
    return storage.store.append_new(
        "booking_versions", load_valid_versions(storage), LEDGER_FEED.key
    )


def ledger_upsert(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert new and corrected bookings from the feed into a stored copy of the ledger.

    The latest valid version of a booking is applied, unless it predates the stored row or an already merged message.
    Each message is merged at most once, so a rerun cannot overwrite a later correction. Returns the merged ledger,
    where `action` indicates whether the feed INSERTED, UPDATED or KEPT a booking. With `strict`, the merged rows are
    revalidated against the constraints before they are published.
    """
    with Books.open(spark, source, target).changing(strict) as storage:
        actions = merge_feed(storage)
    ledger = join_lookup(
        storage.current(BOOKINGS), actions, [BOOKINGS.key], BOOKINGS.key, "left"
    )
    return ledger.fillna("KEPT", "action")


def merge_feed(storage: Books) -> DataFrame:
    """Run the merge for `ledger_upsert`. Returns the `action` for each booking that reflects its latest message."""
    latest_messages = stage(get_latest_messages(load_valid_versions(storage)))
    changes = stage(
        messages_to_changes(storage.beside_current(BOOKINGS, latest_messages))
    )
    storage.apply(BOOKINGS, changes.filter("applies"))
    effective_changes = changes.filter(
        "applies OR message = last_message AND NOT was_corrected"
    )
    return effective_changes.selectExpr(
        BOOKINGS.key, "if(was IS NULL, 'INSERTED', 'UPDATED') AS action"
    )


def get_latest_messages(versions: DataFrame) -> DataFrame:
    """Return the latest `message` for each booking, with its payload in the `sent` struct."""
    latest = top_n_per_group(
        versions, [BOOKINGS.key], [F.desc("created_at"), F.desc(LEDGER_FEED.key)]
    )
    message = F.expr(f"struct(created_at AS sent_at, {LEDGER_FEED.key}) AS message")
    return latest.select(
        BOOKINGS.key, message, F.struct(*BOOKINGS.columns).alias("sent")
    )


def messages_to_changes(latest_messages: DataFrame) -> DataFrame:
    """Convert the latest messages to change records, with `applies` flagging those to apply.

    The input must include the columns added by `Books.beside_current`.
    """
    is_newer = (
        "(sent.created_at >= was.created_at AND message > last_message) IS NOT FALSE"
    )
    min_effective_from = f"if(was_corrected OR stood > sent.created_at, stood {PLUS_ONE_MICROSECOND}, NULL)"
    return latest_messages.withColumns(
        {
            "applies": F.expr(is_newer),
            "now": F.col("sent").withField(
                "created_at", F.coalesce("was.created_at", "sent.created_at")
            ),
            "in_force_from": F.expr(f"greatest(sent.created_at, {min_effective_from})"),
        }
    )


def statement_feed_load(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate new statement lines, assign ids and append them to a stored copy of the lines table.

    Each appended line retains its `feed_line_id`, which later loads use for deduplication. Invalid rows are written
    to `statement_feed_quarantine` with their rejection reasons. Returns the lines that came from the feed. See
    `ledger_upsert` for `strict`.
    """
    with Books.open(spark, source, target).changing(strict) as storage:
        tables, store = storage.source, storage.store
        validated = materialize(
            validate_feed_lines(read_deduplicated_feed(tables, STATEMENT_FEED), tables)
        )
        store.append_new(
            "statement_feed_quarantine",
            get_rejected_rows(validated),
            STATEMENT_FEED.key,
        )

        if not store.has(LINES.name):
            store.replace(LINES.name, tables.lines)
        stored_lines = tables.copy_to_rewrite(LINES, store)
        is_from_feed = F.col(STATEMENT_FEED.key).isNotNull()
        new_lines = get_accepted_rows(validated).join(
            stored_lines.filter(is_from_feed), STATEMENT_FEED.key, "left_anti"
        )
        with_ids = assign_ids(
            new_lines,
            LINES.key,
            [STATEMENT_FEED.key],
            start=get_next_free_id(stored_lines, LINES.key),
        )
        return store.append(
            LINES.name, with_ids.selectExpr(*stored_lines.columns)
        ).filter(is_from_feed)


def load_valid_versions(storage: Books) -> DataFrame:
    """Return the feed's valid messages as typed bookings, and quarantine the invalid ones in the target."""
    validated = materialize(
        validate_messages(
            read_deduplicated_feed(storage.source, LEDGER_FEED), storage.source
        )
    )
    storage.store.append_new(
        "ledger_feed_quarantine", get_rejected_rows(validated), LEDGER_FEED.key
    )
    return get_accepted_rows(validated)
