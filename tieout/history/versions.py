"""Version history of bookings (SCD Type 2), with a validity interval for each version.

A booking's *states* are its originally stored row, its valid messages and any rows that merges on the target replaced
it with. All states are retained, including no-op updates, because a late-arriving message may fall between two
identical states. Versions are derived from the states, and are only recomputed for bookings that have a new state.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books, get_merge_outcomes, rewrite_affected_files
from tieout.defaults import AS_OF
from tieout.ingest.loads import (
    messages_to_changes,
    load_valid_versions,
    get_latest_messages,
)
from tieout.operators.frames import union_all
from tieout.operators.groups import top_n_per_group
from tieout.operators.pruning import KeySet, build_range_filter
from tieout.operators.skew import join_salted
from tieout.operators.validity import build_version_history
from tieout.schema import BOOKINGS, LEDGER_FEED
from tieout.sources.files import compute_fingerprint
from tieout.sources.scratch import stage
from tieout.sources.store import Store
from tieout.sources.tables import Source

HISTORY_TABLE = "booking_history"
HISTORY_MESSAGES_TABLE = "booking_history_messages"
# Tracked booking columns: a change to any of them creates a new version.
VALUE_COLUMNS = [
    name for name in BOOKINGS.columns if name not in (BOOKINGS.key, "created_at")
]

_ID, _MESSAGE_ID = BOOKINGS.key, LEDGER_FEED.key
_HISTORY_COLUMNS = [
    _ID,
    "version_no",
    "valid_from",
    "valid_to",
    _MESSAGE_ID,
    *VALUE_COLUMNS,
]


def booking_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update and return all booking versions, each valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    A stored booking takes effect at its `created_at`, and a valid message at its send time; messages sent before the
    stored booking's `created_at` are ignored. Among states with the same timestamp the highest message ID wins, and
    only a state that changes a value creates a version. Late-arriving messages are inserted in order among the stored
    versions, and duplicate messages add no version. Versions that other jobs have overwritten on the target are
    included. Invalid messages go to `ledger_feed_quarantine`; the ledger is not modified.
    """
    return update_history(Books.open(spark, source, target))


def ledger_as_of(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Update the booking history and return a snapshot of the ledger at the start of the day `as_of`."""
    return filter_valid_at(
        booking_history(spark, source, target), datetime.combine(as_of, time.min)
    )


def read_ledger(spark: SparkSession, target: str, timestamp: datetime) -> DataFrame:
    """Read a snapshot of the ledger at `timestamp` from the history stored in `target`."""
    return filter_valid_at(Store(spark, target).read(HISTORY_TABLE), timestamp)


def filter_valid_at(history: DataFrame, timestamp: datetime) -> DataFrame:
    timestamp_literal = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
    return history.filter(
        f"valid_from <= {timestamp_literal} AND (valid_to > {timestamp_literal} OR valid_to IS NULL)"
    )


def update_history(storage: Books) -> DataFrame:
    """Incrementally apply new messages and merges to the history table and return it.

    The table's label is a checkpoint that records the source ledger version and the last revision processed.
    """
    store = storage.store
    is_stored = store.has(BOOKINGS.name)
    ledger_version = (
        compute_fingerprint([store.origin(BOOKINGS.name)])
        if is_stored
        else storage.source.version(BOOKINGS.name)
    )
    last_ledger_version, _, last_revision = "".join(
        store.labels(HISTORY_TABLE)[-1:]
    ).partition(".")
    label = f"{ledger_version}.{store.revision()}"
    changes = storage.changes(BOOKINGS)

    with storage.changing() as txn:
        new_messages = load_valid_versions(txn)
        if store.has(HISTORY_MESSAGES_TABLE):
            existing_messages = store.read(HISTORY_MESSAGES_TABLE).filter(
                build_range_filter(new_messages, _MESSAGE_ID)
            )
            new_messages = stage(
                new_messages.join(existing_messages, _MESSAGE_ID, "left_anti")
            )
        messages = txn.store.append(
            HISTORY_MESSAGES_TABLE, new_messages.sortWithinPartitions(_ID)
        )

        updates = (
            (new_messages, changes.filter(f"revision > {last_revision}"))
            if last_ledger_version == ledger_version
            else (messages, changes)
        )
        affected_keys = KeySet.of(union_all(df.select(_ID) for df in updates), [_ID])
        bookings = storage.current(BOOKINGS)
        states = stage(
            _build_booking_states(
                *map(affected_keys.within, (bookings, messages, changes))
            )
        )
        versions = stage(
            build_version_history(states, _ID, VALUE_COLUMNS).select(*_HISTORY_COLUMNS)
        )
        if last_ledger_version == ledger_version:
            rewrite_affected_files(
                txn.store, HISTORY_TABLE, versions, affected_keys, [_ID], label
            )
        else:
            txn.store.replace(
                HISTORY_TABLE,
                versions.union(_as_initial_versions(affected_keys.outside(bookings))),
                label=label,
            )
    return store.read(HISTORY_TABLE, versions.schema)


def _as_initial_versions(bookings: DataFrame) -> DataFrame:
    return bookings.selectExpr(
        _ID,
        "1L",
        "created_at",
        "CAST(NULL AS timestamp_ntz)",
        "bigint(NULL)",
        *VALUE_COLUMNS,
    )


def _build_booking_states(
    bookings: DataFrame, messages: DataFrame, changes: DataFrame
) -> DataFrame:
    """Combine original rows, messages and merged changes into one state per booking and `valid_from`."""
    first_changes = top_n_per_group(changes, [_ID], ["revision"])
    first_stored = first_changes.selectExpr(
        "coalesce(was, if(message IS NULL, now, NULL)) AS row"
    )
    originals = bookings.join(changes, _ID, "left_anti").select(*BOOKINGS.columns)
    originals = stage(
        originals.union(first_stored.filter("row IS NOT NULL").select("row.*"))
    )

    joined_messages = join_salted(
        messages,
        originals.selectExpr(_ID, "created_at AS since"),
        [_ID],
        _MESSAGE_ID,
        "left",
    )
    applicable_messages = joined_messages.filter("since IS NULL OR since <= created_at")
    # A pending message that supersedes a correction takes effect after that correction, even before it is merged.
    pending_changes = messages_to_changes(
        get_latest_messages(messages).join(get_merge_outcomes(changes, BOOKINGS), _ID)
    ).filter("applies")
    state_dfs = (
        originals.selectExpr(
            "*", "created_at AS valid_from", f"bigint(NULL) AS {_MESSAGE_ID}"
        ),
        applicable_messages.selectExpr("*", "created_at AS valid_from"),
        *(
            df.selectExpr("now.*", "in_force_from AS valid_from", "message.*")
            for df in (changes, pending_changes)
        ),
    )
    states = union_all(
        df.select(_ID, "valid_from", _MESSAGE_ID, *VALUE_COLUMNS) for df in state_dfs
    )
    return top_n_per_group(
        states, [_ID, "valid_from"], [F.desc_nulls_last(_MESSAGE_ID)]
    )
