"""Detect stored matches that were invalidated by merges from any job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.operators.pruning import KeySet
from tieout.operators.skew import join_salted
from tieout.schema import BOOKINGS, LEDGER_FEED, LINES, RESULTS, TRANSACTIONS, Table
from tieout.sources.scratch import stage
from tieout.transactions import COMPARED_COLUMNS, PAIR_ID_COLUMNS, is_exact_match

_COMPARED_COLUMNS = {
    BOOKINGS: list(COMPARED_COLUMNS),
    LINES: list(COMPARED_COLUMNS.values()),
}


class InvalidatedMatches(NamedTuple):
    """Invalidated matches, plus a superset of the current bookings and lines that they reference."""

    matches: DataFrame
    bookings: DataFrame
    lines: DataFrame


def find_invalidated_matches(
    storage: Books, since_revision: int = 0, extra_columns: Sequence[str] = ()
) -> InvalidatedMatches:
    """Find MATCHED results whose two sides matched before a merge after `since_revision` but no longer do.

    Adds the current `booking` and `line`, the booking's state when they last matched (`was`), and the `message_id`
    of its latest feed update, if any. Only the results and transactions affected by the merges are joined.
    Those transactions are also returned, with their compared columns and any `extra_columns` that they have.
    """
    tables = storage.tables
    history = {
        table: stage(
            _get_previous_states(storage.changes(table), table, since_revision)
        )
        for table in TRANSACTIONS
    }
    matches = (
        tables.results.filter("match_status = 'MATCHED'")
        .dropna(subset=PAIR_ID_COLUMNS)
        .select(*RESULTS.columns)
    )
    affected_matches = stage(
        filter_results_by_transactions(
            matches, *(KeySet.of(history[table], [table.key]) for table in TRANSACTIONS)
        )
    )
    referenced = {
        table: stage(
            _get_referenced_transactions(
                affected_matches, tables[table.name], table, extra_columns
            )
        )
        for table in TRANSACTIONS
    }

    def join_side(results: DataFrame, table: Table, side: str) -> DataFrame:
        side_df = referenced[table].select(
            table.key, F.struct(*_COMPARED_COLUMNS[table]).alias(side)
        )
        side_df = side_df.join(
            history[table].withColumnRenamed("past", f"past_{side}"), table.key, "left"
        )
        return join_salted(results, side_df, [table.key], RESULTS.key)

    joined_df = join_side(
        stage(join_side(affected_matches, BOOKINGS, "booking")), LINES, "line"
    )
    revisions = F.concat(
        *(
            F.coalesce(f"past_{side}.revision", F.array())
            for side in ("booking", "line")
        )
    )
    invalidating_revision = F.array_max(
        F.filter(
            revisions,
            lambda revision: is_exact_match(
                _before("booking", revision), _before("line", revision)
            ),
        )
    )
    invalidated_df = (
        joined_df.filter(~is_exact_match("booking", "line"))
        .withColumn("agreed", invalidating_revision)
        .filter("agreed IS NOT NULL")
    )
    last_message_id = F.try_element_at("past_booking", F.lit(-1))[
        LEDGER_FEED.key
    ].alias(LEDGER_FEED.key)
    previous_booking = _before("booking", F.col("agreed")).alias("was")
    staged_df = stage(
        invalidated_df.select(
            *RESULTS.columns, "booking", "line", previous_booking, last_message_id
        )
    )
    return InvalidatedMatches(staged_df, referenced[BOOKINGS], referenced[LINES])


def filter_results_by_transactions(
    results: DataFrame, booking_keys: KeySet, line_keys: KeySet
) -> DataFrame:
    """Return the results that reference any of the given bookings or lines, each at most once."""
    if not (booking_keys.can_mark and line_keys.can_mark):
        return booking_keys.within(results).unionByName(
            booking_keys.outside(line_keys.within(results))
        )
    flagged_df = line_keys.marked(
        booking_keys.marked(
            results.filter(booking_keys.nearby | line_keys.nearby), "_booking"
        ),
        "_line",
    )
    return flagged_df.filter("_booking OR _line").select(*results.columns)


def _get_referenced_transactions(
    results: DataFrame,
    transactions: DataFrame,
    table: Table,
    extra_columns: Sequence[str],
) -> DataFrame:
    selected_columns = [
        table.key,
        *_COMPARED_COLUMNS[table],
        *(name for name in extra_columns if name in table.columns),
    ]
    return KeySet.of(results, [table.key]).within(
        transactions.select(*selected_columns)
    )


def _get_previous_states(
    changes: DataFrame, table: Table, since_revision: int
) -> DataFrame:
    """Collect each transaction's compared columns before every merge that changed them, one entry per merge, oldest first."""
    old_values, new_values = (
        F.struct(*(f"{image}.{name}" for name in _COMPARED_COLUMNS[table]))
        for image in ("was", "now")
    )
    state = F.struct(
        "revision",
        F.when(F.isnotnull("was"), old_values).alias("was"),
        f"message.{LEDGER_FEED.key}",
    )
    relevant_changes = changes.filter(
        (F.col("revision") > since_revision) & ~old_values.eqNullSafe(new_values)
    )
    return relevant_changes.groupBy(table.key).agg(
        F.sort_array(F.collect_list(state)).alias("past")
    )


def _before(side: str, revision: Column) -> Column:
    """Return a side's state immediately before `revision`, or null if it had not been inserted yet."""
    next_change = F.get(
        F.filter(f"past_{side}", lambda change: change["revision"] >= revision), 0
    )
    return F.when(next_change.isNull(), F.col(side)).otherwise(next_change["was"])
