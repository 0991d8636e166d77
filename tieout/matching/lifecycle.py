"""Lifecycle of stored breaks: manual adjustments, late-arriving counterparts and aging."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.codes import EXTERNAL, INTERNAL
from tieout.defaults import AGING_THRESHOLD_DAYS, AS_OF
from tieout.functions.breaks import days_open, is_aged, is_open
from tieout.functions.text import is_blank
from tieout.matching.results import get_exception_types_by_code
from tieout.operators.bitmaps import prefilter_by_keys
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.joins import join_aggregate
from tieout.schema import RESULTS
from tieout.sources.scratch import stage
from tieout.sources.tables import Source, Tables
from tieout.transactions import (
    EXACT_KEY,
    IS_BOOKING,
    PAIR_ID_COLUMNS,
    get_all_transactions,
    explode_by_transaction,
    prefilter_tables,
    pair_by_id,
)


class OpenResultsSnapshot(NamedTuple):
    """Open results and a superset of the transactions that they reference."""

    breaks: DataFrame
    transactions: DataFrame


def apply_adjustments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Merge analysts' adjustments into a stored copy of the results, closing the breaks that they resolve.

    Returns every result with its statuses and dates, and the adjustment that closed it in this merge. With `strict`,
    the merge is rejected if a changed result would violate a constraint.
    """
    with Books.open(spark, source, target).changing(strict) as storage:
        adjusted = close_adjusted_breaks(
            storage.current(RESULTS).filter(is_open()),
            storage.source.adjustments,
            as_of,
        )
        stored_results = storage.amend(
            adjusted.filter("closing_adjustment_id IS NOT NULL"),
            "closing_adjustment_id",
        )
    return stored_results.select(
        RESULTS.key,
        "match_status",
        "break_status",
        "break_open_date",
        "break_resolved_date",
        "closing_adjustment_id",
    )


def close_adjusted_breaks(
    results: DataFrame, adjustments: DataFrame, as_of: date
) -> DataFrame:
    """Close each open break with the latest adjustment dated between its open date and `as_of`, if any.

    Adds `closing_adjustment_id`, which is null for unchanged results.
    """
    # Checking the latest adjustment is enough: if it predates the open date, so do all the others.
    latest_adjustments = (
        adjustments.filter(F.col("adjustment_date") <= as_of)
        .groupBy(RESULTS.key)
        .agg(
            F.expr(
                "max(struct(adjustment_date, manual_adjustment_id, adjustment_type)) AS latest"
            )
        )
    )
    is_applicable = is_open() & F.expr(
        "break_open_date IS NULL OR break_open_date <= latest.adjustment_date"
    )
    closed_status = "if(latest.adjustment_type = 'TIMING_DIFFERENCE_CONFIRMED', 'CLOSED_AS_TIMING', 'RESOLVED')"
    updates = {
        "break_status": F.expr(f"if(latest IS NULL, break_status, {closed_status})"),
        "break_resolved_date": F.coalesce(
            "latest.adjustment_date", "break_resolved_date"
        ),
        "closing_adjustment_id": F.col("latest.manual_adjustment_id"),
    }
    adjusted = results.join(latest_adjustments, RESULTS.key, "left").withColumn(
        "latest", F.when(is_applicable, F.col("latest"))
    )
    return adjusted.withColumns(updates).drop("latest")


def clear_arrived_breaks(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Resolve open one-sided breaks whose missing booking or statement line has since arrived.

    An arrival is a transaction that no result references. It must match the break's transaction exactly, and it
    clears at most one break. The resolved breaks are written to `cleared_breaks`.
    """
    storage = Books.open(spark, source, target)
    return storage.store.replace(
        "cleared_breaks", cleared_breaks(storage.tables, as_of)
    )


def stage_open_results(tables: Tables) -> OpenResultsSnapshot:
    """Stage all open results and their transactions, scanning each table once."""
    breaks = stage(tables.results.filter(is_open()))
    return OpenResultsSnapshot(
        breaks, stage(_get_referenced_transactions(tables, breaks))
    )


def cleared_breaks(
    tables: Tables, as_of: date, snapshot: OpenResultsSnapshot | None = None
) -> DataFrame:
    """Return the one-sided breaks whose counterpart has arrived, reusing a `stage_open_results` snapshot if given."""
    is_pending = is_open() & F.expr(
        "(internal_transaction_id IS NULL) <> (external_transaction_id IS NULL)"
    )
    pending_breaks = (snapshot.breaks if snapshot else tables.results).filter(
        is_pending
    )
    break_transactions = (
        snapshot.transactions
        if snapshot
        else _get_referenced_transactions(tables, pending_breaks)
    )
    transactions = stage(
        _get_transactions_sharing_references(
            tables, OpenResultsSnapshot(pending_breaks, break_transactions)
        )
    )
    referenced_ids = explode_by_transaction(
        tables.results.withColumn("waits", is_pending), "waits"
    )
    prefiltered_ids = prefilter_by_keys(
        referenced_ids, transactions, ["transaction_id"]
    )
    pending_flags = prefiltered_ids.groupBy("transaction_id", "side").agg(
        F.bool_or("waits").alias("waits")
    )

    # `waits` is null for arrivals. Pending bookings and pending lines are grouped separately, each with their arrivals.
    arrived_side = (
        f"if(waits, if({IS_BOOKING}, '{EXTERNAL}', '{INTERNAL}'), side) AS arrived_side"
    )
    candidates = (
        transactions.join(pending_flags, ["transaction_id", "side"], "left")
        .filter("waits OR waits IS NULL")
        .selectExpr("transaction_id", "side", *EXACT_KEY, arrived_side)
    )
    groups = SkewAwareGroups.of(transactions, EXACT_KEY).split_by("arrived_side")
    pairs = pair_by_id(groups.prepare(candidates), groups).filter(
        "side <> arrived_side"
    )
    return pairs.join(
        explode_by_transaction(pending_breaks, RESULTS.key, "break_open_date"),
        ["transaction_id", "side"],
    ).select(
        RESULTS.key,
        *PAIR_ID_COLUMNS,
        "arrived_side",
        "break_open_date",
        F.lit("RESOLVED").alias("break_status"),
        F.lit(as_of).alias("break_resolved_date"),
    )


def _get_referenced_transactions(tables: Tables, results: DataFrame) -> DataFrame:
    """Return the ids and match key columns of the transactions that `results` references, plus some false positives."""
    return get_all_transactions(prefilter_tables(tables, results)).select(
        "transaction_id", "side", *EXACT_KEY
    )


def _get_transactions_sharing_references(
    tables: Tables, snapshot: OpenResultsSnapshot
) -> DataFrame:
    """Return all transactions that share a matching reference with a break's transaction.

    The prefilter is approximate, so it also returns all transactions of a few other references.
    """
    join_keys = ["transaction_id", "side"]
    ids = explode_by_transaction(snapshot.breaks).distinct()
    break_transactions = join_aggregate(
        snapshot.transactions, ids, join_keys, "left_semi"
    )
    transactions = get_all_transactions(tables).filter(~is_blank("matching_reference"))
    return prefilter_by_keys(
        transactions, break_transactions, ["reference_hash"]
    ).select(*join_keys, *EXACT_KEY)


def flag_aged_breaks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    threshold_days: int = AGING_THRESHOLD_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Reclassify unmatched breaks open for longer than `threshold_days` as AGED_OPEN_BREAK. Intended to run nightly.

    The new exception type is merged into a stored copy of the results. The reclassified breaks are returned and
    written to `newly_aged_breaks`. If the code is missing from the exception types, the stored results keep their
    current type. `strict` behaves as in `apply_adjustments`.
    """
    with Books.open(spark, source, target).changing(strict) as storage:
        results = storage.current(RESULTS)
        exception_types = storage.source.exception_types
        aged_breaks = storage.store.replace(
            "newly_aged_breaks",
            get_newly_aged_breaks(results, exception_types, as_of, threshold_days),
        )
        type_updates = aged_breaks.select(RESULTS.key, "exception_type_id").dropna()
        storage.amend(
            results.filter(is_open())
            .drop("exception_type_id")
            .join(type_updates, RESULTS.key)
        )
    return aged_breaks


def get_newly_aged_breaks(
    results: DataFrame, exception_types: DataFrame, as_of: date, threshold_days: int
) -> DataFrame:
    previous_codes = exception_types.selectExpr(
        "exception_type_id", "exception_code AS previous_code"
    )
    return (
        results.filter(
            is_aged(as_of, threshold_days) & (F.col("match_status") == "UNMATCHED")
        )
        .join(previous_codes, "exception_type_id", "left")
        .selectExpr(
            "* EXCEPT (exception_type_id)", "'AGED_OPEN_BREAK' AS exception_code"
        )
        .filter("NOT previous_code <=> exception_code")
        .withColumn(
            "aged_type",
            _get_exception_type(exception_types, "AGED_OPEN_BREAK").scalar(),
        )
        .select(
            RESULTS.key,
            "previous_code",
            "exception_code",
            "aged_type.*",
            "break_status",
            "break_open_date",
            days_open(as_of).alias("days_open"),
        )
    )


def _get_exception_type(exception_types: DataFrame, code: str) -> DataFrame:
    exception_type = get_exception_types_by_code(exception_types).filter(
        F.col("exception_code") == code
    )
    return exception_type.select(F.struct("exception_type_id", "exception_priority"))
