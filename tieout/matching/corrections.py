"""Apply late-arriving and corrected transactions to stored results: resolve breaks and reopen invalidated matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.defaults import AS_OF
from tieout.functions.breaks import is_open, match_status_for_code
from tieout.ingest.loads import merge_feed
from tieout.ingest.staged import merge_staged_transactions
from tieout.matching.lifecycle import cleared_breaks, stage_open_results
from tieout.matching.overturns import find_invalidated_matches
from tieout.matching.results import (
    OVERTURNED_RESULTS,
    REOPENED_BREAKS,
    to_results_schema,
    get_next_result_id,
    get_exception_types_by_code,
    with_result_ids,
)
from tieout.matching.rules import classify_pair
from tieout.operators.pruning import KeySet
from tieout.operators.skew import join_salted
from tieout.schema import BOOKINGS, LEDGER_FEED, LINES, RESULTS, RUNS
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, Tables
from tieout.transactions import COMPARED_COLUMNS, IS_BOOKING, IS_LINE, PAIR_ID_COLUMNS


def resolve_breaks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Ingest late-arriving and corrected transactions, and update the stored breaks that they resolve.

    The staged bookings and lines are merged into the target first. Returns all stored results after the update.
    `resolution` is set on those resolved by this merge, according to whether the counterpart ARRIVED or was
    CORRECTED. With `strict`, the whole update is rejected if a changed result would violate a constraint.
    """
    with Books.open(spark, source, target).changing(strict) as storage:
        merge_staged_transactions(storage, as_of)
        resolved = resolve_open_breaks(storage.tables, as_of).filter(
            "resolution IS NOT NULL"
        )
        return storage.amend(resolved, "resolution").drop(RUNS.key, "created_at")


def resolve_open_breaks(tables: Tables, as_of: date) -> DataFrame:
    """Return the previously open results, with `resolution` set on those that the current transactions resolve.

    A one-sided break gets the id of the counterpart that ARRIVED, and a mismatch is CORRECTED once its two
    sides match exactly. Both are marked RESOLVED on `as_of`, or on their open date if that is later.
    """
    breaks, transactions = snapshot = stage_open_results(tables)
    arrived = cleared_breaks(tables, as_of, snapshot).selectExpr(
        RESULTS.key, *PAIR_ID_COLUMNS, "'ARRIVED' AS resolution"
    )
    mismatches = (
        breaks.filter("match_status = 'MISMATCH'")
        .select(RESULTS.key, *PAIR_ID_COLUMNS)
        .dropna()
    )
    with_booking = materialize(
        _join_transaction_side(
            mismatches, transactions.filter(IS_BOOKING), BOOKINGS.key, "booking"
        )
    )
    corrected = (
        _join_transaction_side(
            with_booking, transactions.filter(IS_LINE), LINES.key, "line"
        )
        .filter(classify_pair("booking", "line") == "MATCHED")
        .selectExpr(RESULTS.key, *PAIR_ID_COLUMNS, "'CORRECTED' AS resolution")
    )
    resolutions = arrived.union(corrected).select(
        RESULTS.key, "resolution", F.struct(*PAIR_ID_COLUMNS).alias("pair")
    )
    resolved_values = {name: F.col("pair")[name] for name in PAIR_ID_COLUMNS} | {
        "break_status": F.lit("RESOLVED"),
        "break_resolved_date": F.greatest(F.lit(as_of), "break_open_date"),
    }
    is_resolved = F.col("resolution").isNotNull()
    updates = {
        name: F.when(is_resolved, value).otherwise(F.col(name))
        for name, value in resolved_values.items()
    }
    return (
        breaks.join(resolutions, RESULTS.key, "left").withColumns(updates).drop("pair")
    )


def reopen_changed_matches(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Merge the ledger feed, and reopen as breaks the recorded matches that corrections have invalidated.

    This includes corrections merged into the target by earlier jobs. Each invalidated match is archived in
    `overturned_results` and replaced in the stored results by its new classification: a mismatch, or two unmatched
    sides. Returns the `reopened_breaks` rows for `as_of` that are still open in the results, each with the feed
    message that changed its booking and the changed fields. `strict` behaves as in `resolve_breaks`.
    """
    with Books.open(spark, source, target).changing(strict) as storage:
        merge_feed(storage)
        tables = storage.tables
        store = storage.store
        invalidated = find_invalidated_matches(storage).matches
        breaks = _convert_to_breaks(invalidated, as_of)
        with_types = breaks.join(
            get_exception_types_by_code(tables.exception_types),
            "exception_code",
            "left",
        )
        new_breaks = with_result_ids(with_types, get_next_result_id(tables, store))
        new_results = to_results_schema(
            new_breaks.withColumn(
                "match_status", match_status_for_code(F.col("exception_code"))
            ),
            as_of,
        )
        store.append(OVERTURNED_RESULTS, invalidated.select(*RESULTS.columns))
        reopened = store.append(
            REOPENED_BREAKS,
            new_breaks.select(RESULTS.key, *breaks.drop(RUNS.key).columns),
        )
        storage.update(RESULTS, new_results, invalidated)

    reopened_on_date = reopened.filter(F.col("break_open_date") == as_of)
    still_open = KeySet.of(reopened_on_date, [RESULTS.key]).within(
        storage.current(RESULTS).filter(is_open())
    )
    return reopened_on_date.join(still_open, RESULTS.key, "left_semi").drop(RESULTS.key)


def _convert_to_breaks(invalidated: DataFrame, as_of: date) -> DataFrame:
    codes = "if(code IS NULL, array('UNMATCHED_INTERNAL', 'UNMATCHED_EXTERNAL'), array(code))"
    changed_fields = ", ".join(
        f"if(booking.{name} <> was.{name}, '{name}', NULL)" for name in COMPARED_COLUMNS
    )
    transaction_structs = {
        side: F.col(side)
        .withField("business_date", F.col(side)[date_field])
        .withField("reference_hash", F.lit(0))
        for side, date_field in (("booking", "settlement_date"), ("line", "value_date"))
    }
    return (
        invalidated.withColumns(transaction_structs)
        .withColumn("code", classify_pair("booking", "line"))
        .withColumn("exception_code", F.expr(f"explode({codes})"))
        .selectExpr(
            f"{RESULTS.key} AS overturned_result_id",
            "exception_code",
            f"if(exception_code = 'UNMATCHED_EXTERNAL', NULL, {BOOKINGS.key}) AS {BOOKINGS.key}",
            f"if(exception_code = 'UNMATCHED_INTERNAL', NULL, {LINES.key}) AS {LINES.key}",
            LEDGER_FEED.key,
            f"concat_ws(',', {changed_fields}) AS changed_fields",
            "if(code IS NULL, NULL, booking.amount - line.amount) AS amount_difference",
            "if(code IS NULL, NULL, abs(datediff(booking.business_date, line.business_date))) AS date_difference_days",
            "'OPEN' AS break_status",
            f"DATE '{as_of}' AS break_open_date",
            RUNS.key,
        )
    )


def _as_struct(transactions: DataFrame, join_key: str, struct_name: str) -> DataFrame:
    return transactions.select(
        F.col("transaction_id").alias(join_key), F.struct("*").alias(struct_name)
    )


def _join_transaction_side(
    results: DataFrame, transactions: DataFrame, join_key: str, struct_name: str
) -> DataFrame:
    return join_salted(
        results,
        _as_struct(transactions, join_key, struct_name),
        [join_key],
        RESULTS.key,
    )
