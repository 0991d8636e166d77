"""Point-in-time audit of recorded matches against the match-time and current versions of their bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.history.versions import update_history
from tieout.operators.joins import join_nullable_key
from tieout.operators.pruning import KeySet
from tieout.operators.validity import build_version_history, join_as_of
from tieout.schema import BOOKINGS, LINES, RESULTS
from tieout.sources.scratch import stage
from tieout.sources.tables import Source
from tieout.transactions import COMPARED_COLUMNS, PAIR_ID_COLUMNS, is_exact_match


def point_in_time_match_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Check every recorded match against both the match-time version and the current version of its booking.

    This distinguishes analyst errors from later changes. The `finding` is SIDE_MISSING, NOT_YET_BOOKED, HOLDS (the line
    matches both versions), OVERTURNED (only the match-time version), MENDED (only the current version) or WRONG.
    `first_broken_at` is when an initially correct match first became invalid, even if that change was later reverted.
    The target's `booking_history` is updated first, so the result is the same whether or not the feed has been merged.
    """
    storage = Books.open(spark, source, target)
    tables = storage.tables
    history = update_history(storage).select(
        BOOKINGS.key, "version_no", "valid_from", "valid_to", *COMPARED_COLUMNS
    )
    matches = tables.results.filter("match_status = 'MATCHED'").select(
        RESULTS.key, *PAIR_ID_COLUMNS, "created_at"
    )
    lines = tables.lines.select(
        LINES.key, F.struct(*COMPARED_COLUMNS.values()).alias("line")
    )
    current_versions = history.filter("valid_to IS NULL").select(
        BOOKINGS.key, F.struct("*").alias("now")
    )
    with_line = join_nullable_key(matches, lines, LINES.key, RESULTS.key)
    with_both_sides = join_nullable_key(
        with_line, current_versions, BOOKINGS.key, RESULTS.key
    )
    flagged = stage(
        with_both_sides.withColumn(
            "is_past", F.expr("now.version_no > 1 AND created_at < now.valid_from")
        )
    )

    # Nearly all matches use the booking's current version or predate its only version, so they skip the as-of join.
    recent_matches = flagged.filter("is_past IS NOT TRUE")
    past_matches = flagged.filter("is_past")
    recent_matches = recent_matches.withColumn(
        "then", F.expr("if(created_at < now.valid_from, NULL, now)")
    )
    versions = stage(KeySet.of(past_matches, [BOOKINGS.key]).within(history))
    # Collapse consecutive versions that are equal in all compared columns into one validity interval.
    intervals = stage(
        build_version_history(
            versions.drop("version_no", "valid_to"),
            BOOKINGS.key,
            list(COMPARED_COLUMNS),
        )
    )
    for lookup_df, alias in ((versions, "then"), (intervals, "spell")):
        past_matches = join_as_of(
            past_matches, lookup_df, BOOKINGS.key, "created_at", alias
        )

    return past_matches.unionByName(recent_matches, allowMissingColumns=True).select(
        RESULTS.key,
        *PAIR_ID_COLUMNS,
        F.col("then.version_no").alias("version_then"),
        F.col("now.version_no").alias("version_now"),
        _audit_finding().alias("finding"),
        F.when(is_exact_match("then", "line"), F.col("spell.valid_to")).alias(
            "first_broken_at"
        ),
    )


def _audit_finding() -> Column:
    matched_then = is_exact_match("then", "line")
    matches_now = is_exact_match("now", "line")
    return (
        F.when(F.isnull("line") | F.isnull("now"), "SIDE_MISSING")
        .when(F.isnull("then"), "NOT_YET_BOOKED")
        .when(matched_then & matches_now, "HOLDS")
        .when(matched_then, "OVERTURNED")
        .when(matches_now, "MENDED")
        .otherwise("WRONG")
    )
