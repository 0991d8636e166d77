"""Field-level audit trail of the changes to each booking in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.history.versions import VALUE_COLUMNS, update_history
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.skew import HotKeys
from tieout.schema import BOOKINGS, LEDGER_FEED, RESULTS
from tieout.sources.scratch import stage
from tieout.sources.tables import Source
from tieout.transactions import COMPARED_COLUMNS

_BOOKING_ID = BOOKINGS.key


def booking_amendments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List every field-level booking change, flagging those that were made after a match or later reverted.

    Returns one row per `booking_history` version and `field` that differs from the previous version, with `old_value`
    and `new_value` as strings. `affects_matching` is true if the matching rules compare that field. `after_match` is
    true if a MATCHED result that is still current was recorded for the booking before the change. `undone_at` is when
    the field next reverted to its old value, which exposes edits that comparing two ledger snapshots would miss.
    Comparisons are null-safe.
    """
    storage = Books.open(spark, source, target)
    changes = stage(_get_field_changes(update_history(storage)))
    matches = storage.current(RESULTS).filter(
        f"match_status = 'MATCHED' AND {_BOOKING_ID} IS NOT NULL"
    )
    first_matches = matches.groupBy(_BOOKING_ID).agg(
        F.min("created_at").alias("matched_at")
    )
    return (
        HotKeys.of(changes, [_BOOKING_ID])
        .join(_with_reversions(changes), first_matches, "version_no", "left")
        .select(
            *changes.columns,
            F.col("field").isin(*COMPARED_COLUMNS).alias("affects_matching"),
            F.expr("(matched_at < changed_at) IS TRUE AS after_match"),
            "undone_at",
        )
    )


def _get_field_changes(history: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive versions.

    The self-join key includes the version number, so a booking with many versions is spread across tasks.
    """
    values = F.struct(*VALUE_COLUMNS)
    new_versions = history.filter("version_no > 1").withColumn("now", values)
    previous_versions = history.filter("valid_to IS NOT NULL").withColumn(
        "version_no", F.col("version_no") + 1
    )
    diff_exprs = (
        f"""if(was.{name} <=> now.{name}, NULL,
               struct('{name}' AS field, string(was.{name}) AS old_value, string(now.{name}) AS new_value))"""
        for name in VALUE_COLUMNS
    )
    explode_expr = f"inline(array({', '.join(diff_exprs)}))"
    return (
        new_versions.join(
            previous_versions.select(_BOOKING_ID, "version_no", values.alias("was")),
            [_BOOKING_ID, "version_no"],
        )
        .selectExpr(
            _BOOKING_ID,
            "version_no",
            "valid_from AS changed_at",
            LEDGER_FEED.key,
            explode_expr,
        )
        .filter("field IS NOT NULL")
    )


def _with_reversions(changes: DataFrame) -> DataFrame:
    """Add `undone_at`, the time at which the field next reverted to its old value.

    Changes from and to a given value alternate, so the next event after a change from that value is the reversion.
    """
    value_events = changes.selectExpr(
        "*",
        "-version_no AS countdown",
        "stack(2, old_value, true, new_value, false) AS (value, is_departure)",
    )
    groups = SkewAwareGroups.of(value_events, [_BOOKING_ID, "field", "value"])
    with_next_event = groups.with_running(
        value_events, ["countdown"], {}, {"undone_at": F.col("changed_at")}
    )
    return with_next_event.filter("is_departure").select(*changes.columns, "undone_at")
