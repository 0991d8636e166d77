"""Validity timelines of recorded matches, built by aligning the booking and line histories.

A match can only change when one of its sides does, so each version's `valid_from` is looked up in the other side's
history with an as-of join. The row count is then the sum of the two version counts, whereas joining the histories
directly would produce their product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.books import Books
from tieout.defaults import AS_OF
from tieout.functions.text import is_blank
from tieout.history.lines import line_history
from tieout.history.versions import update_history
from tieout.operators.frames import union_all
from tieout.operators.joins import join_nullable_key
from tieout.operators.pruning import KeySet
from tieout.operators.skew import join_salted
from tieout.operators.validity import build_version_history, join_as_of
from tieout.schema import BOOKINGS, LINES, RESULTS
from tieout.sources.scratch import stage
from tieout.sources.tables import Source
from tieout.transactions import COMPARED_COLUMNS, PAIR_ID_COLUMNS

_MATCH_KEY = [RESULTS.key, *PAIR_ID_COLUMNS]
_KEY_BY_SIDE = {"booking": BOOKINGS.key, "line": LINES.key}
_VALIDITY_COLUMNS = ["version_no", "valid_from", "valid_to"]


def match_timelines(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return the intervals in which each recorded match was valid, and which fields differed when it was not.

    Both sides can change: booking versions come from `booking_history` and line versions from `line_history`, which
    merges the staged lines. There is one row per maximal interval with the same `differing_fields`, numbered by
    `spell_no`, with the versions valid at its start. Fields use the booking column names, and a blank reference always
    counts as a difference. `holds` is true when no field differs. The first interval starts once both sides exist, so
    a match with a missing side has no rows. The results table is not modified.
    """
    storage = Books.open(spark, source, target)
    lines = line_history(spark, source, storage.store.folder, as_of).select(
        LINES.key, *_VALIDITY_COLUMNS, *COMPARED_COLUMNS.values()
    )
    histories = {
        "booking": update_history(storage).select(
            BOOKINGS.key, *_VALIDITY_COLUMNS, *COMPARED_COLUMNS
        ),
        "line": lines,
    }
    matches = (
        storage.current(RESULTS)
        .filter("match_status = 'MATCHED'")
        .select(*_MATCH_KEY)
        .dropna()
    )
    for side, key in _KEY_BY_SIDE.items():
        current_versions = (
            histories[side]
            .filter("valid_to IS NULL")
            .select(key, F.struct("*").alias(side))
        )
        matches = join_nullable_key(matches, current_versions, key, RESULTS.key).filter(
            F.isnotnull(side)
        )
    matches = stage(
        matches.withColumn(
            "is_steady", F.expr("booking.version_no = 1 AND line.version_no = 1")
        )
    )

    unchanged = matches.filter("is_steady").withColumn(
        "valid_from", F.greatest("booking.valid_from", "line.valid_from")
    )
    states = stage(
        _with_differing_fields(
            _align_versions(
                matches.filter("NOT is_steady").select(*_MATCH_KEY), histories
            )
        ).distinct()
    )
    intervals = build_version_history(states, RESULTS.key, ["differing_fields"])
    unchanged_intervals = _with_differing_fields(unchanged).withColumn(
        "version_no", F.lit(1)
    )
    return intervals.unionByName(
        unchanged_intervals, allowMissingColumns=True
    ).selectExpr(
        *_MATCH_KEY,
        "version_no AS spell_no",
        "valid_from",
        "valid_to",
        "booking_version",
        "line_version",
        "differing_fields = '' AS holds",
        "differing_fields",
    )


def _align_versions(matches: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Return each match's `booking` and `line` versions at every `valid_from` of either side, once both exist."""
    versions = {
        side: stage(KeySet.of(matches, [key]).within(histories[side]))
        for side, key in _KEY_BY_SIDE.items()
    }

    def align_side(side: str, other_side: str) -> DataFrame:
        key = _KEY_BY_SIDE[side]
        side_versions = versions[side].select(
            key, "valid_from", F.struct("*").alias(side)
        )
        change_points = stage(join_salted(side_versions, matches, [key], "valid_from"))
        aligned = join_as_of(
            change_points,
            versions[other_side],
            _KEY_BY_SIDE[other_side],
            "valid_from",
            other_side,
        )
        return aligned.filter(F.isnotnull(other_side)).select(
            *_MATCH_KEY, "valid_from", *_KEY_BY_SIDE
        )

    return union_all([align_side("booking", "line"), align_side("line", "booking")])


def _with_differing_fields(pairs: DataFrame) -> DataFrame:
    def is_mismatch(booking_col: str, line_col: str) -> Column:
        not_equal = F.expr(f"(booking.{booking_col} = line.{line_col}) IS NOT TRUE")
        return (
            not_equal | is_blank(f"booking.{booking_col}")
            if booking_col == "matching_reference"
            else not_equal
        )

    differing_fields = F.concat_ws(
        ",",
        *(
            F.when(is_mismatch(booking_col, line_col), booking_col)
            for booking_col, line_col in COMPARED_COLUMNS.items()
        ),
    )
    version_cols = (
        F.col(f"{side}.version_no").alias(f"{side}_version") for side in _KEY_BY_SIDE
    )
    return pairs.select(
        *_MATCH_KEY,
        "valid_from",
        *version_cols,
        differing_fields.alias("differing_fields"),
    )
