"""Version history of statement lines, derived from the merge change log so that no copy of the lines is stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.books import Books
from tieout.defaults import AS_OF
from tieout.ingest.staged import merge_staged_transactions
from tieout.operators.groups import top_n_per_group
from tieout.operators.pruning import KeySet
from tieout.operators.validity import build_version_history
from tieout.schema import LINES
from tieout.sources.scratch import stage
from tieout.sources.tables import Source

_VALUE_COLUMNS = [
    name for name in LINES.columns if name not in (LINES.key, "created_at")
]


def line_history(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Merge the staged statement lines and return every version of each line with its validity interval.

    A line is valid from its `created_at`. A correction is valid from the as-of date of the merge that applied it, in
    this or any other job, but never before it arrived. Only a change to a column other than `created_at` creates a new
    version. `valid_from` is inclusive; `valid_to` is exclusive, and null for the current version.
    """
    storage = Books.open(spark, source, target)
    merge_staged_transactions(storage, as_of, sides=[LINES])
    return build_line_versions(storage)


def build_line_versions(storage: Books) -> DataFrame:
    changes = storage.changes(LINES)
    originals = (
        top_n_per_group(changes, [LINES.key], ["revision"])
        .filter("was IS NOT NULL")
        .select("was.*")
    )
    states = originals.selectExpr("*", "created_at AS valid_from").union(
        changes.select("now.*", "in_force_from")
    )
    versions = build_version_history(stage(states), LINES.key, _VALUE_COLUMNS)
    versions = stage(
        versions.select(
            LINES.key, "version_no", "valid_from", "valid_to", *_VALUE_COLUMNS
        )
    )
    unchanged = KeySet.of(versions, [LINES.key]).outside(storage.current(LINES))
    return versions.union(
        unchanged.selectExpr(
            LINES.key,
            "1L",
            "created_at",
            "CAST(NULL AS timestamp_ntz)",
            *_VALUE_COLUMNS,
        )
    )
