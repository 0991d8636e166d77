"""Validity intervals: SCD Type 2 version history and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.groups import SkewAwareGroups
from tieout.operators.skew import join_salted
from tieout.sources.scratch import stage


def build_version_history(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows that differ from their predecessor. The input must be stored and unique on `key` and `valid_from`.

    Adds a 1-based `version_no`, and the next version's start as `valid_to`. Comparison of `tracked_cols` is null-safe.
    """
    tracked_values = F.struct(*tracked_cols)

    def assign_versions(df: DataFrame, groups: SkewAwareGroups) -> DataFrame:
        lagged_df = groups.with_running(
            df, ["valid_from"], {}, {"_before": tracked_values}
        )
        changed_df = groups.prepare(
            lagged_df.filter(~tracked_values.eqNullSafe(F.col("_before"))).select(
                *df.columns
            )
        )
        numbered_df = groups.with_position(changed_df, ["valid_from"], "version_no")
        latest_first_df = groups.prepare(
            numbered_df.withColumn("_countdown", -F.col("version_no"))
        )
        intervals_df = groups.with_running(
            latest_first_df, ["_countdown"], {}, {"valid_to": F.col("valid_from")}
        )
        return intervals_df.drop("_countdown")

    return SkewAwareGroups.of(snapshots, [key]).separately(snapshots, assign_versions)


def join_as_of(
    probes: DataFrame, versions: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add the version of each probe's key that was valid at `time_col` as the struct `output_col`, or null if none.

    Both sides are unioned and sorted, and a running count of versions gives the `version_no` to join on. Joining on
    the key and then filtering by time would first pair every probe with every version of its key.
    """
    events_df = probes.select(
        key, F.col(time_col).alias("valid_from"), F.struct("*").alias("_probe")
    ).unionByName(versions.select(key, "valid_from"), allowMissingColumns=True)
    events_df = events_df.withColumn("_is_probe", F.expr("int(_probe IS NOT NULL)"))
    running_sums = {"version_no": F.expr("1 - _is_probe")}
    numbered_df = SkewAwareGroups.of(events_df, [key]).with_running(
        events_df, ["valid_from", "_is_probe"], running_sums
    )
    probe_df = stage(
        numbered_df.filter("_is_probe = 1").select(key, "version_no", "_probe")
    )
    lookup_df = versions.select(key, "version_no", F.struct("*").alias(output_col))
    return join_salted(
        probe_df, lookup_df, [key, "version_no"], "_probe", "left"
    ).select("_probe.*", output_col)
