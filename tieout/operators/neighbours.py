"""Nearest-neighbour join whose output size is linear in its inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.groups import SkewAwareGroups
from tieout.sources.scratch import materialize


def join_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int,
) -> DataFrame:
    """Join each probe row to the nearest `reach` targets at or below it and `reach` above it, within its key.

    Both sides are unioned and sorted, and a running count of targets gives each probe the row numbers of its
    neighbours for an equi-join. Targets must be unique on `keys` and `order_by`. The result has the probe
    columns and a `target` struct with the target's non-key columns.
    """
    target_struct = F.struct(
        *(name for name in targets.columns if name not in keys)
    ).alias("target")
    combined_df = probes.withColumn("_is_probe", F.lit(1)).unionByName(
        targets.select(*keys, *order_by, target_struct, F.lit(0).alias("_is_probe")),
        allowMissingColumns=True,
    )
    # A leading hash column speeds up the sort, since the first key often has low cardinality.
    combined_df = materialize(combined_df.withColumn("_key_hash", F.xxhash64(*keys)))
    groups = SkewAwareGroups.of(combined_df, ["_key_hash", *keys])
    numbered_df = materialize(
        groups.with_running(
            combined_df, [*order_by, "_is_probe"], {"_number": F.expr("1 - _is_probe")}
        )
    )

    neighbour_numbers = f"explode(sequence(greatest(_number - {reach} + 1, 1), _number + {reach})) AS _number"
    probe_df = numbered_df.filter("_is_probe = 1").selectExpr(
        "_key_hash", *probes.columns, neighbour_numbers
    )
    target_df = numbered_df.filter("_is_probe = 0").select(
        *groups.keys, "_number", "target"
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so an automatic broadcast is unsafe.
    return probe_df.join(target_df.hint("merge"), [*groups.keys, "_number"]).drop(
        "_key_hash", "_number"
    )
