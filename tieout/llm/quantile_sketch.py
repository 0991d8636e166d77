"""A mergeable quantile sketch stored as DataFrame rows, based on DDSketch (Masson, Rim and Lee, 2019).

Values must be non-negative and are counted in geometrically growing buckets. Quantile estimates have a relative error
within 0.5% (absolute error within 0.00001 for values below 0.001), and a group has at most a few thousand rows.
Merging sums the counts, so the result is independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_LOG = 100
_LINEAR_THRESHOLD = 0.001


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of the keys, `bucket` and `count`. Null values are skipped."""
    bucket = F.round(
        F.log1p(F.col(value_col) / _LINEAR_THRESHOLD) * _BUCKETS_PER_LOG
    ).cast("int")
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys, for example to roll up finer groups or combine several batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **fractions: float
) -> DataFrame:
    """Return each group's `count` and, per named fraction, the smallest value whose cumulative fraction reaches it."""
    buckets = F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets")
    histograms = (
        merge(sketches, keys).groupBy(*keys).agg(F.sum("count").alias("count"), buckets)
    )

    def estimate_quantile(fraction: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            rank_reached = acc["count"] >= fraction * F.col("count")
            next_acc = entry.withField("count", acc["count"] + entry["count"])
            return F.when(rank_reached, acc).otherwise(next_acc)

        quantile_entry = F.aggregate(
            F.slice("buckets", 2, F.size("buckets")), F.get("buckets", 0), accumulate
        )
        return F.expm1(quantile_entry["bucket"] / _BUCKETS_PER_LOG) * _LINEAR_THRESHOLD

    return histograms.select(
        *keys,
        "count",
        *(
            estimate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )
