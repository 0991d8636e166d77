"""Split very long conversations into bands of consecutive turns, so that no conversation has to fit in one task.

All conversations are split at the same depths, and each band of the trie is processed independently. Only two values
cross a band border, each as one row per conversation and band: prefix hashes propagate down and subtree sums up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.row_streams import map_rows
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.skew import join_lookup
from tieout.sources.scratch import ScratchStore

# Turns and prefixes are identified by a SHA-256 digest truncated to this many bytes.
DIGEST_BYTES = 16
EMPTY_PREFIX = b""


def extend_prefix_hash(prefix: bytes, digest: bytes) -> bytes:
    """Return the hash of `prefix` extended by the digest of one turn or one full band."""
    return sha256(prefix + digest).digest()[:DIGEST_BYTES]


@dataclass(frozen=True)
class Bands:
    """Conversation turns split into bands of `height` turns.

    `rows` holds the turns with their `band`, plus the border rows. `borders` is None if no conversation fills a band.

    A border row holds a conversation's prefix hash `before` and `after` one band. `after` is null for the last band,
    which is never full: a conversation that ends exactly on a border gets an extra, empty band.
    """

    height: int
    rows: DataFrame
    borders: DataFrame | None

    @classmethod
    def cut(cls, turns: DataFrame, height: int, scratch: ScratchStore) -> Bands:
        """Split materialized rows with `conv_id`, `turn` and `digest` into bands.

        A row with a null digest is only a placeholder for its conversation.
        """
        non_null_df = turns.filter("digest IS NOT NULL")
        long_ids_df = scratch.stage(
            non_null_df.groupBy("conv_id")
            .count()
            .filter(F.col("count") >= height)
            .drop("count")
        )
        first_band_df = turns.selectExpr(
            "*", "0L AS band", "binary(NULL) AS before", "binary(NULL) AS after"
        )
        if long_ids_df.isEmpty():
            return cls(height, first_band_df, None)

        short_df = join_lookup(
            first_band_df, long_ids_df, ["conv_id"], F.spark_partition_id(), "left_anti"
        )
        long_df = scratch.stage(
            join_lookup(
                non_null_df,
                long_ids_df,
                ["conv_id"],
                F.spark_partition_id(),
                "left_semi",
            )
        )
        numbered_df = SkewAwareGroups.of(long_df, ["conv_id"]).with_position(
            long_df, ["turn", "digest"]
        )
        banded_df = scratch.stage(
            numbered_df.withColumn("band", F.expr(f"(position - 1) DIV {height}"))
        )
        borders_df = scratch.stage(_compute_band_borders(banded_df, height))
        long_with_borders_df = banded_df.drop("position").unionByName(
            borders_df, allowMissingColumns=True
        )
        return cls(height, short_df.unionByName(long_with_borders_df), borders_df)

    def with_deeper_sums(
        self, nodes: DataFrame, count_cols: Sequence[str]
    ) -> DataFrame:
        """Add the counts of all descendants to the `count_cols` of each node on a band border.

        `nodes` must be materialized and have `prefix`, `depth` and the smallest `conv_id` among each node's
        conversations. Counts are propagated up along that conversation only, so each node is counted once.
        """
        if self.borders is None:
            return nodes
        band = F.expr(f"(depth - 1) DIV {self.height} AS band")
        band_sums = nodes.filter(F.col("depth") > self.height).groupBy("conv_id", band)
        band_sums = band_sums.agg(*(F.sum(name).alias(name) for name in count_cols))
        border_sums_df = (
            self.borders.filter("band > 0")
            .join(band_sums, ["conv_id", "band"], "left")
            .fillna(0, list(count_cols))
        )
        groups = SkewAwareGroups.of(self.borders, ["conv_id"])
        bottom_up_df = groups.prepare(
            border_sums_df.withColumn("countdown", -F.col("band"))
        )
        running_df = groups.with_running(
            bottom_up_df,
            ["countdown"],
            {f"deeper_{name}": F.col(name) for name in count_cols},
        )
        descendant_sums = F.struct(
            *(F.sum(f"deeper_{name}").alias(name) for name in count_cols)
        ).alias("deeper")
        joined_df = nodes.join(
            running_df.groupBy(F.col("before").alias("prefix")).agg(descendant_sums),
            "prefix",
            "left",
        )
        totals = {
            name: F.expr(f"{name} + coalesce(deeper.{name}, 0)") for name in count_cols
        }
        return joined_df.withColumns(totals).drop("deeper")


def _compute_band_borders(banded_df: DataFrame, height: int) -> DataFrame:
    """Compute the prefix hashes before and after each band.

    Bands are hashed in parallel, so only one digest per band is streamed through each conversation's hash chain.
    """

    def chain_hashes(rows):
        for conv_id, full_bands in groupby(rows, key=itemgetter(0)):
            after = EMPTY_PREFIX
            for _, band, digest in full_bands:
                before = after
                after = extend_prefix_hash(after, digest)
                yield conv_id, band, before, after
            yield conv_id, band + 1, after, None

    digest = F.expr(
        "unhex(sha2(listagg(digest) WITHIN GROUP (ORDER BY position), 256)) AS digest"
    )
    hashed_df = banded_df.groupBy("conv_id", "band").agg(
        digest, F.count("*").alias("turns")
    )
    full_bands_df = hashed_df.filter(F.col("turns") == height).drop("turns")
    sorted_df = full_bands_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "band"
    )
    return map_rows(
        sorted_df, chain_hashes, "conv_id long, band long, before binary, after binary"
    )
