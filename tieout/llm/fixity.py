"""Audit replicas of a WARC archive using Merkle trees.

The leaves are WARC records. The levels above are 256 KiB and 64 MiB offset ranges, files, 1,024 hash buckets of files,
and the root. A node's key depends only on offsets and file names, so corruption changes only its ancestor nodes and
the trees of two replicas can be compared node by node. Equal roots prove that the replicas are identical. Otherwise
the audit traverses the trees top-down, comparing only the children of mismatched nodes.

A tree is persisted as one Parquet table per level. To audit a single replica over time, build a baseline tree when
the archive is written and compare it with one built later.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.warc import scan_records
from tieout.operators.skew import join_lookup
from tieout.sources.scratch import stage

# SQL expressions for the parent's (file, position) key, from the leaves up. Above the file level, `file` is empty.
_PARENT_KEYS_BY_LEVEL = {
    "record": ("file", "shiftright(position, 18)"),
    "short_range": ("file", "shiftright(position, 8)"),
    "long_range": ("file", "0L"),
    "file": ("''", "pmod(xxhash64(file), 1024)"),
    "group": ("''", "0L"),
}
LEVELS = (*_PARENT_KEYS_BY_LEVEL, "root")

_MAX_PUSHDOWN_SUSPECTS = 10_000
_NODE_SCHEMA = "file string, position long, digest string"
_LEAF_SCHEMA = f"{_NODE_SCHEMA}, length long, record_id string, target_uri string, readable boolean"


@dataclass(frozen=True)
class MerkleTree:
    """The persisted Merkle tree of one replica."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, spark: SparkSession, archive: str, folder: str) -> MerkleTree:
        """Scan the archive's WARC files in a single full pass and write their tree to a new folder.

        Corrupt byte ranges become leaves just like records, and records of any length are streamed. Duplicate records
        are distinguished by offset. Empty files are treated as absent, and an archive with no files has no root.
        """
        tree = cls(spark, folder)
        scan_records(spark, archive).withColumnRenamed(
            "offset", "position"
        ).write.parquet(f"{folder}/{LEVELS[0]}")
        for level, parent_level in pairwise(LEVELS):
            children = F.to_json(
                F.sort_array(F.collect_list(F.struct("file", "position", "digest")))
            )
            digest = F.sha2(F.concat(F.lit(parent_level), children), 256)
            parents = (
                tree.nodes(level)
                .groupBy(_parent_key(level))
                .agg(digest.alias("digest"))
            )
            parents.select("parent.*", "digest").write.parquet(
                f"{folder}/{parent_level}"
            )
        return tree

    def nodes(self, level: str) -> DataFrame:
        return self.spark.read.schema(
            _LEAF_SCHEMA if level == LEVELS[0] else _NODE_SCHEMA
        ).parquet(f"{self.folder}/{level}")

    def root(self) -> str | None:
        node = self.nodes(LEVELS[-1]).first()
        return node and node.digest


def audit(original: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return the records that differ between two replicas, keyed by `file` and `offset`. Equal roots give no rows.

    `finding` is `changed` if both sides have data at that offset, `missing` if a record starts there only in the
    original, and `extra` if only in the replica. Inserting or deleting bytes shifts all later records in a file, which
    are then reported as missing and extra; `find_lost_records` reconciles these. `record_id` and `target_uri` come from
    whichever side is readable, and are null if neither is. The other columns give each side's length, digest and
    readability.
    """
    if original.root() == replica.root():
        empty_leaves = original.nodes(LEVELS[0]).limit(0)
        return _build_findings(_diff_nodes(empty_leaves, empty_leaves))

    mismatches = _diff_nodes(original.nodes(LEVELS[-2]), replica.nodes(LEVELS[-2]))
    for level in reversed(LEVELS[:-2]):
        parent_keys = stage(
            mismatches.select(F.struct("file", "position").alias("parent"))
        )
        file_filter = (
            _build_file_filter(parent_keys)
            if _PARENT_KEYS_BY_LEVEL[level][0] == "file"
            else F.lit(True)
        )
        level_dfs = (
            tree.nodes(level).filter(file_filter).select("*", _parent_key(level))
            for tree in (original, replica)
        )
        child_dfs = (
            join_lookup(nodes, parent_keys, ["parent"], "position", "left_semi")
            for nodes in level_dfs
        )
        mismatches = _diff_nodes(*(nodes.drop("parent") for nodes in child_dfs))
    return _build_findings(mismatches)


def find_lost_records(findings: DataFrame) -> DataFrame:
    """Return the records to restore from the `audit` findings, excluding those that only moved within the replica.

    The result has one row per `digest`, with the number of `copies` missing from the replica and the first location in
    the original to restore from: `file`, `offset`, `length`, `record_id` and `target_uri`. Empty input gives no rows.
    """
    location = "struct(file, offset, original_length AS length, record_id, target_uri)"
    unpivot_expr = f"stack(2, original_digest, 1, {location}, replica_digest, -1, NULL) AS (digest, copies, place)"
    deltas = findings.selectExpr(unpivot_expr).filter("digest IS NOT NULL")
    net_counts = deltas.groupBy("digest").agg(
        F.sum("copies").alias("copies"), F.min("place").alias("place")
    )
    return net_counts.filter("copies > 0").select("digest", "copies", "place.*")


def _build_file_filter(parent_keys: DataFrame) -> Column:
    """Build a `file` predicate for Parquet pushdown, or a no-op filter if there are too many mismatched parents."""
    files = parent_keys.select("parent.file").take(_MAX_PUSHDOWN_SUSPECTS + 1)
    return (
        F.col("file").isin({row.file for row in files})
        if len(files) <= _MAX_PUSHDOWN_SUSPECTS
        else F.lit(True)
    )


def _parent_key(level: str) -> Column:
    file_expr, position_expr = _PARENT_KEYS_BY_LEVEL[level]
    return F.expr(f"struct({file_expr} AS file, {position_expr} AS position) AS parent")


def _diff_nodes(original: DataFrame, replica: DataFrame) -> DataFrame:
    left = original.select("file", "position", F.struct("*").alias("original"))
    right = replica.select("file", "position", F.struct("*").alias("replica"))
    return left.join(right, ["file", "position"], "full").filter(
        "original.digest IS DISTINCT FROM replica.digest"
    )


def _build_findings(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        "file",
        "position AS offset",
        "CASE WHEN replica IS NULL THEN 'missing' WHEN original IS NULL THEN 'extra' ELSE 'changed' END AS finding",
        *(
            f"coalesce(original.{name}, replica.{name}) AS {name}"
            for name in ("record_id", "target_uri")
        ),
        *(
            f"{side}.{name} AS {side}_{name}"
            for side in ("original", "replica")
            for name in ("length", "digest", "readable")
        ),
    )
