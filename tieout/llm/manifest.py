"""Merkle manifest of a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each group of rows, such as a language, has its own tree, and a *top tree* is built over their roots (the subroots).
Trees are never collected on one machine. They are split into aligned subtrees, the `van_emde_boas` blocks, and the
roots of one tier of blocks are the inputs of the next. Proofs are assembled in reverse, from the top tree down.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.tasks import to_list_array, map_batches, map_cogroups
from tieout.llm.van_emde_boas import DIGEST_BYTES, NO_SIBLING, Block
from tieout.operators.frames import union_all
from tieout.operators.numbering import with_row_numbers
from tieout.operators.pruning import KeySet
from tieout.operators.skew import join_lookup, join_salted
from tieout.sources.scratch import ScratchStore, stage
from tieout.sources.store import Store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE_ID = -1
_BLOCK_KEY = ["tier", "tree", "position"]
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_BLOCK_ROOT_EXPR = f"lower(hex(substring(nodes, 1, {DIGEST_BYTES})))"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<value>`, or as `-` if null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof. Each step holds the `left` or `right` sibling hash, if any."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest. `root` is None for an empty dataset.

    `entries` holds each row's `doc_id`, `leaf`, `tree` and `position` in that tree. `trees` holds each tree's `group`,
    `size` and `subroot`. `blocks` holds each block's `nodes` and the location of its root in a higher tier's inputs.
    """

    root: str | None
    fields: Sequence[str]
    group_by: str
    block_height: int
    tiers: int
    entries: DataFrame
    trees: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        target: str | None = None,
        fields: Sequence[str] = FIELDS,
        group_by: str = "lang",
        block_height: int = 10,
    ) -> Manifest:
        """Build the manifest of `docs` and write it to `target`. `block_height` affects storage only, not digests.

        Leaves are sorted by `doc_id` within each group, and groups by their UTF-8 bytes. Each level is hashed pairwise
        until one node remains; an unpaired last node is hashed on its own.

        Null and empty values hash differently in every field, and long texts are not truncated. Null groups and ids
        sort first. Ties on id are broken by leaf hash, and each duplicate row gets a leaf. Other columns are ignored.
        """
        if block_height < 1:
            raise ValueError("A block must be at least one level high.")
        return cls._of_leaves(
            _build_grouped_leaves(docs, fields, group_by),
            target,
            fields,
            group_by,
            block_height,
        )

    @classmethod
    def _of_leaves(
        cls,
        leaves: DataFrame,
        target: str | None,
        fields: Sequence[str],
        group_by: str,
        block_height: int,
    ) -> Manifest:
        spark = leaves.sparkSession
        store = Store(leaves.sparkSession, target)
        with ScratchStore(spark) as scratch, store.together() as transaction:
            numbered_leaves = with_row_numbers(
                scratch.stage(leaves), ["group", "doc_id", "leaf"], "ordinal", start=0
            )
            groups = numbered_leaves.groupBy("group").agg(
                F.min("ordinal").alias("first"), F.count("*").alias("size")
            )
            groups = scratch.stage(
                with_row_numbers(groups, ["group"], "tree", start=0).withColumn(
                    "key", F.struct("group")
                )
            )
            leaves_with_tree = join_lookup(
                numbered_leaves.withColumn("key", F.struct("group")).drop("group"),
                groups,
                ["key"],
                "ordinal",
            )
            entries = leaves_with_tree.selectExpr(
                "doc_id", "leaf", "tree", "ordinal - first AS position", "size"
            )
            entries = transaction.replace("entries", entries)

            tree_count, max_tree_size = groups.agg(
                F.count("*"), F.coalesce(F.max("size"), F.lit(0))
            ).first()
            group_tiers = _build_tiers(
                entries.withColumnRenamed("leaf", "digest"),
                max_tree_size,
                0,
                block_height,
                scratch,
            )
            subroots = (
                union_all(group_tiers)
                .filter("parent IS NULL")
                .selectExpr("tree", f"{_BLOCK_ROOT_EXPR} AS subroot")
            )
            trees = transaction.replace(
                "trees", groups.select("tree", "group", "size").join(subroots, "tree")
            )
            top_inputs = trees.selectExpr(
                f"{_TOP_TREE_ID}L", f"{tree_count}L", "tree", "subroot"
            )
            top_inputs = top_inputs.toDF("tree", "size", "position", "digest")
            top_tiers = _build_tiers(
                top_inputs, tree_count, len(group_tiers), block_height, scratch
            )

            top_tree_parent = F.expr(
                f"struct({len(group_tiers)} AS tier, {_TOP_TREE_ID}L AS tree, tree AS position)"
            )
            group_blocks = union_all(group_tiers).withColumn(
                "parent", F.coalesce("parent", top_tree_parent)
            )
            transaction.replace("blocks", union_all([group_blocks, *top_tiers]))
            tier_count = len(group_tiers) + len(top_tiers)
            settings = {
                "fields": list(fields),
                "group_by": group_by,
                "block_height": block_height,
                "tiers": tier_count,
            }
            head = top_tiers[-1].agg(F.expr(f"min({_BLOCK_ROOT_EXPR}) AS root"))
            transaction.replace(
                "head",
                head.withColumns(
                    {name: F.lit(value) for name, value in settings.items()}
                ),
            )
        return cls.open(spark, store.folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        store = Store(spark, folder)
        return cls(
            *store.read("head").first(),
            *map(store.read, ("entries", "trees", "blocks")),
        )

    def revised(
        self,
        docs: DataFrame,
        deletes: DataFrame | None = None,
        target: str | None = None,
    ) -> Manifest:
        """Build the manifest of the next release by upserting `docs` on `doc_id`.

        Rows whose `doc_id` is in `deletes` are removed, unless `docs` re-inserts them. Only `docs` is hashed; all other
        leaves are reused from this manifest, so the dataset is not read. The result equals `build` on the full release.
        An id matches every row that has it, and a null id matches none. `target` may be this manifest's own location.
        """
        new_leaves = stage(_build_grouped_leaves(docs, self.fields, self.group_by))
        affected_ids = union_all(
            df.select(F.col("doc_id").cast("long"))
            for df in (new_leaves, deletes)
            if df is not None
        )
        unchanged_leaves = KeySet.of(stage(affected_ids), ["doc_id"]).outside(
            self._entries_of(self.trees)
        )
        return self._of_leaves(
            unchanged_leaves.unionByName(new_leaves),
            target,
            self.fields,
            self.group_by,
            self.block_height,
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `doc_id` whose rows differ between two releases, with its `change`: ADDED, REMOVED or CHANGED.

        Groups with equal subroots are skipped. For an id with multiple rows, only the differing rows count, so an
        extra duplicate of a row is ADDED. All null ids are reported as a single id.
        """
        if (list(self.fields), self.group_by) != (
            list(previous.fields),
            previous.group_by,
        ):
            raise ValueError(
                "Only manifests of the same fields and groups can be compared."
            )

        def get_changed_tree_entries(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            other_states = other.trees.select(
                F.struct("group", "subroot").alias("state")
            )
            changed_trees = manifest.trees.withColumn(
                "state", F.struct("group", "subroot")
            ).join(other_states, "state", "left_anti")
            return manifest._entries_of(stage(changed_trees)).withColumn(
                "sign", F.lit(sign)
            )

        signed_entries = get_changed_tree_entries(self, previous, 1).union(
            get_changed_tree_entries(previous, self, -1)
        )
        count_deltas = (
            signed_entries.groupBy("doc_id", "group", "leaf")
            .agg(F.sum("sign").alias("gain"))
            .filter("gain <> 0")
        )
        change_expr = "CASE WHEN min(gain) > 0 THEN 'ADDED' WHEN max(gain) < 0 THEN 'REMOVED' ELSE 'CHANGED' END"
        return count_deltas.groupBy("doc_id").agg(F.expr(change_expr).alias("change"))

    def prove(self, entries: DataFrame) -> DataFrame:
        """Add a `proof` column with the leaf-to-root inclusion proof to a subset of this manifest's `entries`.

        Only the blocks on those paths are fetched, so a few proofs are cheap regardless of dataset size.
        """
        return replace(self, blocks=self.blocks_above(entries))._prove(entries)

    def blocks_above(self, entries: DataFrame) -> DataFrame:
        """Return the blocks on the paths from the given entries to the root."""
        path_positions = entries.selectExpr("0 AS tier", "tree", "position")
        path_blocks = []
        for tier in range(self.tiers):
            in_tier = F.col("tier") == tier
            block = F.shiftright("position", self.block_height).alias("block")
            block_keys = stage(
                path_positions.filter(in_tier).select(block, "tree").distinct()
            )
            path_blocks.append(
                stage(
                    KeySet.of(block_keys, block_keys.columns).within(
                        self.blocks.filter(in_tier)
                    )
                )
            )
            path_positions = union_all(path_blocks).select("parent.*")
        return union_all(path_blocks)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest. Return one row per entry, with its `subroot` and `proof`.

        `found_leaf` is the entry's leaf if `docs` contains that row, otherwise the smallest `unlisted` leaf with the
        same id, otherwise null. `folded_root` is the root computed from `found_leaf` and the proof, and `verified` is
        true if it equals the manifest root. One row in `docs` satisfies all duplicate entries of that row, and entries
        with a null id are matched by leaf only.
        """
        actual_leaves = stage(self._leaves(docs))
        intact_flags = actual_leaves.select(
            "leaf", F.lit(True).alias("is_intact")
        ).distinct()
        changed_leaves = stage(
            self._unlisted(actual_leaves)
            .groupBy("doc_id")
            .agg(F.min("leaf").alias("changed_leaf"))
        )
        joined_entries = join_salted(
            self.entries, intact_flags, ["leaf"], "position", "left"
        )
        joined_entries = join_salted(
            stage(joined_entries), changed_leaves, ["doc_id"], "position", "left"
        )
        resolved_entries = joined_entries.selectExpr(
            *self.entries.columns, "if(is_intact, leaf, changed_leaf) AS found_leaf"
        )
        resolved_entries = join_lookup(
            resolved_entries, self.trees.select("tree", "subroot"), ["tree"], "position"
        )
        entries_with_root = self._prove(resolved_entries).withColumn(
            "folded_root", compute_root_from_proof(F.col("found_leaf"), F.col("proof"))
        )
        return entries_with_root.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.lit(self.root))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of rows in `docs` that are not in the manifest, i.e. added or changed rows."""
        return self._unlisted(self._leaves(docs))

    def _entries_of(self, trees: DataFrame) -> DataFrame:
        entries_with_group = join_lookup(
            self.entries, trees.select("tree", "group"), ["tree"], "position"
        )
        return entries_with_group.select("doc_id", "group", "leaf")

    def _leaves(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col("doc_id").cast("long"), leaf_digest(self.fields).alias("leaf")
        ).distinct()

    def _unlisted(self, leaves: DataFrame) -> DataFrame:
        return leaves.join(
            self.entries.select("leaf").distinct(), "leaf", "left_anti"
        ).select("doc_id", "leaf")

    def _prove(self, entries: DataFrame) -> DataFrame:
        tier_proofs = [
            entries.sparkSession.createDataFrame(
                [], f"tier int, tree long, position long, proof {_PROOF_SCHEMA}"
            )
        ]
        for tier in range(self.tiers - 1, 0, -1):
            tier_inputs = self.blocks.filter(F.col("parent.tier") == tier).select(
                "parent.*"
            )
            tier_proofs.append(
                stage(self._with_proofs(tier_inputs, tier, union_all(tier_proofs)))
            )
        return self._with_proofs(entries, 0, union_all(tier_proofs))

    def _with_proofs(
        self, inputs: DataFrame, tier: int, upper_proofs: DataFrame
    ) -> DataFrame:
        """Add a `proof` to each tier input: its siblings within its block, followed by the block root's proof."""
        block_capacity = 1 << self.block_height

        def build_block_proofs(input_rows, block_rows):
            block = Block.read(
                block_rows["nodes"][0].as_py(), block_rows["inputs"][0].as_py()
            )
            digests = pa.array(["", *(node.tobytes().hex() for node in block.nodes)])
            sibling_indices = block.siblings(
                input_rows["position"].to_numpy() % block_capacity
            )
            sibling_digests = [
                digests.take(indices.ravel() - NO_SIBLING)
                for indices in sibling_indices
            ]
            bounds = block.height * np.arange(len(input_rows) + 1)
            block_proofs = to_list_array(
                pa.StructArray.from_arrays(sibling_digests, ["left", "right"]), bounds
            )
            return (
                *input_rows.columns,
                block_proofs,
                block_rows["above"].take(np.zeros(len(input_rows), int)),
            )

        parent_proofs = upper_proofs.select(
            F.struct(*_BLOCK_KEY).alias("parent"), F.col("proof").alias("above")
        )
        blocks = self.blocks.filter(F.col("tier") == tier).join(
            parent_proofs, "parent", "left"
        )
        keyed_inputs = inputs.withColumn(
            "block", F.shiftright("position", self.block_height)
        )
        output_schema = ", ".join(
            [
                *(f"`{name}` {dtype}" for name, dtype in keyed_inputs.dtypes),
                f"within {_PROOF_SCHEMA}, above {_PROOF_SCHEMA}",
            ]
        )
        proof_parts = map_cogroups(
            keyed_inputs,
            blocks.drop("parent", "tier"),
            ["tree", "block"],
            build_block_proofs,
            output_schema,
        )
        return proof_parts.select(
            *inputs.columns,
            F.concat("within", F.coalesce("above", F.array())).alias("proof"),
        )


def _build_grouped_leaves(
    docs: DataFrame, fields: Sequence[str], group_by: str
) -> DataFrame:
    leaves = docs.select(
        F.col("doc_id").cast("long"),
        F.col(group_by).cast("string"),
        leaf_digest(fields),
    )
    return leaves.toDF("doc_id", "group", "leaf")


def _build_tiers(
    inputs: DataFrame,
    max_tree_size: int,
    first_tier: int,
    block_height: int,
    scratch: ScratchStore,
) -> list[DataFrame]:
    """Build the tiers of blocks bottom-up and return one DataFrame per tier.

    Each input row has a `digest` and its `position` in a `tree` of `size` inputs, with `size` at most `max_tree_size`.
    The root block of a tree has the minimum height needed and a null `parent`.
    """
    block_capacity, tiers = 1 << block_height, []

    def build_blocks(batches):
        for row in (
            batch[index : index + 1] for batch in batches for index in range(len(batch))
        ):
            height = min((row["size"][0].as_py() - 1).bit_length(), block_height)
            block = Block.build(row["digests"][0].as_py(), height)
            yield row["tree"], row["block"], row["size"], [block.inputs], [
                block.nodes.tobytes()
            ]

    for tier in range(
        first_tier,
        first_tier + max(math.ceil((max_tree_size - 1).bit_length() / block_height), 1),
    ):
        inputs_by_block = inputs.groupBy(
            "tree", F.shiftright("position", block_height).alias("block"), "size"
        )
        block_digests = inputs_by_block.agg(
            F.expr(
                "sort_array(collect_list(struct(position, digest))).digest AS digests"
            )
        )
        blocks = scratch.stage(
            map_batches(
                block_digests,
                build_blocks,
                "tree long, block long, size long, inputs int, nodes binary",
            )
        )
        parent_expr = f"if(size > {block_capacity}, struct({tier + 1} AS tier, tree, block AS position), NULL) AS parent"
        tiers.append(
            blocks.selectExpr(
                f"{tier} AS tier", "tree", "block", "inputs", "nodes", parent_expr
            )
        )
        inputs = blocks.filter(F.col("size") > block_capacity).selectExpr(
            "tree",
            f"(size - 1) DIV {block_capacity} + 1 AS size",
            "block AS position",
            f"{_BLOCK_ROOT_EXPR} AS digest",
        )
    return tiers
