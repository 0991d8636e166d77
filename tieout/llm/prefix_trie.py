"""Build a prefix trie over conversations to measure prefix cache reuse and find where dialogues branch.

Conversations are sharded by id, so a common prefix cannot skew a single task. Within a shard, an inverted index maps
each (position, turn) pair to a bitset of conversations. The trie is traversed depth first, intersecting a node's
bitset with those of the next position to find its children. Nodes are then merged across shards by prefix hash.
Subtree aggregates need no per-level pass: each node is counted once, in the shard of its smallest member.
Very long conversations are also split by depth (see `turn_bands`), which bounds the turns held by one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.corpus import text_or_empty
from tieout.llm.packing import iter_key_groups
from tieout.llm.row_streams import map_rows
from tieout.llm.tasks import sizes_to_bounds, map_batches
from tieout.llm.turn_bands import DIGEST_BYTES, EMPTY_PREFIX, Bands, extend_prefix_hash
from tieout.operators.skew import HotKeys, join_salted
from tieout.sources.scratch import ScratchStore, stage

NODE_KEY = ["conv_id", "depth"]

_TURNS_PER_SHARD = 100_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, keyed by its smallest member `conv_id` and its `depth`.

    `nodes` also holds `parent_conv_id`, the last turn's `turn_digest`, the member count `n_convs` and the child count
    `n_children`. Two columns aggregate over the node's subtree, including the node itself: `n_leaves` counts leaf
    nodes, and `saved_tokens` sums each node's last turn size times `n_convs - 1`. `ends` lists the conversations that
    end at a node as sorted `conv_ids`, with one row per node and `shard`.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the hash of the sorted, comma-separated ids that end at each node.

        Hashing is sequential, so each node's id lists are streamed into the digest one shard at a time.
        """

        def compute_digests(rows):
            for node_key, node_rows in groupby(rows, key=itemgetter(0, 1)):
                digest = sha256()
                for index, (*_, conv_ids) in enumerate(node_rows):
                    digest.update(
                        ("," * bool(index) + ",".join(map(str, conv_ids))).encode()
                    )
                yield *node_key, digest.hexdigest()

        sorted_ends = self.ends.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, "shard"
        )
        end_digests = map_rows(
            sorted_ends, compute_digests, "conv_id long, depth long, ends string"
        )
        joined = self.nodes.join(end_digests, NODE_KEY, "left")
        return joined.withColumn(
            "ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))
        ).drop("ends")

    def by_conversation(self) -> DataFrame:
        """Return each conversation's `n_turns` and `shared_turns`, its longest common prefix with any smaller id.

        Training only on the turns after that prefix visits every node once. `shared_with` is the smallest id with the
        same prefix, if any. A conversation `is_redundant` if it duplicates one with a smaller id or is a proper prefix
        of another.
        """
        child_counts = self.nodes.select(*NODE_KEY, "n_children")
        conv_ends = join_salted(self.ends, child_counts, NODE_KEY, "shard").selectExpr(
            "conv_id AS first_member",
            "depth AS n_turns",
            "n_children",
            "explode(conv_ids) AS member",
        )
        # The nodes where a conversation is the smallest member form a suffix of its path.
        fork = F.expr(
            "min(struct(greatest(depth - 1, 0) AS depth, parent_conv_id AS donor)) AS fork"
        )
        forks = self.nodes.groupBy(F.col("conv_id").alias("member")).agg(fork)
        return conv_ends.join(forks, "member", "left").selectExpr(
            "member AS conv_id",
            "n_turns",
            "coalesce(fork.depth, n_turns) AS shared_turns",
            "if(shared_turns > 0, coalesce(fork.donor, first_member), NULL) AS shared_with",
            "member <> first_member OR n_children > 0 AS is_redundant",
        )

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn, looked up in the trie's source table."""
        texts = turns.select(
            _turn_digest().alias("turn_digest"),
            _role_or_empty().alias("role"),
            text_or_empty().alias("text"),
        )
        return join_salted(
            self.nodes,
            texts.dropDuplicates(["turn_digest"]),
            ["turn_digest"],
            "conv_id",
            "left",
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    shard_size: int = 1024,
    band_height: int = _TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build a trie from rows with `conv_id`, `turn`, `role` and `text`. `conv_ids` may add empty conversations.

    `size` is the cost of a turn. It defaults to the text's length in UTF-8 bytes, and can be any count determined by
    role and text, such as tokens. `shard_size` caps the conversations per bitset, and `band_height` caps the turns of
    one conversation that a task holds at a time. Both affect only speed and memory.

    A null role or text is treated as empty, and texts are compared in full. A null `turn` sorts first, ties are broken
    by digest, and a duplicate row counts as an additional turn. Rows with a null `conv_id` are dropped. Input with no
    conversations produces no nodes, not even a root. Extra columns are ignored.
    """
    if band_height < 1:
        raise ValueError("A band must be at least one turn high.")
    size = F.octet_length(text_or_empty()) if size is None else size
    hashed_turns = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        _turn_digest().alias("digest"),
        size.cast("long").alias("size"),
    )
    if conv_ids is not None:
        distinct_ids = conv_ids.select(F.col("conv_id").cast("long")).distinct()
        hashed_turns = hashed_turns.unionByName(distinct_ids, allowMissingColumns=True)

    def build_partition_nodes(rows):
        for shard in _iter_shards(rows, shard_size):
            yield from _build_local_tries(shard, band_height)

    with ScratchStore(turns.sparkSession) as scratch:
        bands = Bands.cut(
            scratch.stage(hashed_turns.filter("conv_id IS NOT NULL")),
            band_height,
            scratch,
        )
        sorted_turns = bands.rows.repartitionByRange(
            *_SEGMENT_KEY
        ).sortWithinPartitions(*_SEGMENT_KEY, "turn", "digest")
        sorted_turns = sorted_turns.select(
            *_SEGMENT_KEY,
            F.monotonically_increasing_id(),
            "digest",
            "size",
            "before",
            "after",
        )
        local_nodes = scratch.stage(
            map_rows(sorted_turns, build_partition_nodes, _LOCAL_NODE_SCHEMA)
        )
        merged = local_nodes.groupBy("prefix").agg(
            F.expr("min(first_member) AS conv_id"),
            F.expr("max(depth) AS depth"),
            F.expr("sum(members) AS n_convs"),
            F.expr("bigint(max(descendants) = 0) AS leaves"),
            F.expr("(sum(members) - 1) * max(size) AS saved"),
            F.expr("count(*) AS shards"),
        )
        merged = scratch.stage(merged)
        prefix_stats = bands.with_deeper_sums(merged, ["leaves", "saved"]).drop("depth")
        enriched = HotKeys.of_sizes(merged, ["prefix"], "shards").join(
            local_nodes, prefix_stats, "shard"
        )
        by_shard = enriched.drop("prefix", "size", "members").repartitionByRange(
            "shard"
        )
        by_shard = by_shard.sortWithinPartitions("shard", "place")
        partials = stage(
            map_batches(
                by_shard,
                lambda batches: map(
                    _aggregate_shard, iter_key_groups(batches, "shard")
                ),
                _PARTIAL_NODE_SCHEMA,
            )
        )

    nodes = partials.drop("shard", "shards", "conv_ids")
    sum_cols = ["n_children", "n_leaves", "saved_tokens"]
    max_aggs = (
        F.max(name).alias(name) for name in nodes.drop(*NODE_KEY, *sum_cols).columns
    )
    shared_nodes = (
        nodes.filter("shards > 1")
        .groupBy(*NODE_KEY)
        .agg(*max_aggs, *(F.sum(name).alias(name) for name in sum_cols))
    )
    ends = partials.filter("size(conv_ids) > 0").select(*NODE_KEY, "shard", "conv_ids")
    return PrefixTrie(nodes.filter("shards = 1").unionByName(shared_nodes), ends)


class _Turn(NamedTuple):
    digest: bytes | None
    size: int


class _BandSegment(NamedTuple):
    """A conversation's turns within one band, and its prefix hashes at the band's boundaries.

    `number` increases with (`band`, `conv_id`).
    """

    band: int
    conv_id: int
    number: int
    before: bytes
    after: bytes | None
    turns: list[_Turn]


class _LocalNode(NamedTuple):
    """A shard-local trie node. `place` is its preorder index, so its `descendants` directly follow it.

    A node on a band boundary appears in both bands. In the deeper band it is a root, and contributes only its children
    and the conversations that end at it.
    """

    shard: int
    place: int
    parent_place: int | None
    descendants: int
    prefix: bytes
    depth: int
    turn_digest: bytes | None
    size: int
    first_member: int
    members: int
    conv_ids: list[int]


_SEGMENT_KEY = ["band", "conv_id"]
_LOCAL_NODE_SCHEMA = """shard long, place int, parent_place int, descendants int, prefix binary, depth long,
    turn_digest binary, size long, first_member long, members long, conv_ids array<long>"""
_PARTIAL_NODE_SCHEMA = """conv_id long, depth long, turn_digest binary, n_convs long, shard long, shards long, conv_ids array<long>,
    parent_conv_id long, n_children long, n_leaves long, saved_tokens long"""


def _iter_shards(
    rows: Iterable[tuple], shard_size: int
) -> Iterator[list[_BandSegment]]:
    """Group sorted rows into bounded shards, each holding complete segments of one band in ascending id order."""
    shard, turn_count = [], 0
    for (band, conv_id), segment_rows in groupby(rows, key=itemgetter(0, 1)):
        if shard and (
            len(shard) >= shard_size
            or turn_count >= _TURNS_PER_SHARD
            or band != shard[0].band
        ):
            yield shard
            shard, turn_count = [], 0
        *_, row_ids, digests, sizes, start_prefixes, end_prefixes = zip(
            *segment_rows, strict=True
        )
        turns = [
            _Turn(digest, size or 0)
            for digest, size in zip(digests, sizes, strict=True)
            if digest
        ]
        boundary_prefixes = next(filter(None, start_prefixes), EMPTY_PREFIX), next(
            filter(None, end_prefixes), None
        )
        shard.append(_BandSegment(band, conv_id, row_ids[0], *boundary_prefixes, turns))
        turn_count += len(turns)
    if shard:
        yield shard


def _build_local_tries(shard: list[_BandSegment], band_height: int) -> list[_LocalNode]:
    """Build a shard's tries, one per distinct prefix at the start of its band. Bit `i` represents segment `i`."""
    ids = [segment.conv_id for segment in shard]
    start_depth = shard[0].band * band_height
    postings = defaultdict(int)
    ending_at = defaultdict(int)
    root_members = defaultdict(int)
    for bit, segment in enumerate(shard):
        root_members[segment.before] |= 1 << bit
        ending_at[len(segment.turns)] |= 1 << bit
        for position, turn in enumerate(segment.turns):
            postings[position, turn.digest] |= 1 << bit

    nodes = []
    stack = [
        (None, prefix, 0, _Turn(None, 0), members)
        for prefix, members in root_members.items()
    ]
    while stack:
        parent, prefix, position, turn, members = stack.pop()
        first_segment = shard[_lowest_set_bit(members)]
        node_index = len(nodes)
        ending, remaining = (
            members & ending_at[position],
            members & ~ending_at[position],
        )
        if position == band_height:
            prefix, ending = first_segment.after, 0
        member_count = members.bit_count() if position or not start_depth else 0
        member_fields = (
            first_segment.conv_id,
            member_count,
            [ids[bit] for bit in _iter_set_bits(ending)],
        )
        nodes.append(
            _LocalNode(
                shard[0].number,
                node_index,
                parent,
                0,
                prefix,
                start_depth + position,
                *turn,
                *member_fields,
            )
        )
        while remaining:
            turn = shard[_lowest_set_bit(remaining)].turns[position]
            child_members = members & postings[position, turn.digest]
            stack.append(
                (
                    node_index,
                    extend_prefix_hash(prefix, turn.digest),
                    position + 1,
                    turn,
                    child_members,
                )
            )
            remaining ^= child_members

    descendants = [0] * len(nodes)
    for node in reversed(nodes):
        if node.parent_place is not None:
            descendants[node.parent_place] += descendants[node.place] + 1
    return [
        node._replace(descendants=count)
        for node, count in zip(nodes, descendants, strict=True)
    ]


def _aggregate_shard(shard: pa.Table) -> tuple:
    """Compute partial child counts and subtree sums, counting only nodes whose smallest member is in this shard."""
    columns = {name: shard[name].combine_chunks() for name in shard.column_names}
    conv_id, node_index, depth = (
        shard[name].to_numpy() for name in ("conv_id", "place", "depth")
    )
    is_owned = conv_id == shard["first_member"].to_numpy()
    is_in_band = shard["parent_place"].is_valid().to_numpy() | (depth == 0)
    subtree_end = node_index + shard["descendants"].to_numpy() + 1

    def sum_subtrees(name):
        prefix_sums = sizes_to_bounds(shard[name].to_numpy() * is_owned)
        return (prefix_sums[subtree_end] - prefix_sums[node_index]) * is_in_band

    return (
        *(
            columns[name]
            for name in (
                *NODE_KEY,
                "turn_digest",
                "n_convs",
                "shard",
                "shards",
                "conv_ids",
            )
        ),
        columns["conv_id"].take(columns["parent_place"]),
        np.bincount(
            columns["parent_place"].filter(is_owned).drop_null().to_numpy(),
            minlength=len(shard),
        ),
        sum_subtrees("leaves"),
        sum_subtrees("saved"),
    )


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _role_or_empty() -> Column:
    return F.coalesce(F.col("role").cast("string"), F.lit(""))


def _turn_digest() -> Column:
    length_prefixed = F.concat(
        F.octet_length(_role_or_empty()).cast("string"),
        F.lit(":"),
        _role_or_empty(),
        text_or_empty(),
    )
    return F.substring(F.unhex(F.sha2(length_prefixed, 256)), 1, DIGEST_BYTES)
