"""Build word shingle sets and reduce them to the shingles shared between documents.

Most shingles occur in only one document and affect nothing but the size of its set. All shingles are therefore
shuffled once, in packed arrays, to compute their document frequency, and only the shared ones are grouped back by
document. Each shared shingle is encoded as a *token*: an integer with its frequency in the high bits, so that sorting
tokens puts the rarest first.
"""

from __future__ import annotations

import math
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.packing import (
    repartition_by_bucket,
    get_entries_per_bucket,
    pack_into_buckets,
    build_packed_schema,
    mark_run_starts,
    find_runs,
    iter_buckets,
)
from tieout.llm.tasks import (
    to_list_array,
    map_batches,
    cache_per_worker,
    concat_ranges,
    slice_batches,
)
from tieout.llm.words import HashIndex, splitmix64_mix, split_words, hash_windows

_MAX_HOT_SHINGLES = 1 << 20
# A token stores its log frequency in the seven bits above its hash, so it is never negative.
_FREQUENCY_STEPS_PER_DOUBLING = 3
_TOKEN_HASH_BITS = 56
_PACKED_SCHEMA = build_packed_schema("values", "nodes")


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted hashes, ignoring ASCII case.

    A text with fewer than `width` words has one shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.hashes) + (width - 1) * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes
    shingles = hash_windows(padded_hashes, range(width))
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [hashes[mark_run_starts(hashes)] for hashes in sorted_shingles]


def collect_shingle_stats(texts_df: DataFrame, width: int) -> DataFrame:
    """Given rows of `node` and `text`, return one row of shingle statistics per batch slice.

    `sets` lists the `size` and `fingerprint` of each node's shingle set. `repeats` lists the shingles that occur in
    more than one of the slice's documents.
    """

    def compute_stats(batches):
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            sizes = pa.array(map(len, shingle_sets), pa.int64())
            fingerprints = pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            )
            shingles, counts = np.unique(
                np.concatenate(shingle_sets).view(np.int64), return_counts=True
            )
            struct_arrays = (
                pa.StructArray.from_arrays(
                    [batch["node"], sizes, fingerprints],
                    ["node", "size", "fingerprint"],
                ),
                pa.StructArray.from_arrays(
                    [shingles[counts > 1], counts[counts > 1]], ["shingle", "count"]
                ),
            )
            yield [to_list_array(array, [0, len(array)]) for array in struct_arrays]

    return map_batches(
        texts_df,
        compute_stats,
        "sets array<struct<node: long, size: long, fingerprint: binary>>, "
        "repeats array<struct<shingle: long, count: long>>",
    )


def find_shared_tokens(
    texts_df: DataFrame, stats_df: DataFrame, target_nodes_df: DataFrame, width: int
) -> DataFrame:
    """For each `node` and positive `size` in `target_nodes_df`, return the `tokens` it shares with other documents.

    Shingles are counted in buckets of bounded size. To avoid skew, a hot shingle is salted across all buckets and its
    frequency is taken from `stats_df` instead.
    """
    spark = texts_df.sparkSession
    total_shingles = (
        stats_df.select(F.explode("sets.size").alias("size"))
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
    entries_per_bucket = get_entries_per_bucket(spark)
    num_buckets = max(math.ceil(total_shingles / entries_per_bucket), 1)
    get_hot_shingles = cache_per_worker(
        spark,
        _HotShingleIndex,
        *_find_hot_shingles(
            stats_df,
            max(total_shingles // _MAX_HOT_SHINGLES, entries_per_bucket // 1000),
        ),
    )

    def pack_shingles(batches):
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            shingles = np.concatenate(shingle_sets)
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            partition_keys = shingles.copy()
            hot_positions, _ = get_hot_shingles().index.find(shingles)
            partition_keys[hot_positions] = splitmix64_mix(
                nodes[hot_positions].view(np.uint64)
            )
            yield pack_into_buckets(partition_keys, num_buckets, shingles, nodes)

    def pack_shared_tokens(batches):
        for shingles, nodes in iter_buckets(batches):
            shared_positions, tokens = _assign_tokens(
                shingles.view(np.uint64), get_hot_shingles()
            )
            yield pack_into_buckets(
                splitmix64_mix(nodes[shared_positions].view(np.uint64)),
                num_buckets,
                tokens,
                nodes[shared_positions],
            )

    def pack_size_markers(batches):
        for batch in batches:
            nodes = batch["node"].to_numpy()
            yield pack_into_buckets(
                splitmix64_mix(nodes.view(np.uint64)),
                num_buckets,
                -batch["size"].to_numpy(),
                nodes,
            )

    def group_tokens(batches):
        return starmap(_group_tokens_by_node, iter_buckets(batches))

    by_shingle_df = repartition_by_bucket(
        map_batches(texts_df, pack_shingles, _PACKED_SCHEMA), num_buckets
    )
    # Union the target nodes with the tokens, marked by negative sizes, to avoid shuffling the tokens again for a join.
    size_markers_df = map_batches(
        target_nodes_df.select("node", "size"), pack_size_markers, _PACKED_SCHEMA
    )
    by_node_df = repartition_by_bucket(
        map_batches(by_shingle_df, pack_shared_tokens, _PACKED_SCHEMA).union(
            size_markers_df
        ),
        num_buckets,
    )
    return map_batches(
        by_node_df, group_tokens, "node long, size long, tokens array<long>"
    )


class _HotShingleIndex:
    def __init__(self, shingles: np.ndarray, frequencies: np.ndarray):
        order = np.argsort(shingles)
        self.index = HashIndex(shingles[order])
        self.frequencies = frequencies[order]


def _find_hot_shingles(
    stats_df: DataFrame, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles counted over `threshold` times, with their counts. There are fewer than total / threshold."""
    counts_df = (
        stats_df.select(F.inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    hot_table = counts_df.filter(F.col("count") > threshold).toArrow()
    return (
        hot_table["shingle"].to_numpy().view(np.uint64),
        hot_table["count"].to_numpy(),
    )


def _assign_tokens(
    shingles: np.ndarray, hot_shingles: _HotShingleIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of a bucket's shared shingles and their tokens."""
    distinct_shingles, bounds = find_runs(np.sort(shingles))
    frequencies = np.diff(bounds)
    hot_positions, lookup_indices = hot_shingles.index.find(distinct_shingles)
    frequencies[hot_positions] = hot_shingles.frequencies[lookup_indices]
    is_shared = frequencies > 1
    log_frequencies = (
        np.log2(frequencies[is_shared]) * _FREQUENCY_STEPS_PER_DOUBLING
    ).astype(np.uint64)
    tokens = (
        log_frequencies << _TOKEN_HASH_BITS
        | distinct_shingles[is_shared] >> 64 - _TOKEN_HASH_BITS
    )
    positions, lookup_indices = HashIndex(distinct_shingles[is_shared]).find(shingles)
    return positions, tokens[lookup_indices]


def _group_tokens_by_node(values: np.ndarray, nodes: np.ndarray) -> tuple:
    is_size_marker = values < 0
    order = np.argsort(nodes[is_size_marker])
    target_nodes = nodes[is_size_marker][order]
    sizes = -values[is_size_marker][order]
    token_indices = np.flatnonzero(
        ~is_size_marker
        & pc.is_in(nodes, pa.array(target_nodes)).to_numpy(zero_copy_only=False)
    )
    token_indices = token_indices[np.argsort(nodes[token_indices], kind="stable")]
    return (
        target_nodes,
        sizes,
        to_list_array(
            values[token_indices],
            np.append(
                np.searchsorted(nodes[token_indices], target_nodes), len(token_indices)
            ),
        ),
    )
