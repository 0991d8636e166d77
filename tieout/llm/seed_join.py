"""Find overlaps with a benchmark too large for a single task by joining word windows on their seed hashes.

A single corpus scan keeps the windows whose seeds pass a bounded-size Bloom filter. A saturated filter only adds false
positives, so the result never depends on its size. Neither side of the join is collected to the driver.

Benchmark items often share a prompt, whose seeds become hot keys with very many windows. Instead of being compared
pairwise, those windows are joined on every mask that omits up to the allowed number of words, so only the best item
per hash is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.seeds import OVERLAPS_SCHEMA, SeedConfig, stretches
from tieout.llm.tasks import (
    sizes_to_bounds,
    to_list_array,
    map_batches,
    cache_per_worker,
    concat_ranges,
    slice_batches,
)
from tieout.llm.words import Words, split_normalised_words, splitmix64_mix, hash_windows
from tieout.operators.frames import union_all
from tieout.operators.groups import top_n_per_group
from tieout.operators.skew import join_lookup, join_salted
from tieout.sources.scratch import ScratchStore, stage

# A seed with more windows than this is treated as a hot key.
MAX_WINDOWS_PER_SEED = 32

_MAX_FILTER_WORDS = 1 << 23
_SEEDS_PER_FILTER_WORD = 2
_BITS_PER_SEED = 6
_WINDOW_BATCH_SIZE = 100_000
_BEST_ITEM_EXPR = "min(struct(item_id IS NULL, item_id, words)) AS best"


def find_overlaps_by_join(
    texts_df: DataFrame, items_df: DataFrame, seeds: SeedConfig
) -> DataFrame:
    """Given rows of `digest` and `text`, return the `overlaps` of each digest that matches a benchmark item."""
    spark = texts_df.sparkSession
    with ScratchStore(spark) as scratch:
        item_windows_df = map_batches(
            items_df,
            lambda batches: _iter_item_windows(batches, seeds),
            "item_id long, words array<long>",
        )
        item_windows_df = scratch.stage(
            item_windows_df.groupBy("words").agg(F.min("item_id").alias("item_id"))
        )
        counts_by_size = dict(
            item_windows_df.groupBy(F.size("words")).count().collect()
        )
        get_bloom_filter = cache_per_worker(
            spark,
            _BloomFilter,
            _build_bloom_filter_words(
                item_windows_df, sum(counts_by_size.values()), seeds
            ),
        )

        def extract_candidates(batches):
            for batch in slice_batches(batches):
                words = split_normalised_words(batch["text"])
                for size in counts_by_size:
                    for starts, windows in _iter_window_batches(
                        words,
                        _find_candidate_starts(words, size, get_bloom_filter(), seeds),
                        size,
                    ):
                        text_indices = words.text_of(starts)
                        yield batch["digest"].take(text_indices), starts - words.bounds[
                            text_indices
                        ], windows

        candidates_df = scratch.stage(
            map_batches(
                texts_df,
                extract_candidates,
                "digest string, start long, words array<long>",
            ).distinct()
        )
        best_items_df = _find_best_items(
            scratch.stage(candidates_df.select("words").distinct()),
            item_windows_df,
            seeds,
            scratch,
        )
        matched_df = join_salted(
            candidates_df, best_items_df, ["words"], F.struct("digest", "start")
        )
        best_match_order = [
            "substitutions",
            F.asc_nulls_last("item_id"),
            F.size("words").desc(),
        ]
        matched_df = top_n_per_group(matched_df, ["digest", "start"], best_match_order)
        window_expr = (
            "struct(start, bigint(size(words)) AS size, substitutions, item_id)"
        )
        by_digest_df = matched_df.groupBy("digest").agg(
            F.expr(f"sort_array(collect_list({window_expr})) AS windows")
        )
        return stage(
            map_batches(
                by_digest_df,
                lambda batches: map(_merged, batches),
                f"digest string, overlaps {OVERLAPS_SCHEMA}",
            )
        )


def _find_best_items(
    candidates_df: DataFrame,
    item_windows_df: DataFrame,
    seeds: SeedConfig,
    scratch: ScratchStore,
) -> DataFrame:
    """Return the best match for each `words` window that has one: fewest `substitutions`, then lowest `item_id`."""
    is_full_window = F.size("words") == seeds.window
    candidate_seeds_df, item_seeds_df = (
        _explode_seed_hashes(df.filter(is_full_window), seeds.placements)
        for df in (candidates_df, item_windows_df)
    )
    hot_seeds_df = (
        item_seeds_df.groupBy("seed")
        .count()
        .filter(F.col("count") > MAX_WINDOWS_PER_SEED)
    )
    hot_seeds_df = scratch.stage(hot_seeds_df.select("seed"))
    cold_items_df = join_lookup(
        item_seeds_df, hot_seeds_df, ["seed"], "words", "anti"
    ).withColumnRenamed("words", "theirs")

    mask_weights = range(seeds.window - seeds.substitutions, seeds.window + 1)
    all_masks = [
        positions
        for weight in mask_weights
        for positions in combinations(range(seeds.window), weight)
    ]
    hot_candidates_df, hot_items_df = (
        _explode_seed_hashes(
            join_lookup(df, hot_seeds_df, ["seed"], "words", "semi")
            .drop("seed")
            .distinct(),
            all_masks,
        )
        for df in (candidate_seeds_df, item_seeds_df)
    )
    join_keys_df = scratch.stage(hot_candidates_df.select("seed").distinct())
    best_per_seed_df = (
        join_lookup(hot_items_df, join_keys_df, ["seed"], "words", "semi")
        .groupBy("seed")
        .agg(F.expr(_BEST_ITEM_EXPR))
    )
    best_per_seed_df = best_per_seed_df.selectExpr(
        "seed", "best.item_id", "best.words AS theirs"
    )

    short_matches_df = (
        candidates_df.filter(~is_full_window)
        .join(item_windows_df, "words")
        .withColumn("theirs", F.col("words"))
    )
    seed_match_dfs = (
        join_salted(*sides, ["seed"], "words").drop("seed")
        for sides in (
            (candidate_seeds_df, cold_items_df),
            (hot_candidates_df, best_per_seed_df),
        )
    )
    hamming_distance_expr = " + ".join(
        f"bigint(NOT get(words, {i}) <=> get(theirs, {i}))" for i in range(seeds.window)
    )
    return (
        union_all([short_matches_df, *seed_match_dfs])
        .withColumn("substitutions", F.expr(hamming_distance_expr))
        .filter(F.col("substitutions") <= seeds.substitutions)
        .groupBy("words")
        .agg(F.expr("min(struct(substitutions, item_id IS NULL, item_id)) AS best"))
        .select("words", "best.substitutions", "best.item_id")
    )


def _explode_seed_hashes(
    windows_df: DataFrame, masks: Sequence[Sequence[int]]
) -> DataFrame:
    """Return one row per window and mask, with `seed` as the hash of the words at the mask's positions."""
    term_exprs = (
        f"xxhash64({i}, words[{i}]) AS term{i}" for i in range(max(map(max, masks)) + 1)
    )
    hashes_sql = ", ".join(
        " ^ ".join(f"term{i}" for i in positions) for positions in masks
    )
    return windows_df.selectExpr("*", *term_exprs).selectExpr(
        *windows_df.columns, f"explode(array({hashes_sql})) AS seed"
    )


def _iter_item_windows(
    batches: Iterator[pa.RecordBatch], seeds: SeedConfig
) -> Iterator[tuple]:
    """Yield every window of every item. An item shorter than the window size forms a single window."""
    for batch in slice_batches(batches):
        words = split_normalised_words(batch["text"])
        lengths = np.diff(words.bounds)
        for size in range(1, seeds.window + 1):
            window_counts = (lengths - size + 1) * (
                np.minimum(lengths, seeds.window) == size
            )
            for starts, windows in _iter_window_batches(
                words, concat_ranges(words.bounds[:-1], window_counts), size
            ):
                yield batch["item_id"].take(words.text_of(starts)), windows


def _iter_window_batches(
    words: Words, starts: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
        hashes = words.hashes[batch_starts[:, None] + np.arange(size)].view(np.int64)
        yield batch_starts, to_list_array(
            hashes.ravel(), size * np.arange(len(batch_starts) + 1)
        )


def _find_candidate_starts(
    words: Words, size: int, bloom_filter: _BloomFilter, seeds: SeedConfig
) -> np.ndarray:
    """Return the start positions of the windows of `size` words with a seed that passes the Bloom filter."""
    is_candidate = np.zeros(len(words.hashes), bool)
    for offsets in seeds.masks_for(size):
        hits = np.flatnonzero(
            bloom_filter.may_have(hash_windows(words.hashes, offsets))
        )
        for shift in range(size - offsets[-1]):
            is_candidate[hits[hits >= shift] - shift] = True
    starts = np.flatnonzero(is_candidate)
    text_indices = words.text_of(starts)
    return starts[
        seeds.fits(
            starts, size, words.bounds[text_indices], words.bounds[text_indices + 1]
        )
    ]


class _BloomFilter:
    """Blocked Bloom filter. Each hash sets bits in one 64-bit word, so it can be built by a per-word aggregation."""

    def __init__(self, words: np.ndarray):
        self._words = words

    @staticmethod
    def bits_of(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        mixed_hashes = splitmix64_mix(hashes)
        bitmasks = np.bitwise_or.reduce(
            [
                np.uint64(1) << (mixed_hashes >> 6 * i & 63)
                for i in range(_BITS_PER_SEED)
            ]
        )
        return (hashes % np.uint64(size)).view(np.int64), bitmasks.view(np.int64)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, bitmasks = self.bits_of(hashes, len(self._words))
        return self._words[word_indices] & bitmasks == bitmasks


def _build_bloom_filter_words(
    windows_df: DataFrame, window_count: int, seeds: SeedConfig
) -> np.ndarray:
    filter_size = min(
        window_count * len(seeds.masks) // _SEEDS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS
    )

    def compute_bitmasks(batches):
        for batch in batches:
            hashes = pc.list_flatten(batch["words"]).to_numpy().view(np.uint64)
            sizes = pc.list_value_length(batch["words"]).to_numpy()
            for size in np.unique(sizes).tolist():
                for offsets in seeds.masks_for(size):
                    starts = sizes_to_bounds(sizes)[:-1][
                        sizes == size, None
                    ] + np.arange(size - offsets[-1])
                    yield _BloomFilter.bits_of(
                        hash_windows(hashes, offsets)[starts.ravel()], filter_size
                    )

    merged_bits = (
        map_batches(windows_df, compute_bitmasks, "place long, bits long")
        .groupBy("place")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(filter_size, np.int64)
    words[merged_bits[0].to_numpy()] = merged_bits[1].to_numpy()
    return words


def _merged(batch: pa.RecordBatch) -> tuple:
    *window_fields, item_ids = pc.list_flatten(batch["windows"]).flatten()
    parent_indices = pc.list_parent_indices(batch["windows"]).to_numpy()
    overlaps, text_indices = stretches(
        parent_indices, *(column.to_numpy() for column in window_fields), item_ids
    )
    return batch["digest"], to_list_array(
        overlaps, np.searchsorted(text_indices, np.arange(len(batch) + 1))
    )
