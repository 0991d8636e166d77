"""Detect benchmark passages in training text, allowing for word substitutions.

Matching spaced-seed hashes produce candidate hits, and the windows around each hit are then verified word by word,
so seeding causes no false negatives or false positives. A benchmark whose measured size is small is broadcast to
avoid a shuffle. Any other benchmark goes through `seed_join`, which returns the same results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.corpus import wrap_rows_in_struct, text_or_empty
from tieout.llm.seed_join import MAX_WINDOWS_PER_SEED, find_overlaps_by_join
from tieout.llm.seeds import OVERLAPS_SCHEMA, SeedConfig, stretches
from tieout.llm.tasks import (
    sizes_to_bounds,
    apply_text_udf,
    to_list_array,
    cache_per_worker,
    concat_ranges,
    slice_by_size,
    sanitised_text,
)
from tieout.llm.words import HashIndex, Words, split_normalised_words, hash_windows
from tieout.operators.skew import join_lookup
from tieout.sources.scratch import stage

_HIT_BATCH_SIZE = 50_000
_NO_MATCH = np.iinfo(np.int64).max


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add an `overlaps` column with the spans of each `text` that match an item of `benchmark` (`item_id`, `text`).

    Case and punctuation are ignored, and in scripts without spaces each character is a word. Each span has a
    zero-based `first_word`, `n_words`, the `item_id` and the minimum `substitutions` over its windows. If several items
    match a window, the closest match is chosen, then the lowest id, then the longest item. The benchmark is broadcast
    if it is at most `block_bytes` in size and has no high-frequency seed; this only affects performance.

    Null or empty texts on either side match nothing, and long texts are not truncated. Ids may be null or duplicated,
    and each row of `docs` is evaluated independently. An empty benchmark produces empty arrays, and empty `docs` an
    empty DataFrame. Other columns are preserved, except that an existing `overlaps` column is replaced.
    """
    items = stage(
        benchmark.groupBy(sanitised_text().alias("text")).agg(
            F.min("item_id").cast("long").alias("item_id")
        )
    )
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= block_bytes:
        items_table = items.toArrow()
        if _SeedIndex(items_table, seeds).most_hits <= MAX_WINDOWS_PER_SEED:
            get_index = cache_per_worker(
                docs.sparkSession, partial(_SeedIndex, seeds=seeds), items_table
            )
            return docs.withColumn(
                "overlaps",
                apply_text_udf(
                    lambda texts: get_index().overlaps(texts), OVERLAPS_SCHEMA
                ),
            )

    digest = F.sha2(text_or_empty(), 256)
    overlaps = find_overlaps_by_join(
        docs.select(digest.alias("digest"), sanitised_text().alias("text")),
        items,
        seeds,
    )
    joined = join_lookup(
        wrap_rows_in_struct(docs, digest=digest),
        overlaps,
        ["digest"],
        F.spark_partition_id(),
        "left",
    )
    return joined.select(
        F.inline(
            F.array(
                F.col("row").withField("overlaps", F.coalesce("overlaps", F.array()))
            )
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return the documents for which `with_overlaps` finds no overlap, preserving all columns regardless of name."""
    annotated = with_overlaps(
        wrap_rows_in_struct(docs, text=F.col("text")), benchmark, seeds
    )
    return annotated.filter(F.size("overlaps") == 0).select("row.*")


class _SeedIndex:
    """Seed hashes of all benchmark items, used as the build side of a hash join. A short item is a single seed."""

    def __init__(self, items: pa.Table, seeds: SeedConfig):
        lengths = np.diff(split_normalised_words(items["text"].combine_chunks()).bounds)
        items = items.append_column("size", [lengths]).sort_by(
            [("item_id", "ascending"), ("size", "descending")]
        )
        self._seeds = seeds
        self._item_ids = items["item_id"].combine_chunks()
        self._words = split_normalised_words(items["text"].combine_chunks())
        sizes = np.diff(self._words.bounds)
        self._window_of = np.minimum(sizes, seeds.window)
        self._tables, self.most_hits = [], 0
        for size in np.unique(self._window_of[sizes > 0]).tolist():
            for offsets in seeds.masks_for(size):
                positions = concat_ranges(
                    self._words.bounds[:-1],
                    (sizes - offsets[-1]) * (self._window_of == size),
                )
                hashes = hash_windows(self._words.hashes, offsets)[positions]
                distinct, counts = np.unique(hashes, return_counts=True)
                postings = positions[np.argsort(hashes)].astype(np.int32)
                self._tables.append(
                    (
                        size,
                        offsets,
                        HashIndex(distinct),
                        sizes_to_bounds(counts).astype(np.int32),
                        postings,
                    )
                )
                self.most_hits = max(self.most_hits, counts.max())

    def overlaps(self, texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        # Best match for the window starting at each word, encoded as `substitutions * n_items + item_idx`.
        best = np.full(len(words.hashes), _NO_MATCH)
        for size, span, text_pos, item_pos in self._hits(words):
            for seed_offset in range(size - span + 1):
                np.minimum.at(
                    best, *self._matches(words, text_pos, item_pos, seed_offset, size)
                )
        starts = np.flatnonzero(best != _NO_MATCH)
        (substitutions, item_idx), text_idx = np.divmod(
            best[starts], len(self._item_ids)
        ), words.text_of(starts)
        matches = (
            starts - words.bounds[text_idx],
            self._window_of[item_idx],
            substitutions,
            self._item_ids.take(item_idx),
        )
        overlaps, text_idx = stretches(text_idx, *matches)
        return to_list_array(
            overlaps, np.searchsorted(text_idx, np.arange(len(words.bounds)))
        )

    def _hits(self, words: Words) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield batches of seed hash matches as (window size, mask span, text positions, item positions)."""
        for size, offsets, index, bounds, postings in self._tables:
            text_pos, seed_idx = index.find(hash_windows(words.hashes, offsets))
            counts = bounds[seed_idx + 1] - bounds[seed_idx]
            for batch in slice_by_size(counts, _HIT_BATCH_SIZE):
                item_pos = postings[
                    concat_ranges(bounds[seed_idx[batch]], counts[batch])
                ]
                yield size, offsets[-1] + 1, np.repeat(
                    text_pos[batch], counts[batch]
                ), item_pos

    def _matches(
        self,
        words: Words,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        seed_offset: int,
        size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify the windows starting `seed_offset` words before the hits. Return match starts and encoded matches."""
        text_idx = words.text_of(text_pos)
        item_idx = self._words.text_of(item_pos)
        start = text_pos - seed_offset
        item_start = item_pos - seed_offset
        fits = self._seeds.fits(
            start, size, words.bounds[text_idx], words.bounds[text_idx + 1]
        )
        fits &= (item_start >= self._words.bounds[item_idx]) & (
            item_start + size <= self._words.bounds[item_idx + 1]
        )
        start = start[fits]
        item_start = item_start[fits]
        item_idx = item_idx[fits]
        offsets = np.arange(size)
        text_hashes = words.hashes[start[:, None] + offsets]
        item_hashes = self._words.hashes[item_start[:, None] + offsets]
        substitutions = (text_hashes != item_hashes).sum(axis=1)
        is_match = substitutions <= (
            self._seeds.substitutions if size == self._seeds.window else 0
        )
        return (
            start[is_match],
            (substitutions * len(self._item_ids) + item_idx)[is_match],
        )
