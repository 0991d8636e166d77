"""Count byte-level byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of bytes, with its mergeable adjacent pairs in a heap. The lowest-ranked pair is
merged repeatedly, and the token count is the number of bytes minus the number of merges. This runs in O(n log n)
time, even for very long words.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tieout.llm.tasks import sizes_to_bounds, apply_text_udf, cache_per_worker
from tieout.llm.tokenizing import SLICE_BYTES, WordCache, split_with_leading_whitespace

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | PathLike, column: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each `text`, matching the `tokenizers` library.

    `tokenizer_path` is the JSON file of a plain byte-level BPE tokenizer and is only read on the driver. BOS and
    EOS tokens are not added, and a special token that appears in a text counts as one token.

    Rows are processed independently with no shuffle, so duplicates are preserved and empty input gives empty
    output. Null or empty texts have 0 tokens, and texts are never truncated. An existing column named `column` is
    replaced; all other columns pass through unchanged, including nulls.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_bpe_settings(json.loads(tokenizer_json))
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, tokenizer_json)
    return docs.withColumn(
        column,
        apply_text_udf(lambda texts: get_counter().count(texts), "long", SLICE_BYTES),
    )


def count_merged_symbols(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the symbols left after merging adjacent pairs in ascending rank order, breaking ties leftmost first."""
    parts = list(symbols)
    size = len(symbols)
    get_rank = ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    # Current rank of the pair starting at each position. Heap entries with a different rank are stale.
    pair_ranks = [*map(get_rank, pairwise(parts)), None]
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        if pair_ranks[left] != rank:
            continue
        right = next_pos[left]
        before, after = prev_pos[left], next_pos[right]
        parts[left] += parts[right]
        next_pos[left], prev_pos[after] = after, left
        pair_ranks[left] = pair_ranks[right] = None
        n_merges += 1
        for first, second in ((before, left), (left, after)):
            if first >= 0 and second < size:
                pair_ranks[first] = rank = get_rank((parts[first], parts[second]))
                if rank is not None:
                    heappush(heap, (rank, first))
    return size - n_merges


class TokenCounter:
    """Counts tokens per text. The `tokenizers` library only pre-tokenizes; BPE merges are applied here."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        )
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pieces = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._cache = WordCache(
            lambda words: pa.array(map(self._count_word, words), pa.int32())
        )

    def count(self, texts: pa.Array) -> pa.Array:
        words, bounds = split_with_leading_whitespace(texts)
        return pa.array(
            np.diff(sizes_to_bounds(self._cache.values(words).to_numpy())[bounds])
        )

    def _count_word(self, word: str) -> int:
        segments = self._special.split(word)
        count = len(segments) - 1
        for segment in segments:
            for piece, _ in self._pieces(segment):
                count += count_merged_symbols(piece, self._ranks)
        return count


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    checks = {
        "its model is not byte-pair encoding": model.get("type") != "BPE",
        "its model has options that change merging": any(
            map(model.get, _UNSUPPORTED_MODEL_OPTIONS)
        ),
        "it normalises text": settings["normalizer"] is not None,
        "it does not split words at byte level": pre_tokenizer.get("type")
        != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "it adds a space in front": pre_tokenizer.get("add_prefix_space"),
        "a special token involves white space": any(
            any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            or re.search(r"\s", token["content"])
            for token in added_tokens
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"Cannot count tokens with this tokenizer: {'; '.join(errors)}."
        )
