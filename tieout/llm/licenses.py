"""Detect license texts and notices using the Dice coefficient over word bigrams.

A license is usually a small part of a document, so every *passage* is a candidate: any sequence of consecutive lines,
sentences or clauses, up to the whole text. The Dice coefficient is 2 * |A & B| / (|A| + |B|). It can reach a threshold
t only if each size is at least t / (2 - t) times the other, so this length filter prunes most templates for a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.license_templates import Template, build_standard_templates
from tieout.llm.tasks import (
    sizes_to_bounds,
    apply_text_udf,
    cache_per_worker,
    concat_ranges,
)
from tieout.llm.words import HashIndex, Words, split_normalised_words, hash_windows

MAX_TEMPLATE_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, first_word: long, n_words: long>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_PASSAGE_BOUNDARY_PATTERN = re.compile(rb"[\n\r|()<>]|[.!?;:]\s")
_BIGRAM_OFFSETS = (0, 1)
_EPSILON = 1e-9


class Match(NamedTuple):
    license: str
    dice: float
    first_word: int
    n_words: int


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template | tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column listing the passages of `text` that match a template with a Dice score >= `threshold`.

    Each template has a license name, a text and an optional condition; the default is `build_standard_templates()`.
    Case, punctuation and whitespace are ignored, and bigrams are compared as multisets. Matches are listed in text
    order with `license`, `dice`, `first_word` (zero-based) and `n_words`. When matches overlap, the one with the
    highest `n_words * (2 * dice - 1)` is kept, with ties broken by position and then by license name.

    Null or empty texts have no matches, and long texts are not truncated. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unchanged, including
    nulls, except that an existing `licenses` column is overwritten.
    """
    templates = (
        build_standard_templates()
        if templates is None
        else [Template(*template) for template in templates]
    )
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Every task gets all templates, so scan for at most {MAX_TEMPLATE_BYTES} bytes at a time."
        )
    get_scanner = cache_per_worker(
        docs.sparkSession, _LicenseScanner, list(map(tuple, templates)), threshold
    )
    return docs.withColumn(
        "licenses",
        apply_text_udf(lambda texts: get_scanner().scan(texts), _MATCHES_SCHEMA),
    )


class _LicenseScanner:
    def __init__(self, templates: list[tuple[str, str, str]], threshold: float):
        self._names = [name for name, _, _ in templates]
        self._conditions = [
            re.compile(condition.encode()) for _, _, condition in templates
        ]
        self._threshold = threshold - _EPSILON
        words = split_normalised_words(
            pa.array([text for _, text, _ in templates], pa.string())
        )
        self._sizes = np.maximum(np.diff(words.bounds) - 1, 0)
        min_size_ratio = self._threshold / (2 - self._threshold)
        self._smallest = np.maximum(np.ceil(self._sizes * min_size_ratio), 1).astype(
            np.int64
        )
        self._largest = np.floor(self._sizes / min_size_ratio).astype(np.int64)

        hashes = hash_windows(words.hashes, _BIGRAM_OFFSETS)[
            concat_ranges(words.bounds[:-1], self._sizes)
        ]
        vocabulary, bigrams, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self._vocabulary = HashIndex(vocabulary)
        self._bigrams = [
            np.unique(ids, return_counts=True)
            for ids in np.split(bigrams, np.cumsum(self._sizes)[:-1])
        ]
        # Inverted index from each bigram to the templates containing it, with one posting per occurrence.
        self._users = np.repeat(np.arange(len(templates)), self._sizes)[
            np.argsort(bigrams)
        ]
        self._user_starts = sizes_to_bounds(counts)[:-1]
        self._user_counts = counts

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        positions, bigrams = self._vocabulary.find(
            hash_windows(words.hashes, _BIGRAM_OFFSETS)
        )
        starts = np.searchsorted(positions, words.bounds[:-1])
        ends = np.searchsorted(positions, words.bounds[1:] - 1)
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(ends > starts):
            text_slice = slice(starts[text_idx], ends[text_idx])
            if template_ids := self._possible_templates(bigrams[text_slice]):
                boundaries, text_positions = (
                    _find_passage_boundaries(words, text_idx),
                    positions[text_slice] - words.bounds[text_idx],
                )
                candidates = [
                    (match, template_id)
                    for template_id in template_ids
                    for match in self._matches(
                        template_id, boundaries, text_positions, bigrams[text_slice]
                    )
                ]
                matches_by_text[text_idx] = (
                    self._chosen(candidates, words, text_idx) if candidates else []
                )
        return pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE))

    def _possible_templates(self, bigrams: np.ndarray) -> list[int]:
        """Return the ids of templates that share enough bigrams with the whole text to be candidates."""
        unique_bigrams = np.unique(bigrams)
        postings = self._users[
            concat_ranges(
                self._user_starts[unique_bigrams], self._user_counts[unique_bigrams]
            )
        ]
        return np.flatnonzero(
            np.bincount(postings, minlength=len(self._names)) >= self._smallest
        ).tolist()

    def _matches(
        self,
        template_id: int,
        boundaries: np.ndarray,
        text_positions: np.ndarray,
        bigrams: np.ndarray,
    ) -> Iterator[Match]:
        """Score the passages within the template's size bounds and yield those that reach the threshold.

        `bigrams` holds the text's in-vocabulary bigrams, and `text_positions` holds their word offsets.
        """
        template_bigrams, counts = self._bigrams[template_id]
        bigram_indices = np.minimum(
            np.searchsorted(template_bigrams, bigrams), len(template_bigrams) - 1
        )
        in_template = template_bigrams[bigram_indices] == bigrams
        positions = text_positions[in_template]
        bigram_indices = bigram_indices[in_template]
        size = self._sizes[template_id]
        min_size = self._smallest[template_id]
        max_size = self._largest[template_id]
        max_overlaps = np.searchsorted(
            positions, boundaries + max_size
        ) - np.searchsorted(positions, boundaries)
        last_surplus_starts = _find_last_surplus_starts(
            positions, bigram_indices, counts
        )
        for start in boundaries[max_overlaps >= min_size].tolist():
            ends = boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [start + min_size + 1, start + max_size + 2]
                    )
                )
            ]
            hit_start = np.searchsorted(positions, start)
            hit_ends = np.searchsorted(positions, ends - 1)
            overlaps = sizes_to_bounds(
                last_surplus_starts[hit_start : hit_ends.max(initial=0)] < start
            )[hit_ends - hit_start]
            scores = 2 * overlaps / (ends - start - 1 + size)
            is_match = scores >= self._threshold
            for end, dice in zip(
                ends[is_match].tolist(), scores[is_match].tolist(), strict=True
            ):
                yield Match(self._names[template_id], dice, start, end - start)

    def _chosen(
        self, candidates: list[tuple[Match, int]], words: Words, text_idx: int
    ) -> list[Match]:
        """Greedily select the best non-overlapping matches that satisfy their template's condition."""
        word_slice = slice(*words.bounds[text_idx : text_idx + 2])
        bounds = sizes_to_bounds(words.lengths[word_slice] + 1)
        normalised_text = words.data.take(
            concat_ranges(words.starts[word_slice], words.lengths[word_slice] + 1),
            mode="clip",
        )
        normalised_text[bounds[1:] - 1] = ord(" ")
        covered_mask = bytearray(len(bounds))
        selected = []
        for match, template_id in sorted(
            candidates, key=lambda candidate: _rank(candidate[0])
        ):
            start = match.first_word
            end = match.first_word + match.n_words
            if covered_mask.find(1, start, end) < 0 and self._conditions[
                template_id
            ].match(normalised_text[bounds[start] : bounds[end]]):
                covered_mask[start:end] = b"\x01" * match.n_words
                selected.append(match)
        return sorted(selected, key=lambda match: match.first_word)


def _find_last_surplus_starts(
    positions: np.ndarray, bigrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """For each bigram occurrence, return the last passage start at which it exceeds the template's count, or -1.

    This is the position of the bigram's k-th previous occurrence, where k is its count in the template.
    """
    order = np.argsort(bigrams, kind="stable")
    prev_indices = np.arange(len(order)) - counts[bigrams[order]]
    is_same_bigram = (prev_indices >= 0) & (
        bigrams[order].take(prev_indices, mode="clip") == bigrams[order]
    )
    starts = np.full(len(order), -1)
    starts[order[is_same_bigram]] = positions[order[prev_indices[is_same_bigram]]]
    return starts


def _find_passage_boundaries(words: Words, text_idx: int) -> np.ndarray:
    """Return the word offsets at which a passage may start or end. The last offset is the text's word count."""
    starts = words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]]
    delimiter_ends = [
        delimiter.end()
        for delimiter in _PASSAGE_BOUNDARY_PATTERN.finditer(
            words.data.data, starts[0], starts[-1]
        )
    ]
    return np.unique(
        np.concatenate([[0, len(starts)], np.searchsorted(starts, delimiter_ends)])
    )


def _rank(match: Match) -> tuple:
    return -match.n_words * (2 * match.dice - 1), match.first_word, match.license
