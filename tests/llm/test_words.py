"""Test the vectorised text helpers against pure-Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split
from tieout.llm.tasks import slice_by_size
from tieout.llm.tokenizing import WordCache, split_with_leading_whitespace
from tieout.llm.words import HashIndex, Words, split_normalised_words, split_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "7",
    " ",
    "\n",
    "\t",
    ".",
    "\x00",
    "\u00a0",
    "’",
    "。",
    "🙂",
    "abcdefgh",
    "z" * 70,
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
)


def assert_hashes_match_words(actual: Words, expected: list[list[str]]) -> None:
    assert np.diff(actual.bounds).tolist() == [len(words) for words in expected]
    pairs = set(
        zip(
            actual.hashes.tolist(),
            (word for words in expected for word in words),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for _, word in pairs})
        == len({word_hash for word_hash, _ in pairs})
    )


@settings(deadline=None)
@given(texts, st.sampled_from([pa.string(), pa.large_string()]))
def test_hashes_map_one_to_one_to_words(texts, arrow_type):
    sliced = pa.array(["not part of it", *texts], arrow_type)[1:]
    assert_hashes_match_words(split_words(sliced), [split(text) for text in texts])


@settings(deadline=None)
@given(texts)
def test_normalised_words_ignore_case_and_punctuation(texts):
    expected = [re.findall("[a-z0-9é🙂]+", text.lower()) for text in texts]
    assert_hashes_match_words(
        split_normalised_words(pa.array(texts, pa.string())), expected
    )


@settings(deadline=None)
@given(texts)
def test_split_with_leading_whitespace_is_lossless(texts):
    words, offsets = split_with_leading_whitespace(pa.array(texts, pa.string()))
    assert [
        "".join(words[start:end].to_pylist()) for start, end in pairwise(offsets)
    ] == texts


def test_word_cache_avoids_recomputation_and_stays_correct_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, max_bytes=200)
    assert cache.values(pa.array(["aa", "b", "aa"])).to_pylist() == [2, 1, 2]
    assert cache.values(pa.array(["b", "ccc"])).to_pylist() == [1, 3]
    assert cache_misses == ["aa", "b", "ccc"]
    for size in range(20, 60):
        assert cache.values(pa.array(["x" * size, "aa", "x" * 21])).to_pylist() == [
            size,
            2,
            21,
        ]
    assert cache_misses.count("aa") == 1


def test_slice_by_size_covers_each_item_exactly_once():
    assert slice_by_size(np.array([4, 4, 4, 50, 1, 0]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], int), 10) == [slice(0, 0)]


def test_hash_index_finds_only_indexed_hashes():
    query_hashes = np.array([5, 2**63, 6, 2**64 - 1, 5], np.uint64)
    query_positions, index_positions = HashIndex(
        np.array([5, 2**63], np.uint64)
    ).find(query_hashes)
    assert (query_positions.tolist(), index_positions.tolist()) == (
        [0, 1, 4],
        [0, 1, 0],
    )
    assert HashIndex(np.array([], np.uint64)).find(query_hashes)[0].size == 0
