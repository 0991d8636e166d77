"""Compare the column-wise BWT index with sorted suffixes, and substring deduplication with a brute-force reference."""

import hashlib
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_columns_passed_through,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support.compare import assert_same_rows, values
from tieout.llm import fragments, queries
from tieout.llm.collection_bwt import build_index
from tieout.llm.corpus import read_table
from tieout.llm.suffix_dedup import drop_repeated_passages, with_repeats_removed

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=25).map(bytes)


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and retained bytes of each text, processing the texts in input order."""
    seen_windows, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen_windows:
                removal_mask[start : start + window] = b"\x01" * window
            seen_windows.add(data[start : start + window])
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in removed_runs], retained))
    return results


def collect_dedup_results(docs, **options) -> list[tuple[list, bytes]]:
    rows = sorted(with_repeats_removed(docs, **options).collect())
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


@settings(deadline=None, max_examples=150)
@given(
    strings=st.lists(small_alphabet_bytes | st.binary(max_size=8), max_size=8),
    block_rows=st.sampled_from([1, 3, 16, 999]),
)
def test_index_matches_sorted_suffixes(tmp_path_factory, strings, block_rows):
    scratch_dir = tmp_path_factory.getbasetemp() / "columns"
    index = build_index(
        pa.array(strings, pa.binary()), scratch_dir.as_uri(), block_rows
    )
    positions = [
        (string_id, start)
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    ]
    suffix_ranks = index.suffix_rows(0).tolist()
    suffix_array = [
        position for _, position in sorted(zip(suffix_ranks, positions, strict=True))
    ]
    suffixes = [strings[string_id][start:] for string_id, start in suffix_array]

    assert sorted(suffix_ranks) == list(range(len(positions))) and suffixes == sorted(
        suffixes
    )
    assert index.common_prefixes.tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]
    assert index.bwt.tolist() == [
        strings[string_id][start - 1] if start else 0
        for string_id, start in suffix_array
    ]
    assert list(scratch_dir.iterdir()) == []


def test_common_prefix_lengths_do_not_overflow_uint8(tmp_path):
    index = build_index(
        pa.array([b"a" * 300, b"a" * 290 + b"b"]), tmp_path.as_uri(), block_rows=100
    )
    assert (
        index.common_prefixes.max() == 299
        and index.common_prefixes[index.string_rows[1]] == 290
    )


@given(
    texts=st.lists(small_alphabet_bytes, min_size=1, max_size=5),
    window=st.integers(1, 14),
)
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(texts, window):
    fragment_columns = fragments.cut(pa.array(texts, pa.binary()), window)
    covered_windows = []
    anchors = {}
    for text_id, start, end, anchor_offset, anchor in zip(
        *fragment_columns, strict=True
    ):
        for position in range(start, end):
            covered_windows.append((text_id, position))
            window_anchor = (anchor, start + anchor_offset - position)
            assert (
                anchors.setdefault(
                    texts[text_id][position : position + window], window_anchor
                )
                == window_anchor
            )
    assert covered_windows == [
        (text_id, position)
        for text_id, text in enumerate(texts)
        for position in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize("window", [1, 9, 14])
def test_small_alphabet_in_small_collections_matches_brute_force(
    spark, no_broadcasts, window
):
    rng = Random(window)
    texts = ["".join(rng.choices("aabé", k=rng.randrange(60))) for _ in range(60)]
    docs = documents(spark, reversed(list(enumerate(texts, start=-30))))
    assert collect_dedup_results(
        docs, window=window, collection_bytes=200
    ) == brute_force_dedup(texts, window)


def test_skewed_anchors_are_split_into_single_windows(spark, tiny_tasks):
    rng = Random(5)
    passage = random_text(60, "passage")

    def make_noise() -> str:
        return "".join(rng.choices("xy", k=rng.randrange(80)))

    texts = [
        make_noise()
        + passage[rng.randrange(120) :][: rng.randrange(30, 200)]
        + make_noise()
        for _ in range(300)
    ]
    assert collect_dedup_results(
        documents(spark, enumerate(texts))
    ) == brute_force_dedup(texts, 100)


def test_duplicate_span_boundaries(spark):
    first, second = (hashlib.sha512(seed).hexdigest()[:100] for seed in (b"1", b"2"))
    texts = [
        f"<{first}>",
        second,
        f"({first[:99]})",
        first[:50],
        first[50:],
        first + second,
        f"{first}-{second}",
    ]
    actual = collect_dedup_results(documents(spark, enumerate([*texts, "z" * 101])))
    assert [spans for spans, _ in actual] == [
        [],
        [],
        [],
        [],
        [],
        [(0, 200)],
        [(0, 100), (101, 201)],
        [(1, 101)],
    ]
    assert [retained for _, retained in actual[5:]] == [b"", b"-", b"z"]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    sorted_rows = sorted(
        edge_case_rows(),
        key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode()),
    )
    reference_results = brute_force_dedup([row[1] for row in sorted_rows], 100)
    expected = [
        (row[0], row[1] and retained.decode())
        for row, (_, retained) in zip(sorted_rows, reference_results, strict=True)
    ]
    deduplicated_df = drop_repeated_passages(odd_docs)
    assert_same_rows(values(deduplicated_df, "doc_id", "text"), expected)
    assert (1, "") in expected and (6, "x") in expected
    assert_columns_passed_through(deduplicated_df)
    assert with_repeats_removed(no_docs.selectExpr("*", "1 AS kept")).collect() == []


def test_partial_utf8_sequence_becomes_replacement_character(spark):
    docs = documents(spark, [(1, "abcä"), (2, "abcö!")])
    assert sorted(values(drop_repeated_passages(docs, window=4), "doc_id", "text")) == [
        (1, "abcä"),
        (2, "�!"),
    ]


def test_sample_data_matches_brute_force(spark, sample):
    doc_ids, texts = zip(
        *sorted(values(read_table(spark, sample, "documents"), "doc_id", "text")),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, (spans, retained) in zip(
            doc_ids, texts, brute_force_dedup(texts, 100), strict=True
        )
    ]
    result_df = queries.repeated_passages(spark, sample)
    assert (
        sorted(
            values(
                result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
            )
        )
        == expected
    )
