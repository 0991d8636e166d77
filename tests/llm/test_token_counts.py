"""Compare token counts with those from the Hugging Face tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import assert_columns_passed_through, edge_case_rows
from tests.support.compare import assert_same_rows, values
from tests.support.plans import plan_of
from tieout.llm import queries
from tieout.llm.corpus import read_table
from tieout.llm.token_counts import (
    TokenCounter,
    count_merged_symbols,
    with_token_counts,
)
from tieout.llm.tokenizing import resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "'s",
    "'",
    "the",
    "é",
    "12",
    "!",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path.read_text(encoding="utf-8"))


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_merged_symbols("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    )
    assert (
        count_merged_symbols("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merged_symbols("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert [count_merged_symbols(symbols, {}) for symbols in ("", "a", "ab")] == [
        0,
        1,
        2,
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
            | st.text(max_size=3)
        ).map("".join),
        max_size=4,
    )
)
def test_counts_match_tokenizers_library_on_arbitrary_text(
    counter, library_count, texts
):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == [
        library_count(text) for text in texts
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, path, library_count):
    counts_df = with_token_counts(odd_docs.selectExpr("*", "'stale' AS n_tokens"), path)
    assert_same_rows(
        values(counts_df, "doc_id", "n_tokens"),
        [(row[0], library_count(row[1])) for row in edge_case_rows()],
    )
    assert_columns_passed_through(counts_df)
    assert with_token_counts(no_docs, path).collect() == []


def test_rejects_unsupported_tokenizer(no_docs):
    with pytest.raises(ValueError, match="normalises text"):
        with_token_counts(no_docs, resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_data_is_counted_without_shuffle(spark, sample, library_count):
    counts_df = queries.token_counts(spark, sample)
    texts = values(read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), (count := library_count(text)), count > 1024)
        for doc_id, text in texts
    ]
    assert_same_rows(counts_df.collect(), expected)
    assert (
        counts_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert "Exchange" not in plan_of(counts_df)
