"""Test spaced-seed matching against a brute-force comparison of all windows, using synthetic benchmark items."""

from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import (
    assert_columns_passed_through,
    documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support.compare import values
from tests.support.plans import plan_of
from tieout.llm import queries
from tieout.llm.corpus import read_table
from tieout.llm.decontamination import SeedConfig, decontaminate, with_overlaps


def benchmark(spark, items):
    return documents(spark, items).selectExpr("doc_id AS item_id", "text")


def overlaps(docs, items, **options) -> dict:
    result_df = with_overlaps(docs, benchmark(docs.sparkSession, items), **options)
    return {
        doc_id: [tuple(match) for match in matches]
        for doc_id, matches in values(result_df, "doc_id", "overlaps")
    }


def brute_force_matches(tokens: list[str], items: list[list[str]]) -> list[tuple]:
    matches, last_end = [], -1
    for start in range(len(tokens)):
        candidates = []
        for item_id, item in enumerate(items):
            window_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
            if start + window_size <= len(tokens) and (
                window_size >= 4 or window_size == len(tokens)
            ):
                for item_start in range(len(item) - window_size + 1):
                    mismatches = sum(
                        tokens[start + i] != item[item_start + i]
                        for i in range(window_size)
                    )
                    candidates += [(mismatches, item_id, start + window_size)] * (
                        mismatches <= max_mismatches
                    )
        if candidates:
            mismatches, item_id, end = min(candidates)
            if matches and matches[-1][0] == item_id and start <= last_end:
                _, start, _, prev_mismatches = matches.pop()
                mismatches = min(mismatches, prev_mismatches)
            matches.append((item_id, start, end - start, mismatches))
            last_end = end
    return matches


def test_matches_any_two_substitutions_but_never_three(spark):
    item = words(13, "item")
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    edited = (
        ["other" if pos in pattern else word for pos, word in enumerate(item)]
        for pattern in patterns
    )
    docs = documents(
        spark,
        (
            (doc_id, " ".join(["before", *text, "after"]))
            for doc_id, text in enumerate(edited)
        ),
    )
    expected = {
        doc_id: [(7, 1, 13, 2)] if len(pattern) == 2 else []
        for doc_id, pattern in enumerate(patterns)
    }
    assert overlaps(docs, [(7, " ".join(item))]) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_matches_brute_force_on_small_vocabulary(spark, block_bytes):
    rng = Random(3)
    items = [
        rng.choices("aaabbbc", k=size) for size in (30, 2, 5, 8, 9, 12, 13, 14, 20, 30)
    ]
    texts = [*(rng.choices("aaabbbc", k=rng.randrange(50)) for _ in range(150)), *items]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = overlaps(docs, enumerate(map(" ".join, items)), block_bytes=block_bytes)
    assert actual == {
        doc_id: brute_force_matches(text, items) for doc_id, text in enumerate(texts)
    }
    assert 20 < sum(map(bool, actual.values())) < 130


def test_matches_brute_force_when_items_share_a_prompt(spark):
    rng, prompt = Random(4), words(11, "prompt")
    items = [prompt + rng.choices("abcdefgh", k=5) for _ in range(120)]
    texts = [
        [*prompt[rng.randrange(4) :], *rng.choices("abcdefghij", k=6)]
        for _ in range(40)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = overlaps(docs, enumerate(map(" ".join, items)))
    assert actual == {
        doc_id: brute_force_matches(text, items) for doc_id, text in enumerate(texts)
    }


def test_matches_short_items_and_scripts_without_spaces(spark):
    chinese = "一列火车以每小时六十公里的速度行驶，三小时后它一共行驶了多少公里？"
    items = [(1, "What is the capital city of Burkina?"), (2, chinese), (3, "Yes.")]
    texts = [
        items[0][1],
        f"问：{chinese.replace('六', '八')}答：二百四十",
        "yes",
        "He said yes.",
    ]
    docs = documents(spark, enumerate(texts))
    expected = {0: [(1, 0, 7, 0)], 1: [(2, 1, 31, 0)], 2: [(3, 0, 1, 0)], 3: []}
    assert overlaps(docs, items) == expected
    assert overlaps(docs, items, seeds=SeedConfig(min_words=1)) == expected | {
        3: [(3, 2, 1, 0)]
    }


def test_handles_case_punctuation_ties_and_document_boundaries(spark):
    item = words(20, "item")
    rows = [
        (1, "“" + ",\n".join(item).upper() + "”"),
        (2, " ".join(item[:10])),
        (3, " ".join(item[10:])),
    ]
    items = [
        (9, " ".join(item)),
        (4, " ".join(item) + "!"),
        (4, " ".join(item) + "!"),
        (None, None),
        (5, ""),
    ]
    assert overlaps(documents(spark, rows).coalesce(1), items) == {
        1: [(4, 0, 20, 0)],
        2: [],
        3: [],
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedConfig(masks=("11111111",))
    assert SeedConfig(substitutions=0, masks=("11111111",)).offsets == [list(range(8))]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    items_df = benchmark(
        spark,
        [
            (1, " ".join(words(60_000, "long")[-15:])),
            (None, random_text(30, "nameless")),
        ],
    )
    clean_df = decontaminate(odd_docs.selectExpr("*", "'own' AS overlaps"), items_df)
    assert values(clean_df, "doc_id") == [1, 1, 2, 3, 4, 6, 7, 7, None, -8]
    assert set(values(clean_df, "overlaps")) == {"own"}
    assert_columns_passed_through(clean_df)
    assert decontaminate(odd_docs, benchmark(spark, [])).count() == len(
        edge_case_rows()
    )
    assert decontaminate(no_docs, items_df).collect() == []
    results = [
        with_overlaps(odd_docs, items_df, block_bytes=size).collect()
        for size in (0, 1 << 20)
    ]
    assert sorted(results[0], key=str) == sorted(results[1], key=str)


def test_flags_contaminated_sample_documents_without_shuffle(spark, sample):
    items = values(read_table(spark, sample, "benchmark"), "text")
    texts = values(read_table(spark, sample, "documents"), "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    result_df = queries.benchmark_overlaps(spark, sample)
    flagged_ids = set(values(result_df.filter("contaminated"), "doc_id"))
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )
    assert "Exchange" not in plan_of(result_df)
