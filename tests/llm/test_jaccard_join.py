"""Test the Jaccard join against a brute-force comparison of all pairs."""

import string
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import duckdb
import pytest

from tests.llm.corpora import (
    assert_columns_passed_through,
    documents,
    edge_case_rows,
    random_text,
    split,
    words,
)
from tests.support.compare import assert_same_rows, values
from tests.support.plans import find_unscalable_operators
from tieout.llm import expected_sql, queries
from tieout.llm.jaccard_join import _ComponentFinder, drop_near_duplicates, jaccard_join

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = split((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_join(
    rows: list[tuple], threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    sets = [shingles(row[1], width) for row in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(threshold) * len(
            sets[a] | sets[b]
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = (
        {rows[member][0] for member in component} - {None} for component in components
    )
    return [
        (row[0], len(ngrams), min(ids, default=None))
        for row, ngrams, ids in zip(rows, sets, member_ids, strict=True)
    ]


def members(docs, **options) -> list[tuple]:
    return values(
        jaccard_join(docs, **options).members, "doc_id", "n_shingles", "component_id"
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts derived from one another by small edits, so that many pairs are close to the threshold."""
    rng = Random(seed)
    texts = [
        words(rng.randint(8, 70), (seed, i)) + words(15, "footer") * (i % 2)
        for i in range(6)
    ]
    while len(texts) < 160:
        text = list(rng.choice(texts))
        edit_pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        text[edit_pos : edit_pos + rng.randrange(3)] = words(
            rng.randrange(6), rng.random()
        )
        texts.append(text)
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    ("seed", "threshold", "width"), [(1, "0.75", 5), (2, "0.9", 3), (3, "0.5", 5)]
)
def test_matches_brute_force_on_near_duplicates(spark, seed, threshold, width):
    rows = generate_near_duplicates(seed)
    result = jaccard_join(documents(spark, rows), float(threshold), width)
    actual = values(result.members, "doc_id", "n_shingles", "component_id")
    assert_same_rows(actual, brute_force_jaccard_join(rows, threshold, width))
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    for a, b, jaccard in result.links.collect():
        assert (
            jaccard
            == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            >= float(threshold)
        )


def test_all_links_returns_every_similar_pair_of_distinct_texts(spark):
    rows = [
        *generate_near_duplicates(6),
        *(
            (1_000 + i, f"{random_text(100, 'shared')} {random_text(2, i)}")
            for i in range(30)
        ),
    ]
    result = jaccard_join(documents(spark, rows), all_links=True)
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    representatives = sorted(set(values(result.members, "representative")))
    pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(representatives, 2)
    )
    assert_same_rows(
        result.links.collect(), [pair for pair in pairs if pair[2] >= 0.75]
    )
    assert_same_rows(
        values(result.members, "doc_id", "n_shingles", "component_id"),
        brute_force_jaccard_join(rows),
    )


def test_handles_skewed_shingles_and_groups_with_scalable_plans(
    spark, no_broadcasts, steps
):
    rows = [
        *generate_near_duplicates(4)[:40],
        *((1_000 + i, random_text(12, "copied")) for i in range(30)),
    ]
    assert_same_rows(members(documents(spark, rows)), brute_force_jaccard_join(rows))
    assert [
        find_unscalable_operators(df) for df in steps if find_unscalable_operators(df)
    ] == []


def test_link_count_is_linear_for_large_near_duplicate_cluster(spark):
    rows = [
        (doc_id, f"{random_text(100, 'shared')} {random_text(2, doc_id)}")
        for doc_id in range(400)
    ]
    result = jaccard_join(documents(spark, rows))
    assert set(values(result.members, "component_id")) == {0}
    assert result.links.count() < 2 * len(rows)


def test_templated_pages_generate_few_candidate_pairs(spark):
    rng, template = Random(9), words(200, "template")
    slots = [
        [f"{word}{value}" for value in range(4)] if pos % 10 == 5 else [word]
        for pos, word in enumerate(template)
    ]
    pages = [list(map(rng.choice, slots)) for _ in range(400)]
    rows = list(enumerate(map(" ".join, [*pages, pages[0][:-30] + pages[1][-30:]])))
    candidate_counts = []
    original_verify = _ComponentFinder._verified

    def count_and_verify(finder, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(finder, candidates)

    with patch.object(_ComponentFinder, "_verified", count_and_verify):
        assert_same_rows(
            members(documents(spark, rows)), brute_force_jaccard_join(rows)
        )
    assert candidate_counts[-1] < len(rows)


def test_handles_threshold_ties_case_and_short_texts(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A  b\nc d e f G"),
        (3, "k l m n o p q"),
        (4, "k l m n o p"),
        (5, "two words"),
        (6, "TWO\twords "),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
    ]
    actual = sorted(members(documents(spark, rows)))
    assert [n_shingles for _, n_shingles, _ in actual] == [4, 3, 3, 2, 1, 1, 1, 1, 1]
    assert [component_id for *_, component_id in actual] == [1, 1, 3, 4, 5, 5, 7, 8, 9]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    extra_rows = [
        (20, random_text(70, "other") + " end", "de", "web"),
        (21, random_text(90, "nameless"), "fr", "books"),
    ]
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    assert_same_rows(
        members(docs), brute_force_jaccard_join(edge_case_rows() + extra_rows)
    )
    assert members(no_docs) == []


def test_deduplication_keeps_one_document_per_component(spark, odd_docs):
    rows = generate_near_duplicates(5)
    expected_ids = {component_id for *_, component_id in brute_force_jaccard_join(rows)}
    assert sorted(
        values(drop_near_duplicates(documents(spark, rows)), "doc_id")
    ) == sorted(expected_ids)

    deduped_df = drop_near_duplicates(odd_docs)
    assert Counter(values(deduped_df, "doc_id", "text")) == Counter(
        {row[:2] for row in edge_case_rows()}
    )
    assert_columns_passed_through(deduped_df)


def test_matches_reference_sql_on_sample_data(spark, sample):
    result_df = queries.near_duplicate_components(spark, sample)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        assert_same_rows(
            result_df.collect(),
            connection.sql(expected_sql.NEAR_DUPLICATE_COMPONENTS).fetchall(),
        )
