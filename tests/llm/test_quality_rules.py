"""Compare quality counts with a pure-Python reference and test per-group outlier thresholds."""

import math
import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    assert_columns_passed_through,
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    random_text,
    split,
    words,
)
from tests.support.compare import assert_same_rows, values
from tests.support.plans import plan_of
from tieout.llm import quantile_sketch, queries
from tieout.llm.corpus import read_table
from tieout.llm.quality_rules import (
    COUNT_COLUMNS,
    Rules,
    Signal,
    assess_quality,
    filter_by_quality,
)
from tieout.operators.skew import BROADCAST_BYTES_SETTING


def expected_quality_counts(text: str | None) -> tuple:
    tokens = split(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def text_with_symbols(seed: int, interval: int) -> str:
    return " ".join(
        word + "#" * (index % interval == 0)
        for index, word in enumerate(words(100, seed))
    )


def test_counts_match_reference_on_random_text(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "🙂 ", "a b ", "\n", "\r\n", " ", "\u00a0", "<#>", "\x0b"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(300)
    ]
    expected = [(doc_id, *expected_quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(
        values(
            assess_quality(documents(spark, rows)),
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
        ),
        expected,
    )


def test_base_rules_at_boundary_values(spark):
    def make_repetitive_text(repeat_count: int) -> str:
        return " ".join(
            ["again"] * repeat_count + words(100 - repeat_count, repeat_count)
        )

    rows = [
        (1, random_text(49, 1)),
        (2, random_text(50, 2)),
        (3, make_repetitive_text(50)),
        (4, make_repetitive_text(51)),
    ]
    assert values(
        assess_quality(documents(spark, rows)).orderBy("doc_id"), "base_failed"
    ) == [True, False, False, True]


@pytest.mark.parametrize("joins", ["tiny_tasks", "no_broadcasts"])
def test_thresholds_are_per_source_with_fallback_for_small_groups(
    spark, request, steps, joins
):
    request.getfixturevalue(joins)
    rows = [
        (doc_id, random_text(100, doc_id), "en", "news") for doc_id in range(100, 190)
    ]
    rows += [
        (doc_id, text_with_symbols(doc_id, 2 + doc_id % 2), "de", "forum")
        for doc_id in range(200, 220)
    ]
    symbol_heavy_text = text_with_symbols(0, 2)
    groups = [
        ("en", "news"),
        ("de", "forum"),
        ("de", "small"),
        ("de", None),
        ("rare", "forum"),
    ]
    rows += [(doc_id, symbol_heavy_text, *group) for doc_id, group in enumerate(groups)]
    assessed_df = assess_quality(documents(spark, rows), Rules(min_group_docs=10))
    assert sorted(values(assessed_df.filter("NOT kept"), "doc_id", "outliers")) == [
        (0, ["symbols"]),
        (4, ["symbols"]),
    ]
    assert_no_python_udfs([assessed_df, *steps])


def test_outliers_match_exact_quartiles_within_sketch_error(spark):
    rng = Random(3)
    symbol_counts = {
        doc_id: int(rng.lognormvariate(2 + doc_id % 2, 1)) for doc_id in range(400)
    }
    rows = [
        (doc_id, f"{random_text(300, doc_id)} {'#' * count}", "en", "ab"[doc_id % 2])
        for doc_id, count in symbol_counts.items()
    ]
    symbol_rules = Rules(
        signals=[Signal("symbols", "n_symbols", "n_lines", min_spread=0.05)]
    )
    actual = dict(
        values(assess_quality(documents(spark, rows), symbol_rules), "doc_id", "kept")
    )
    for parity in (0, 1):
        group_counts = {
            doc_id: count
            for doc_id, count in symbol_counts.items()
            if doc_id % 2 == parity
        }
        q1, q3 = (sorted(group_counts.values())[rank] for rank in (49, 149))
        upper_fence, tolerance = q3 + 3 * (q3 - q1), 0.0051 * (4 * q3 + 3 * q1)
        expected = {
            doc_id: count <= upper_fence
            for doc_id, count in group_counts.items()
            if abs(count - upper_fence) > tolerance
        }
        assert (
            expected.items() <= actual.items()
            and len(expected) > 195
            and not all(expected.values())
        )


def test_filter_does_not_shuffle_text_when_most_rows_are_rejected(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    filtered_df = filter_by_quality(
        documents(
            spark,
            (
                (doc_id, random_text(60 if doc_id < 60 else 5, doc_id))
                for doc_id in range(2_000)
            ),
        )
    )
    assert filtered_df.count() == 60 and "Exchange hashpartitioning" not in plan_of(
        filtered_df
    )


def test_merged_sketches_estimate_global_quantiles(spark):
    rng = Random(2)
    numbers = sorted([0.0] * 300 + [rng.lognormvariate(2, 2) for _ in range(1_700)])
    df = spark.createDataFrame(
        [(index % 7, value) for index, value in enumerate(numbers)],
        "part int, value double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["part"], "value"), []
    )
    assert_same_rows(
        merged_df.collect(), quantile_sketch.build_sketches(df, [], "value").collect()
    )
    probabilities = {"tenth": 0.1, "median": 0.5, "top": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], **probabilities
    ).first()
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            numbers[math.ceil(probability * len(numbers)) - 1], rel=0.0051
        )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assessed_df = assess_quality(odd_docs)
    expected = [(row[0], *expected_quality_counts(row[1])) for row in edge_case_rows()]
    assert_same_rows(
        values(assessed_df, "doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    filtered_df = filter_by_quality(odd_docs)
    assert Counter(values(filtered_df, "doc_id")) == {1: 2, 5: 1, 7: 2, None: 1}
    assert filtered_df.columns == odd_docs.columns
    assert_columns_passed_through(filtered_df)
    assert (
        assess_quality(no_docs).collect() == filter_by_quality(no_docs).collect() == []
    )


def test_sample_data_keeps_high_quality_and_drops_low_quality_documents(spark, sample):
    assessed_df = queries.quality_verdicts(spark, sample)
    texts = values(read_table(spark, sample, "documents"), "doc_id", "text")
    expected = [(doc_id, *expected_quality_counts(text)) for doc_id, text in texts]
    assert_same_rows(
        values(assessed_df, "doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert [dtype for _, dtype in assessed_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    filtered_df = filter_by_quality(read_table(spark, sample, "documents"))
    assert sorted(values(filtered_df, "doc_id")) == sorted(
        values(assessed_df.filter("kept"), "doc_id")
    )
    labelled_df = assessed_df.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    assert set(values(labelled_df, "quality", "kept")) == {(1, True), (0, False)}
