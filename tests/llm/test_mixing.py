"""Compare hash-threshold sampling with a reference that sorts each source by hash."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_passed_through,
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    split,
)
from tests.support.compare import assert_same_rows, values
from tieout.llm import queries
from tieout.llm.mixing import plan_mix

WEIGHTS = {"hot": 1, "books": 3, "rare": 5, None: 2}


def expected_mixing_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        remaining_budget, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(5)
    sources = rng.choices(list(WEIGHTS), [80, 14, 1, 5], k=20_000)
    return documents(
        spark,
        (
            (doc_id, "word " * rng.randint(1, 9), "en", source)
            for doc_id, source in enumerate(sources)
        ),
    )


@pytest.mark.parametrize("joins", ["tiny_tasks", "no_broadcasts"])
def test_thresholds_match_sorted_reference_and_samples_nest_across_budgets(
    docs, request, steps, joins
):
    request.getfixturevalue(joins)
    budgets = (0.05, 0.4, 1.5)
    mix = plan_mix(docs, WEIGHTS, budgets)
    sorted_docs_by_source = {source: [] for source in WEIGHTS}
    for source, doc_id, size in values(
        mix.sized.orderBy("hash"), "group.source", "doc_id", "size"
    ):
        sorted_docs_by_source[source].append((doc_id, size))
    totals = {
        source: sum(size for _, size in source_docs)
        for source, source_docs in sorted_docs_by_source.items()
    }

    previous = Counter()
    for budget in budgets:
        expected = Counter()
        for source, target in expected_mixing_targets(totals, WEIGHTS, budget).items():
            two_epochs = sorted_docs_by_source[source] * 2
            end_offsets = accumulate(size for _, size in two_epochs)
            expected.update(
                doc_id
                for (doc_id, size), end in zip(two_epochs, end_offsets, strict=True)
                if end - size / 2 <= target
            )
        actual = Counter(values(mix.take(docs, budget), "doc_id"))
        assert actual == expected and previous <= actual
        previous = actual
    assert_no_python_udfs([mix.take(docs, 1.5), mix.allocation(1.5), *steps])


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def sample_doc_ids(df, seed):
        return sorted(
            values(plan_mix(df, WEIGHTS, [0.1], seed=seed).take(df, 0.1), "doc_id")
        )

    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(5), 1)
        != sample_doc_ids(docs, 2)
    )


def test_custom_size_unweighted_sources_and_budget_above_repeat_cap(docs):
    mix = plan_mix(docs, {"books": 1, "absent": 4}, [5], max_repeats=2.5, size=F.lit(2))
    book_count = docs.filter("source = 'books'").count()
    assert Counter(values(mix.take(docs, 5), "source")) == {
        "books": pytest.approx(2.5 * book_count, abs=0.5)
    }
    with pytest.raises(ValueError, match="planned for"):
        mix.allocation(1)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mix = queries.plan_standard_mix(odd_docs)
    allocation_df = mix.allocation(queries.MIX_BUDGET)
    assert_same_rows(
        values(allocation_df, "doc_id", "size"),
        [(row[0], len(split(row[1]))) for row in edge_case_rows()],
    )
    assert len(set(values(allocation_df.filter("doc_id = 1"), "copies"))) == 1
    sampled_df = mix.take(odd_docs, queries.MIX_BUDGET)
    assert (
        sampled_df.count() == sum(values(allocation_df, "copies"))
        and sampled_df.columns == odd_docs.columns
    )
    assert_columns_passed_through(sampled_df)
    for zero_size_df in (no_docs, odd_docs.filter("doc_id IN (2, 3)")):
        assert (
            queries.plan_standard_mix(zero_size_df)
            .take(zero_size_df, queries.MIX_BUDGET)
            .collect()
            == []
        )


def test_sample_data_mix_meets_source_targets(spark, sample):
    mixed_df = queries.source_mix(spark, sample)
    assert [dtype for _, dtype in mixed_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    rows = mixed_df.collect()
    sizes = {row.source: row.source_size for row in rows}
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    for source, target in expected_mixing_targets(sizes, weights, 1.5).items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            source_rows[0].target == pytest.approx(target)
            and sum(row.size for row in source_rows) == sizes[source]
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
