"""Test the corpus pipeline per stage and end to end. The low-quality documents and the benchmark are synthetic."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_passed_through,
    documents,
    random_text,
    words,
)
from tests.support.compare import values
from tests.support.stops import stopped_after_writing
from tieout.llm.queries import MIX_BUDGET, plan_standard_mix
from tieout.sources.store import Store

CLEAN = range(100, 160)
EDGE_CASE_ROW_COUNTS = {
    "quality_rules": 6,
    "jaccard_join": 11,
    "decontamination": 12,
    "sharding": 12,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, random_text(120, doc_id), "en", "abc"[doc_id % 3]) for doc_id in CLEAN
    ]
    rows += [
        (1, random_text(10, "short")),
        (2, " ## ".join(words(90, "symbols"))),
        (
            3,
            f"{random_text(50, 'before')} {random_text(20, 'question')} {random_text(50, 'after')}",
        ),
        (200, random_text(120, 100)),
        (201, f"{random_text(120, 101)} with a new ending"),
    ]
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = documents(spark, [(0, random_text(20, "question"))]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_applies_each_stage_and_resumes_interrupted_run(spark, folder, target):
    with stopped_after_writing("jaccard_join"):
        corpus_pipeline.run(spark, folder, target)
    store = Store(spark, target)
    paths_before_resume = store.paths("jaccard_join")
    shards_df = corpus_pipeline.run(spark, folder, target)
    assert store.paths("jaccard_join") == paths_before_resume

    ids_by_stage = {
        name: sorted(values(store.read(name), "doc_id"))
        for name, _ in corpus_pipeline.STAGES
    }
    assert ids_by_stage["quality_rules"] == [3, *CLEAN, 200, 201]
    assert ids_by_stage["jaccard_join"] == [3, *CLEAN]
    assert ids_by_stage["decontamination"] == list(CLEAN)
    assert ids_by_stage["source_mixing"] == ids_by_stage["sharding"]
    assert Counter(values(shards_df, "source")) == {"a": 40, "b": 17, "c": 33}
    assert shards_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert len(set(values(shards_df, "shard", "slot"))) == 90


def test_rerun_recomputes_only_stages_with_changed_input(
    spark, tmp_path, target, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []

    def record_stage(name, spark, docs, folder):
        executed_stages.append(name)
        return docs

    def append_and_run(**doc_id_by_table):
        for table, doc_id in doc_id_by_table.items():
            documents(spark, [(doc_id, "text")]).write.mode("append").parquet(
                str(tmp_path / f"{table}.parquet")
            )
        executed_stages.clear()
        return (
            sorted(values(corpus_pipeline.run(spark, str(tmp_path), target), "doc_id")),
            executed_stages,
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(record_stage, name)) for name in stage_names],
    )
    assert append_and_run(documents=1, benchmark=1) == ([1], stage_names)
    assert append_and_run() == ([1], [])
    assert append_and_run(benchmark=2) == ([1], stage_names[2:])
    assert append_and_run(documents=2) == ([1, 2], stage_names)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, no_docs, name, apply
):
    result_df = apply(spark, odd_docs, folder)
    assert result_df.columns[: len(odd_docs.columns)] == odd_docs.columns
    assert_columns_passed_through(result_df)
    if name in EDGE_CASE_ROW_COUNTS:
        assert result_df.count() == EDGE_CASE_ROW_COUNTS[name]
    else:
        allocation = values(
            plan_standard_mix(odd_docs).allocation(MIX_BUDGET), "doc_id", "copies"
        )
        assert Counter(values(result_df, "doc_id")) == Counter(
            doc_id for doc_id, copies in allocation for _ in range(copies)
        )
        assert len(allocation) == 12 and dict(allocation)[-8] == 2
    assert apply(spark, no_docs, folder).collect() == []
