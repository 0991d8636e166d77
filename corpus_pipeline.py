"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shuffle.

Each stage takes the session, the previous stage's output, and the input table directory. Its output is written to
Parquet and read back, so no stage is recomputed and results survive executor loss.

Every stage returns empty output for empty input, processes full texts of any length, and passes extra columns
through regardless of their names. Null and duplicate row handling is documented per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.corpus import read_table, fingerprint_tables
from tieout.llm.decontamination import decontaminate
from tieout.llm.jaccard_join import drop_near_duplicates
from tieout.llm.quality_rules import filter_by_quality
from tieout.llm.queries import MIX_BUDGET, NUM_SHARDS, plan_standard_mix
from tieout.llm.sharding import shuffle_into_shards
from tieout.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    A null language or source forms its own group, null ids are allowed, and duplicate rows get the same result.
    A value equal to a threshold passes.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Identical rows collapse to one, null ids sort last, and texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the `benchmark` table in `sf_dir`. Only the text is checked; null texts are kept.

    Duplicate rows are kept or dropped together. A document is also dropped if several items tie for the best match.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. A document sampled twice produces two rows.

    A null source is treated as a separate source, and a null text has size zero. Rows with the same id are sampled
    together, as are any other rows whose hashes tie at a threshold.
    """
    return plan_standard_mix(docs).take(docs, MIX_BUDGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns. Rows with nulls are kept, and duplicates are spread apart."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]

# Tables that a stage reads in addition to its input documents.
_FURTHER_INPUTS = {"decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each output is stored under its stage name in `target` (by default a new directory in the shared checkpoint
    directory) and labelled with the fingerprint of its input tables. Given the same target, an interrupted run
    resumes after the last completed stage. Changing the documents reruns every stage; changing only the benchmark
    reuses the first two.
    """
    store = Store(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = fingerprint_tables(spark, sf_dir, ["documents"])
    for name, stage_fn in STAGES:
        if name in _FURTHER_INPUTS:
            fingerprint += (
                f".{fingerprint_tables(spark, sf_dir, _FURTHER_INPUTS[name])}"
            )
        is_current = store.labels(name)[-1:] == [fingerprint]
        docs = (
            store.read(name)
            if is_current
            else store.replace(name, stage_fn(spark, docs, sf_dir), label=fingerprint)
        )
    return docs
