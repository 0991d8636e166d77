"""Run each operator with standard parameters on a directory of Parquet tables: `documents`, `benchmark`, `labels`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm import quality_classifier, quality_rules
from tieout.llm.corpus import read_table, text_or_empty
from tieout.llm.decontamination import with_overlaps
from tieout.llm.jaccard_join import jaccard_join
from tieout.llm.licenses import with_licenses
from tieout.llm.mixing import MixPlan, plan_mix
from tieout.llm.sharding import write_shards
from tieout.llm.suffix_dedup import with_repeats_removed
from tieout.llm.token_counts import with_token_counts
from tieout.llm.token_files import read_tokens, write_tokens
from tieout.llm.token_planes import ID_TYPE
from tieout.llm.tokenizing import resolve_tokenizer_path
from tieout.operators.skew import join_salted
from tieout.sources.scratch import new_scratch_path, stage

CONTEXT_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
NUM_SHARDS = 40
RECORD_FRAMING_BYTES = 16
NUM_FOLDS = 5
MIN_GOOD_SCORE = 0.3


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best matching `license` and `dice` score (null if none), and all matches as `licenses`."""
    best_match = F.get(
        "licenses",
        F.array_position("licenses.dice", F.array_max("licenses.dice")).cast("int") - 1,
    )
    scanned = with_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix that assigns `SOURCE_WEIGHT_CYCLE` round-robin to the sources, sorted by code point, nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHT_CYCLE)
    weights = (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(SOURCE_WEIGHT_CYCLE))[weight_index])
    )
    return plan_mix(docs, weights, [MIX_BUDGET], MIX_MAX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the standard mix."""
    allocation = plan_standard_mix(read_table(spark, data_dir, "documents")).allocation(
        MIX_BUDGET
    )
    allocated_words = F.col("size") * F.col("copies")
    return allocation.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "source",
        "copies",
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read them back and return each one's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    return read_tokens(spark, output_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, and whether it passes the base rules and its group's thresholds."""
    return quality_rules.assess_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near-duplicates."""
    return jaccard_join(read_table(spark, data_dir, "documents")).members.select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated with benchmark text, and where the overlaps are."""
    docs_with_overlaps = with_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs_with_overlaps.selectExpr(
        "doc_id",
        "size(overlaps) > 0 AS contaminated",
        "size(overlaps) AS n_overlaps",
        "overlaps",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards of equal length, and return each one's shard and slot as read back."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark),
        NUM_SHARDS,
    )
    return sharded_docs.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_FRAMING_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier that uses good labels as positives. One of five folds is held out.

    A document is trusted if any label for its id is good, even if other labels conflict. This applies to all rows with
    that id. A null id is neither trusted nor held out. With no good labels, every text that has words scores 0.5.
    """
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(False),
    )
    docs = read_table(spark, data_dir, "documents")
    features_df = stage(
        docs.select(
            "doc_id",
            held_out.alias("held_out"),
            quality_classifier.features().alias("features"),
        )
    )
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", F.lit(True).alias("trusted"))
    )
    examples = join_salted(
        features_df.filter("NOT held_out"),
        trusted_ids.distinct(),
        ["doc_id"],
        F.spark_partition_id(),
        "left",
    )
    model = quality_classifier.fit(stage(examples.select("features", "trusted")))
    scored = features_df.select(
        "doc_id", "held_out", model.score(F.col("features")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of bytes and spans that duplicate earlier text, and a hash of the bytes kept."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return with_repeats_removed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
