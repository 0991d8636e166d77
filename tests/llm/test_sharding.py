"""Test that the external shuffle applies an exact Fisher-Yates permutation, balances shards and preserves all rows."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_passed_through,
    assert_no_python_udfs,
    documents,
    edge_case_rows,
)
from tests.support.compare import assert_same_rows, values
from tests.support.plans import plan_of
from tieout.llm import queries, sharding
from tieout.llm.corpus import read_table
from tieout.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_shards_balanced_and_contiguous(
    positions: list[tuple], num_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_permutation_matches_sequential_fisher_yates(spark):
    sizes_df = spark.range(1, 200).selectExpr(
        "id AS seed", "CAST(if(id % 50 = 0, 40 * id, id) AS int) AS size"
    )
    swap_indices_expr = F.expr(
        "transform(sequence(0, size - 1), step -> pmod(xxhash64(seed, step), step + 1))"
    )
    for swap_indices, positions in sizes_df.select(
        swap_indices_expr, fisher_yates(F.col("size"), F.col("seed"))
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(range(len(items)))


def test_row_order_matches_reference_two_pass_shuffle(spark):
    docs = spark.range(500).selectExpr("id AS doc_id")
    seed = 3
    num_shards = 6
    digest_exprs = [f"xxhash64({salt}, false, doc_id)" for salt in (0, 1)]
    bucketed_rows = values(
        docs.selectExpr(
            f"pmod(xxhash64({seed}, {', '.join(digest_exprs)}, 0L), {num_shards})",
            *digest_exprs,
            "doc_id",
        )
    )
    swap_indices_expr = f"transform(sequence(0, 499), step -> pmod(xxhash64(xxhash64({seed}, id), step), step + 1))"
    expected_order = []
    for bucket, swap_indices in enumerate(
        values(spark.range(num_shards).selectExpr(swap_indices_expr))
    ):
        items = [
            doc_id
            for row_bucket, *_, doc_id in sorted(bucketed_rows)
            if row_bucket == bucket
        ]
        for i in range(len(items)):
            items[i], items[swap_indices[i]] = items[swap_indices[i]], items[i]
        expected_order += items
    assert (
        values(
            shuffle_into_shards(docs, num_shards, seed).orderBy("shard", "slot"),
            "doc_id",
        )
        == expected_order
    )


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts_df = (
        spark.range(24_000).groupBy(fisher_yates(F.lit(4), F.col("id"))).count()
    )
    counts = values(permutation_counts_df, "count")
    assert len(counts) == 24 and 880 < min(counts) and max(counts) < 1_120


def test_shard_assignment_depends_on_seed_but_not_partitioning(
    spark, steps, monkeypatch
):
    # Use thousands of tiny buckets to span several blocks, but pack more into each task to keep the task count low.
    monkeypatch.setattr(sharding, "_BUCKETS_PER_TASK", 500)
    docs = documents(spark, ((doc_id, f"text {doc_id}") for doc_id in range(10_003)))

    def collect_assignments(df, seed):
        sharded_df = shuffle_into_shards(df, 7, seed, bucket_bytes=500)
        assert_no_python_udfs([sharded_df, *steps])
        return sorted(values(sharded_df, "shard", "slot", "doc_id"))

    baseline = collect_assignments(docs, 1)
    assert (
        baseline
        == collect_assignments(docs.repartition(5), 1)
        != collect_assignments(docs, 2)
    )
    assert_shards_balanced_and_contiguous([row[:2] for row in baseline], 7)
    assert sorted(doc_id for *_, doc_id in baseline) == list(range(10_003))
    assert 4_500 < sum(doc_id for *_, doc_id in baseline[:1_000]) / 1_000 < 5_500


def test_task_count_scales_with_corpus_and_each_task_writes_contiguous_slots(
    spark, target
):
    docs = documents(spark, ((doc_id, "x" * 739) for doc_id in range(16_000)))
    sharded_df = shuffle_into_shards(docs, 3, bucket_bytes=100_000)
    rows_per_task = Counter(
        values(sharded_df.select(F.spark_partition_id().alias("task")), "task")
    )
    assert len(rows_per_task) == 20 and max(rows_per_task.values()) < 900
    assert plan_of(sharded_df).count("Exchange shufflepartitionidpassthrough") == 2
    assert "Exchange hashpartitioning(task" not in plan_of(sharded_df)

    write_shards(docs, target, 3, bucket_bytes=100_000)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in Path(target).glob("shard=*/*.parquet")
    ]
    assert len(slots_per_file) <= 22 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_duplicate_rows_are_distributed_across_all_shards(spark, tiny_tasks):
    rows = [(0, "the same")] * 400 + [(doc_id, "another") for doc_id in range(1, 801)]
    assignments = values(
        shuffle_into_shards(documents(spark, rows), 4), "shard", "slot", "doc_id"
    )
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 4)
    duplicates_per_shard = Counter(
        shard for shard, _, doc_id in assignments if doc_id == 0
    )
    assert (
        duplicates_per_shard.total() == 400
        and min(duplicates_per_shard[shard] for shard in range(4)) > 70
    )


def test_rows_differing_only_in_null_position_are_not_duplicates(spark):
    rows = [
        ("a", None, ["b", None], {"k": 1}),
        (None, "a", ["b", None], {"k": 1}),
        ("a", None, [None, "b"], {"k": 1}),
    ]
    df = spark.createDataFrame(
        rows * 2, "one string, other string, items array<string>, tags map<string, int>"
    )
    actual = values(shuffle_into_shards(df, 2), *df.columns)
    assert sorted(actual, key=str) == sorted(rows * 2, key=str)


def test_edge_case_rows_are_written_in_slot_order(odd_docs, no_docs, target):
    written_df = write_shards(
        odd_docs.selectExpr("*", "'stale' AS shard"), target, 3, bucket_bytes=50_000
    )
    assert_same_rows(
        values(written_df, "doc_id", "text", "lang", "source"), edge_case_rows()
    )
    assert_shards_balanced_and_contiguous(values(written_df, "shard", "slot"), 3)
    assert_columns_passed_through(written_df)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in Path(target).glob("shard=*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)
    assert_shards_balanced_and_contiguous(
        values(shuffle_into_shards(odd_docs, 40), "shard", "slot"), 40
    )
    assert write_shards(no_docs, f"{target}-empty", 3).collect() == []


def test_sample_data_shards_are_balanced_and_preserve_rows(spark, sample):
    sharded_df = queries.shuffled_shards(spark, sample)
    assert [dtype for _, dtype in sharded_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert_shards_balanced_and_contiguous(values(sharded_df, "shard", "slot"), 40)
    expected_df = read_table(spark, sample, "documents").selectExpr(
        "doc_id", "octet_length(text) + 16", "crc32(text)"
    )
    assert_same_rows(
        values(sharded_df, "doc_id", "size", "text_crc32"), expected_df.collect()
    )
