"""Shuffle a corpus into equal-sized shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation of the corpus, and the shards are
consecutive ranges of it. Each task handles a few adjacent buckets, so its load does not grow with the corpus, and it
writes one contiguous range instead of a small file in every shard.

Only DataFrame functions are used, and nothing depends on input row order, so a retried task assigns every record the
same position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tieout.llm.corpus import wrap_rows_in_struct, bind_once
from tieout.session import (
    freeing_shuffles,
    get_shuffle_partitions,
    get_max_task_rows,
    compute_partition_count,
)
from tieout.sources.scratch import ScratchStore, stage

# Estimated memory per record, excluding its text values. This also bounds the number of records in a bucket.
_RECORD_OVERHEAD_BYTES = 256
_BUCKETS_PER_TASK = 8
_BUCKETS_PER_BLOCK = 4096
_BUCKET_IN_TASK = ["task", "bucket"]


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Add each row's zero-based `shard` and its zero-based, contiguous `slot`. Shard sizes differ by at most one row.

    The assignment depends only on the row contents and the arguments, not on partitioning or the cluster.

    Nulls and empty strings are ordinary values, and a text larger than a bucket is never split. Duplicate rows are
    all kept and assigned independently, at the cost of one extra shuffle. With fewer rows than shards, some shards
    are empty, and empty input produces empty output. All columns pass through regardless of name, except that
    existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive.")
    records_df = _build_hashed_records(rows.drop("shard", "slot"))
    with ScratchStore(rows.sparkSession) as scratch:
        digest_counts_df = scratch.stage(
            records_df.groupBy("digest", "bytes").agg(F.count("*").alias("copies"))
        )
        totals = digest_counts_df.agg(
            F.sum("copies"), F.expr("sum(bytes * copies)"), F.max("copies")
        ).first()
        row_count, total_bytes, max_copies = (total or 0 for total in totals)
        buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
        bucket = _as_non_nullable(
            F.pmod(F.xxhash64(F.lit(seed), "digest", "copy"), F.lit(buckets))
        )
        bucket_sizes_df = stage(
            _explode_copies(digest_counts_df, max_copies)
            .groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("size"))
        )

    if max_copies > 1:
        records_df = records_df.groupBy("digest").agg(
            F.first("row").alias("row"), F.count("*").alias("copies")
        )
    bucket_window = Window.partitionBy(*_BUCKET_IN_TASK).orderBy(
        "digest.high", "digest.low", "copy"
    )
    bucketed_df = _repartition_by_bucket_range(
        _explode_copies(records_df, max_copies).withColumn("bucket", bucket), buckets
    )
    numbered_df = bucketed_df.select(
        *_BUCKET_IN_TASK,
        "row",
        (F.row_number().over(bucket_window) - 1).alias("number"),
    )

    permutation = fisher_yates(
        F.col("size").cast("int"), F.xxhash64(F.lit(seed), "bucket")
    )
    permutations_df = _repartition_by_bucket_range(
        _with_bucket_offsets(bucket_sizes_df), buckets
    ).select(*_BUCKET_IN_TASK, "start", permutation.alias("places"))
    # The total size of the permutations grows with the corpus, so they must not be broadcast.
    joined_df = numbered_df.join(permutations_df.hint("merge"), _BUCKET_IN_TASK)
    positioned_df = joined_df.selectExpr("row", "start + places[number] AS position")
    sharded_df = positioned_df.withColumn(
        "shard", F.expr(f"CAST(position * {num_shards} DIV {max(row_count, 1)} AS int)")
    )
    slot = F.expr(
        f"position - (shard * {row_count}L + {num_shards - 1}) DIV {num_shards}"
    )
    return sharded_df.select("row.*", "shard", slot.alias("slot")).sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(
    rows: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new folder as Parquet, and return it read back from there.

    Each shard is a `shard=<n>` partition directory, and each of its files is sorted by `slot`.
    """
    sharded_df = shuffle_into_shards(rows, num_shards, seed, bucket_bytes)
    with freeing_shuffles(rows.sparkSession):
        sharded_df.write.partitionBy("shard").parquet(folder)
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return the final positions of `size` items after swapping each position i = 0, 1, ... with a random one up to i.

    Spark arrays are immutable, so every swap would copy the array. The same result is computed in O(n log n) by
    pointer jumping instead. Step i creates two placements: item i at the chosen position, and the displaced item at
    position i. When a later step k chooses a placement's position, its item moves to the second placement of step k.
    """
    steps = F.sequence(F.lit(0), size - 1)

    def make_placement(position: Column, step: Column, number: Column) -> Column:
        return F.struct(
            position.cast("int").alias("place"),
            step.alias("step"),
            number.alias("number"),
        )

    def link_placements(sorted_placements: Column) -> Column:
        def link_to_successor(current: Column, index: Column) -> Column:
            next_placement = F.get(sorted_placements, index + 1)
            successor = F.when(
                next_placement["place"] == current["place"],
                size + next_placement["step"],
            ).otherwise(current["number"])
            return F.struct(
                current["number"].alias("number"),
                successor.alias("follows"),
                current["place"].alias("place"),
            )

        return F.sort_array(F.transform(sorted_placements, link_to_successor))

    def resolve_final_positions(links: Column) -> Column:
        doubling_rounds = F.sequence(F.lit(0), F.ceil(F.log2(size)).cast("int"))
        final_placements = F.aggregate(
            doubling_rounds,
            links["follows"],
            lambda pointers, _: F.transform(pointers, lambda target: pointers[target]),
        )
        return F.transform(
            F.slice(final_placements, 1, size), lambda number: links[number]["place"]
        )

    initial_placements = F.transform(
        steps,
        lambda step: make_placement(
            F.pmod(F.xxhash64(seed, step), step + 1), step, step
        ),
    )
    displaced_placements = F.transform(
        steps, lambda step: make_placement(step, step, size + step)
    )
    return bind_once(
        bind_once(
            F.sort_array(F.concat(initial_placements, displaced_placements)),
            link_placements,
        ),
        resolve_final_positions,
    )


def _build_hashed_records(rows: DataFrame) -> DataFrame:
    """Return each `row` with a 128-bit `digest` of all its values and its estimated size in `bytes`."""
    hash_inputs = []
    estimated_bytes = F.lit(_RECORD_OVERHEAD_BYTES).cast("long")
    for field in rows.schema:
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        value = (
            F.to_json(F.col("row")[field.name])
            if is_nested
            else F.col("row")[field.name]
        )
        # xxhash64 skips nulls, so hash a null flag for each column as well.
        hash_inputs += [value.isNull(), value]
        if is_nested or isinstance(field.dataType, StringType | BinaryType):
            estimated_bytes += F.coalesce(F.octet_length(value), F.lit(0))
    digest = F.struct(
        F.xxhash64(F.lit(0), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )
    return wrap_rows_in_struct(rows).withColumns(
        {"digest": digest, "bytes": estimated_bytes}
    )


def _explode_copies(counts_df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each row into `copies` rows, numbered by `copy`. Very large counts are spread across tasks."""
    if max_copies <= 1:
        return counts_df.withColumn("copy", F.lit(0).cast("long"))
    chunk_size = get_max_task_rows(counts_df.sparkSession)
    chunks_df = counts_df.withColumn(
        "run", F.expr(f"explode(sequence(0L, copies - 1, {chunk_size}L))")
    )
    if max_copies > chunk_size:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(counts_df.sparkSession), "digest", "run"
        )
    return chunks_df.withColumn(
        "copy", F.expr(f"explode(sequence(run, least(run + {chunk_size}, copies) - 1))")
    )


def _repartition_by_bucket_range(rows: DataFrame, buckets: int) -> DataFrame:
    """Partition rows by `bucket` range, numbered as `task`. A larger corpus gets more tasks, not larger ones."""
    num_tasks = min(
        buckets, compute_partition_count(rows.sparkSession, buckets, _BUCKETS_PER_TASK)
    )
    task_id = _as_non_nullable(
        F.expr(f"CAST(bucket * {num_tasks} DIV {buckets} AS int)")
    )
    return rows.withColumn("task", task_id).repartitionById(num_tasks, "task")


def _as_non_nullable(number: Column) -> Column:
    """Make a join key non-nullable, so Catalyst does not add a null filter that would rehash every record."""
    return F.coalesce(number, F.lit(0))


def _with_bucket_offsets(bucket_sizes_df: DataFrame) -> DataFrame:
    """Add the number of records before each bucket as `start`, using prefix sums within and across bucket blocks."""
    buckets_df = bucket_sizes_df.withColumn(
        "block", F.expr(f"bucket DIV {_BUCKETS_PER_BLOCK}")
    )
    block_sizes_df = buckets_df.groupBy("block").agg(F.sum("size").alias("size"))
    block_offset = F.sum("size").over(Window.orderBy("block")) - F.col("size")
    offset_in_block = F.sum("size").over(
        Window.partitionBy("block").orderBy("bucket")
    ) - F.col("size")
    joined_df = buckets_df.join(
        block_sizes_df.select("block", block_offset.alias("start")), "block"
    )
    return joined_df.withColumn("start", F.col("start") + offset_in_block)
