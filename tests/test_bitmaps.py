"""Filtering by a large key set returns the same rows as a join, without shuffling the full table."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, values
from tests.support.long_history import PAIRS, with_long_history
from tests.support.plans import intermediate_frames, rows_shuffled
from tests.support.rows import booking, line, result, staged
from tieout import plans
from tieout.operators.pruning import KeySet, is_clustered
from tieout.operators.skew import BROADCAST_BYTES_SETTING
from tieout.sources.scratch import stage
from tieout.sources.tables import Tables
from tieout.transactions import PAIR_ID_COLUMNS


@pytest.mark.parametrize(
    ("step", "columns", "limit", "is_exact"),
    [
        (1, ["key"], 2_000, True),
        (2**52, ["key"], 2_000, False),
        (1, ["key", "text"], 2_000, False),
        (1, ["key"], -1, False),
    ],
)
def test_key_set_above_broadcast_limit_filters_exactly(
    spark, configure, step, columns, limit, is_exact
):
    configure(BROADCAST_BYTES_SETTING, limit)
    numbers = [None, -(2**63), 2**63 - 1, 0, *range(-600 * step, 600 * step, step)]
    all_rows = [(number, str(number)) for number in numbers]
    matching_rows = {*all_rows[1:3], *all_rows[3::3]}
    schema = "key bigint, text string"
    df, keys_df = (
        stage(spark.createDataFrame(data, schema))
        for data in (all_rows, [*matching_rows, *all_rows[:2]])
    )
    key_set = KeySet.of(keys_df, columns)
    assert key_set.bitmap.is_exact == is_exact
    assert_same_rows(
        values(key_set.within(df)), [row for row in all_rows if row in matching_rows]
    )
    assert_same_rows(
        values(key_set.outside(df)),
        [row for row in all_rows if row not in matching_rows],
    )


def test_sparse_ids_with_equal_low_bits_are_filtered_without_full_shuffle(
    spark, configure
):
    configure(BROADCAST_BYTES_SETTING, 4_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(50_000).select(F.shiftleft("id", 22).alias("key"))
    key_set = KeySet.of(df.filter("key % 101 = 0"), ["key"])
    assert (
        max(rows_shuffled(key_set.within(df)), rows_shuffled(key_set.outside(df)))
        < 5_000
    )


def test_is_clustered_requires_large_sorted_table(spark):
    df = spark.range(100_000, numPartitions=3).withColumn("mixed", F.xxhash64("id"))
    assert is_clustered(df, "id") and not is_clustered(df, "mixed")
    assert not is_clustered(df.filter("id < 50"), "id") and not is_clustered(
        df.filter("id < 0"), "id"
    )


def test_break_lifecycle_does_not_shuffle_settled_history(
    spark, tables_of, target, configure
):
    source = with_long_history(
        spark,
        tables_of,
        internal_transactions=[
            booking(1, "A", 1),
            booking(2, "B", 2),
            booking(3, "C", 3),
        ],
        external_transactions=[line(2, "B", 9)],
        reconciliation_results=[
            result(1, "UNMATCHED_INTERNAL", 1, None),
            result(2, "AMOUNT_MISMATCH", 2, 2),
        ],
        staged_external_transactions=staged(line(1, "A", 1), line(2, "B", 2)),
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    with intermediate_frames(type(source.results), intermediate_dfs := []):
        open_breaks_df = plans.break_lifecycle(spark, source, target)
    output = Tables(spark, target)
    assert values(open_breaks_df, *PAIR_ID_COLUMNS) == [(3, None)]
    assert sorted(
        values(output.results.filter("break_status = 'RESOLVED'"), *PAIR_ID_COLUMNS)
    ) == [(1, 1), (2, 2)]
    assert (output.bookings.count(), output.lines.count()) == (PAIRS + 3, PAIRS + 2)
    configure("spark.sql.adaptive.enabled", "false")
    assert sum(map(rows_shuffled, intermediate_dfs)) < PAIRS / 10
