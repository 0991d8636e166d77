from itertools import accumulate, product
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_same_rows, values
from tests.support.plans import plan_of
from tieout.operators.components import connected_components
from tieout.operators.groups import SkewAwareGroups, top_n_per_group
from tieout.operators.joins import join_aggregate, join_nullable_key
from tieout.operators.neighbours import join_neighbours
from tieout.operators.numbering import assign_ids, with_row_numbers
from tieout.operators.pruning import build_range_filter
from tieout.operators.sequential import walk_groups
from tieout.operators.similar_text import (
    find_nearest_within_two_edits,
    find_one_edit_links,
)
from tieout.operators.skew import BROADCAST_BYTES_SETTING, join_lookup, join_salted
from tieout.sources.scratch import stage


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which keys 0 and null each hold a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 100 END AS key"
    return spark.range(900, numPartitions=5).selectExpr(
        "id", key_expr, "(id * 37) % 11 AS value"
    )


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_only_frequent_keys_are_hot(skewed, tiny_tasks):
    by_key, by_id = SkewAwareGroups.of_each(skewed, [["key"], ["id"]])
    assert (len(by_key.hot), by_id.hot) == (2, ())


def test_running_values_and_totals_of_hot_groups(skewed, tiny_tasks):
    groups = SkewAwareGroups.of(skewed, ["key"])
    running = groups.with_running(
        skewed, ["value", "id"], {"so_far": F.col("value")}, {"before": F.col("id")}
    )
    expected = []
    for group in brute_force.group_by_key(
        skewed.collect(), lambda row: row.key
    ).values():
        group.sort(key=lambda row: (row.value, row.id))
        sums, previous_ids = accumulate(row.value for row in group), [
            None,
            *(row.id for row in group[:-1]),
        ]
        expected += [
            (*row, *window_values, len(group))
            for row, *window_values in zip(group, sums, previous_ids, strict=True)
        ]
    assert_same_rows(groups.with_totals(running, size=F.count("*")).collect(), expected)


def test_subgroup_totals_of_hot_groups(skewed, tiny_tasks):
    subgroups = SkewAwareGroups.of(skewed, ["key"]).split_by("value")
    sizes_df = subgroups.with_totals(skewed, size=F.count("*")).drop("id").distinct()
    assert_same_rows(
        sizes_df.collect(), skewed.groupBy("key", "value").count().collect()
    )


def test_hot_group_is_numbered_across_multiple_partitions(
    skewed, tiny_tasks, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = SkewAwareGroups.of(skewed, ["key"]).with_position(skewed, ["id"])
    partition_ids = {
        row.task
        for row in numbered.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    }
    assert len(partition_ids) >= 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, tiny_tasks, how):
    right = spark.range(60).selectExpr("id % 50 AS key", "id AS other")
    assert_same_rows(
        join_salted(skewed, right, ["key"], "id", how).collect(),
        skewed.join(right, "key", how).collect(),
    )


def test_lookup_join_broadcasts_when_small_and_salts_hot_keys_otherwise(
    spark, skewed, tiny_tasks, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    lookup = spark.range(50).toDF("key")
    assert "BroadcastHashJoin" in plan_of(join_lookup(skewed, lookup, ["key"], "id"))
    configure(BROADCAST_BYTES_SETTING, 100)
    joined = join_lookup(skewed, lookup, ["key"], "id").withColumn(
        "task", F.spark_partition_id()
    )
    assert "Broadcast" not in plan_of(joined)
    assert len({row.task for row in joined.collect() if row.key == 0}) >= 4


def test_lookup_join_skips_size_measurement_when_files_are_too_large(
    spark, skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 1_000)
    lookup = stage(spark.range(10_000).toDF("key"))
    assert "BroadcastHashJoin" in plan_of(
        join_lookup(skewed, lookup.filter("key < 5"), ["key"], "id")
    )
    with patch(
        "tieout.operators.skew.row_bytes",
        side_effect=AssertionError("the lookup was measured"),
    ):
        assert "Broadcast" not in plan_of(join_lookup(skewed, lookup, ["key"], "id"))


@pytest.mark.parametrize("count", [0, 1, 20, 3_000])
def test_range_filter_covers_all_values_with_few_false_positives(spark, count):
    ids_df = (
        spark.range(count)
        .selectExpr("pmod(xxhash64(id), 100000) - 50000 AS id")
        .distinct()
    )
    covered = set(
        values(spark.range(-60_000, 60_000).filter(build_range_filter(ids_df, "id")))
    )
    assert set(values(ids_df)) <= covered and len(covered) <= (
        2 * count if count < 100 else 100_000
    )


def test_aggregate_join_supports_aqe_skew_splitting(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined.selectExpr("sum(id + count)"), capsys)


def test_top_n_per_group_limits_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in get_final_plan(top_df, capsys)
    assert values(top_df.filter("key = 0"), "rank", "id") == [(1, 897), (2, 894)]


def test_null_join_key_does_not_match_on_its_salt_id(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 9)], "id long, key long")
    parent = spark.createDataFrame([(1, "one")], "key long, name string")
    assert sorted(values(join_nullable_key(df, parent, "key", "id"))) == [
        (1, None, None),
        (2, 1, "one"),
        (3, 9, None),
    ]


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive_and_ordered(spark, size):
    numbered = with_row_numbers(
        spark.range(size, numPartitions=7), [F.desc("id")], "number", start=10
    )
    assert values(numbered) == list(enumerate(reversed(range(size)), start=10))


def test_assigned_ids_do_not_collide_with_existing_ids(spark):
    df = spark.createDataFrame(
        [(None, "b"), (7, "c"), (None, "a")], "id long, name string"
    )
    assert sorted(values(assign_ids(df, "id", ["name"]))) == [
        (7, "c"),
        (8, "a"),
        (9, "b"),
    ]
    assert values(assign_ids(df.drop("id"), "id", ["name"])) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_join_neighbours_returns_preceding_and_following_rows(spark, tiny_tasks):
    positions = range(0, 100, 3)
    probes = spark.createDataFrame(
        [(key, pos) for key in "ab" for pos in (-1, 0, 50, 51, 200)],
        "key string, at int",
    )
    targets = spark.createDataFrame(
        [("a", pos) for pos in positions], "key string, at int"
    )
    expected = [
        (pos, neighbour)
        for pos in (-1, 0, 50, 51, 200)
        for neighbour in [n for n in positions if n <= pos][-2:]
        + [n for n in positions if n > pos][:2]
    ]
    assert_same_rows(
        values(join_neighbours(probes, targets, ["key"], ["at"], 2), "at", "target.at"),
        expected,
    )


def test_walk_groups_keeps_groups_intact_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    result_df = walk_groups(
        df,
        ["key"],
        [F.desc("id")],
        lambda group: [([r.id for r in group],)],
        "ids array<long>",
    )
    assert dict(values(result_df)) == {
        key: list(range(key, 100, 3))[::-1] for key in range(3)
    }


def test_connected_components_of_chain_star_and_cycle_graphs(spark, tiny_tasks):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(300, n) for n in range(200, 260)]
        + [(7, 7), (900, 900)]
    )
    edges += [(400 + n, 400 + (n + 1) % 5) for n in range(5)]
    expected = [
        (node, min(group))
        for group in brute_force.components(edges)
        if len(group) > 1
        for node in group
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "x long, y long")).collect(),
        expected,
    )


def random_texts(seed: int, count: int) -> set[str]:
    rng = Random(seed)
    return {"".join(rng.choices("ab😀é", k=rng.randint(1, 8))) for _ in range(count)}


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    texts = random_texts(1, 200)
    links = values(
        find_one_edit_links(
            spark.createDataFrame([(text,) for text in texts], "text string")
        )
    )
    all_links = [
        pair for pair in product(texts, texts) if brute_force.edit_distance(*pair) == 1
    ]
    assert sorted(map(sorted, brute_force.components(links))) == sorted(
        map(sorted, brute_force.components(all_links))
    )


def test_single_edit_is_found_at_any_position_in_long_text(spark):
    rng, expected, texts = Random(2), [], []
    for length, pos in [
        (20_000, 19_999),
        *product((63, 64, 128, 130), (0, 62, 63, 64, 65, 127, 128, 129, 130)),
    ]:
        for num_deleted, inserted in ((0, "X"), (1, "X"), (2, "XY")):
            text = "".join(rng.choices("abcdef", k=length))
            edited = text[:pos] + inserted + text[pos + num_deleted :]
            texts += [(text,), (edited,)]
            expected += [sorted((text, edited))] if len(inserted) == 1 else []
    links = values(find_one_edit_links(spark.createDataFrame(texts, "text string")))
    assert sorted(map(sorted, links)) == sorted(expected)


def test_finds_nearest_texts_within_two_edits_in_small_and_large_blocks(
    spark, tiny_tasks
):
    sizes = {"small": 3, "middling": 20, "crowded": 150}
    left = [
        (block, text)
        for block, size in sizes.items()
        for text in random_texts(size, 60) | {"ab" * 40}
    ]
    right = [
        (block, text)
        for block, size in sizes.items()
        for text in random_texts(-size - 1, size) | {"ba" * 40}
    ]
    candidates = [
        (block, left_text, right_text, distance)
        for (block, left_text), (_, right_text) in brute_force.pairs_by_key(
            left, right, lambda row: row[0]
        )
        if (distance := brute_force.edit_distance(left_text, right_text)) <= 2
    ]
    dfs = (
        spark.createDataFrame(side * 2, "block string, text string")
        for side in (left, right)
    )
    by_left = brute_force.group_by_key(candidates, lambda pair: pair[:2])
    nearest = [
        pair
        for pair in candidates
        if pair[3] == min(other[3] for other in by_left[pair[:2]])
    ]
    assert {pair[3] for pair in nearest if pair[0] == "crowded"} == {0, 1, 2}
    assert_same_rows(find_nearest_within_two_edits(*dfs, ["block"]).collect(), nearest)
