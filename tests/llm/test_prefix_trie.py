"""Compare the bitset-based trie with a reference dictionary of all prefixes. The chat turns are synthetic."""

from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import assert_same_rows, values
from tieout.llm.prefix_trie import build_trie
from tieout.llm.turn_bands import Bands
from tieout.sources.scratch import ScratchStore

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def create_turns_df(spark, conversations):
    return table(
        spark,
        (
            (conv_id, 2 * i, *turn)
            for conv_id, turns in conversations.items()
            for i, turn in enumerate(turns)
        ),
    )


@pytest.mark.parametrize("shard_size", [1, 7, 1024])
def test_trie_is_independent_of_shard_size(spark, no_broadcasts, shard_size):
    rng = Random(2)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "größer"), ("use", "rhi")]
    conversations = {
        conv_id: rng.choices(turns, [5, 2, 2, 1], k=rng.randrange(7))
        for conv_id in range(-20, 130)
    }
    conversations |= dict.fromkeys(range(0, 130, 3), turns[:3])
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_trie(
        create_turns_df(spark, conversations), ids_df, shard_size=shard_size
    )
    assert_same_rows(
        values(trie.with_end_digests(), *COLUMNS), plain.trie(conversations)
    )
    assert max(values(trie.ends.select(F.size("conv_ids")))) <= shard_size


def test_shared_prefixes_match_pairwise_comparison(spark, no_broadcasts):
    rng = Random(5)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "")]
    conversations = {
        conv_id: rng.choices(turns, [5, 2, 1], k=rng.randrange(7))
        for conv_id in range(-5, 90)
    }
    expected = []
    for conv_id, conv_turns in conversations.items():
        earlier = {
            other_id: other_turns
            for other_id, other_turns in conversations.items()
            if other_id < conv_id
        }
        prefix_len = max(
            (
                len(commonprefix([conv_turns, other_turns]))
                for other_turns in earlier.values()
            ),
            default=0,
        )
        first_match_id = min(
            (
                other_id
                for other_id, other_turns in earlier.items()
                if prefix_len and other_turns[:prefix_len] == conv_turns[:prefix_len]
            ),
            default=None,
        )
        is_proper_prefix = any(
            other_turns != conv_turns and other_turns[: len(conv_turns)] == conv_turns
            for other_turns in conversations.values()
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                prefix_len,
                first_match_id,
                is_proper_prefix or conv_turns in earlier.values(),
            )
        )
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_trie(
        create_turns_df(spark, conversations), ids_df, shard_size=7, band_height=4
    )
    assert_same_rows(trie.by_conversation().collect(), expected)


def test_handles_very_long_conversation(spark):
    turns = [("user", "again")] * 3_000
    nodes_df = build_trie(create_turns_df(spark, {1: turns, 2: turns[:2_000]})).nodes
    assert nodes_df.count() == 3_001
    assert values(nodes_df.filter("depth = 0"), *COLUMNS[:-1]) == [
        (1, 0, None, 2, 1, 1, 10_000)
    ]


@pytest.mark.parametrize(("band_height", "shard_size"), [(1, 1024), (3, 7)])
def test_trie_is_independent_of_band_height(
    spark, no_broadcasts, band_height, shard_size
):
    rng = Random(3)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "")]
    conversations = {
        conv_id: rng.choices(turns, [8, 2, 1], k=rng.randrange(11))
        for conv_id in range(-10, 90)
    }
    conversations |= {
        40: turns[:1] * 300,
        41: turns[:1] * 30,
        42: [turns[1], *turns[:1] * 29],
    }
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_trie(
        create_turns_df(spark, conversations),
        ids_df,
        shard_size=shard_size,
        band_height=band_height,
    )
    assert_same_rows(
        values(trie.with_end_digests(), *COLUMNS), plain.trie(conversations)
    )


def test_skewed_conversation_is_split_into_bands_when_all_turns_tie(spark, tiny_tasks):
    turns_df = spark.range(200).selectExpr(
        "if(id < 120, 7, id) AS conv_id", "int(NULL) AS turn", "binary('x') AS digest"
    )
    scratch = ScratchStore(spark)
    bands = Bands.cut(scratch.stage(turns_df), 50, scratch)
    band_sizes_df = (
        bands.rows.filter("conv_id = 7").groupBy("band").agg(F.count("digest"))
    )
    assert sorted(values(band_sizes_df)) == [(0, 50), (1, 50), (2, 20)]
    before, after = zip(
        *values(bands.borders.orderBy("band"), "before", "after"), strict=True
    )
    assert before == (b"", *after[:2]) and after[0] != after[1] and after[2] is None


def test_nodes_support_turn_text_and_custom_size(spark):
    turns_df = create_turns_df(
        spark, {4: [("user", "a b c"), ("assistant", "d")], 5: [("user", "a b c")]}
    )
    trie = build_trie(turns_df, size=F.size(F.split("text", " ")))
    assert values(
        trie.with_turns(turns_df).orderBy("depth"), "role", "text", "saved_tokens"
    ) == [
        (None, None, 3),
        ("user", "a b c", 3),
        ("assistant", "d", 0),
    ]
    assert sorted(values(trie.ends, "depth", "conv_ids")) == [(1, [5]), (2, [4])]


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "x" * 500_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", long_text),
        (2, 1, "a", long_text),
    ]
    rows += [(3, 0, None, ""), (3, 1, "a", long_text + "y"), (None, 0, "a", "lost")]
    empty_turn = ("", "")
    expected = {
        1: [empty_turn, ("a", long_text)],
        2: [empty_turn, ("a", long_text), ("a", long_text)],
        3: [empty_turn, ("a", long_text + "y")],
    }
    trie = build_trie(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(values(trie.with_end_digests(), *COLUMNS), plain.trie(expected))

    tied_turns_df = table(
        spark,
        [
            (1, 0, "a", "one"),
            (1, 0, "a", "two"),
            (2, 0, "a", "two"),
            (2, 0, "a", "one"),
        ],
    )
    assert values(build_trie(tied_turns_df).nodes, "n_convs") == [2, 2, 2]
    assert build_trie(table(spark, [])).with_end_digests().collect() == []
