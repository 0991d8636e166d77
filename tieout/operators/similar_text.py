"""Exact edit-distance joins that avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.frames import union_all
from tieout.operators.groups import SkewAwareGroups
from tieout.session import get_shuffle_partitions
from tieout.sources.scratch import materialize, stage

_SEGMENT_LENGTH = 64
_MAX_EDIT_DISTANCE = 2


def find_one_edit_links(texts_df: DataFrame) -> DataFrame:
    """Return edges connecting all `text` values that are one edit apart. Texts must not contain `*`.

    Wildcard patterns replace one character with `*` or insert `*` at one position. Two texts are one edit apart if
    and only if they share a pattern, so linking each to its pattern's first text preserves the connected components.
    A pattern matches at most one text per character of the alphabet.
    """
    # Fix the partition count, since Spark would size partitions by the input and not by the exploded patterns.
    distinct_df = texts_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "text"
    ).distinct()
    texts_df = materialize(
        distinct_df.select(F.monotonically_increasing_id().alias("text_id"), "text")
    )
    pattern_window = Window.partitionBy(
        F.xxhash64("pattern", "context"), "pattern", "context"
    )
    id_edges_df = _generate_wildcard_patterns(texts_df).select(
        "text_id", F.min("text_id").over(pattern_window).alias("first_id")
    )
    text_edges_df = (
        id_edges_df.filter("text_id <> first_id")
        .join(texts_df, "text_id")
        .join(texts_df.toDF("first_id", "first"), "first_id")
    )
    return text_edges_df.select("text", "first")


def find_nearest_within_two_edits(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Pair each distinct `left_text` with every `right_text` in its block at the minimum `edit_distance`, up to two.

    Both inputs have the blocking keys and `text`. Texts n edits apart become equal after deleting up to n characters
    from each, so large blocks only compare texts that share a deletion variant. Serial numbers have hundreds of
    neighbours at distance two, so each distance is tried only for texts with no closer match.
    If a block has fewer candidates than a text has variants, they are compared directly, which is cheaper.
    """
    combined_df = left.selectExpr(*block_keys, "text", "false AS is_right").union(
        right.selectExpr(*block_keys, "text", "true")
    )
    blocks = SkewAwareGroups.of(combined_df, block_keys)
    counted_df = blocks.with_totals(
        blocks.prepare(combined_df.distinct()), offered=F.count_if("is_right")
    )
    # A checkpoint would retain Spark's size estimates, which each of the joins below multiplies.
    texts_df = stage(
        counted_df.filter("offered > 0").withColumn(
            "text_id", F.monotonically_increasing_id()
        )
    )
    left_df = texts_df.filter("NOT is_right").withColumnsRenamed(
        {"text": "left_text", "text_id": "left_id"}
    )
    right_df = texts_df.filter("is_right").withColumnsRenamed(
        {"text": "right_text", "text_id": "right_id"}
    )

    def filter_by_distance(pairs_df: DataFrame, max_edits: int) -> DataFrame:
        distance = F.levenshtein("left_text", "right_text", threshold=max_edits).alias(
            "edit_distance"
        )
        return pairs_df.select(
            "left_id", *block_keys, "left_text", "right_text", distance
        ).filter("edit_distance >= 0")

    is_large_block = F.col("offered") > _variant_count(F.length("left_text"))
    direct_matches_df = filter_by_distance(
        left_df.filter(~is_large_block).join(right_df, list(block_keys)),
        _MAX_EDIT_DISTANCE,
    )
    rank = F.rank().over(Window.partitionBy("left_id").orderBy("edit_distance"))
    match_dfs = [
        direct_matches_df.withColumn("rank", rank).filter("rank = 1").drop("rank")
    ]

    unmatched_df = left_df.filter(is_large_block)
    # A right text can match a left text that is up to two characters shorter.
    right_df = right_df.filter(
        F.col("offered")
        > _variant_count(F.greatest(F.length("right_text") - 2, F.lit(0)))
    )
    for max_edits in range(_MAX_EDIT_DISTANCE + 1):
        if unmatched_df.isEmpty():
            break
        match_dfs.append(
            stage(
                filter_by_distance(
                    _join_on_shared_variant(
                        unmatched_df, right_df, block_keys, max_edits
                    ),
                    max_edits,
                )
            )
        )
        unmatched_df = unmatched_df.join(
            match_dfs[-1].select("left_id"), "left_id", "left_anti"
        )
    return union_all(match_dfs).drop("left_id")


def _generate_wildcard_patterns(texts_df: DataFrame) -> DataFrame:
    """Generate each text's wildcard patterns, keeping only the segment with the wildcard to bound their length.

    `context` is a hash of the rest of the text. The wildcard replaces `width` characters: 1, or 0 for an insertion.
    """
    context_expr = f"concat(left(text, start), '*', substr(text, start + {_SEGMENT_LENGTH} + width))"
    return (
        texts_df.selectExpr(
            "*", f"explode(sequence(0, length(text), {_SEGMENT_LENGTH})) AS start"
        )
        .selectExpr("*", "explode(array(0, 1)) AS width")
        .selectExpr(
            "text_id",
            "width",
            f"substr(text, start + 1, {_SEGMENT_LENGTH} - 1 + width) AS stretch",
            f"sha2(nullif({context_expr}, '*'), 256) AS context",
        )
        .filter("length(stretch) >= width")
        .selectExpr("*", "explode(sequence(1, length(stretch) - width + 1)) AS place")
        .selectExpr(
            "text_id", "context", "overlay(stretch, '*', place, width) AS pattern"
        )
    )


def _variant_count(length: Column) -> Column:
    return 1 + (length + 1) / 2 * length


def _join_on_shared_variant(
    left_df: DataFrame,
    right_df: DataFrame,
    block_keys: Sequence[str],
    max_deletions: int,
) -> DataFrame:
    left_variants_df = _generate_deletion_variants(
        left_df, block_keys, "left", max_deletions
    )
    right_variants_df = _generate_deletion_variants(
        right_df, block_keys, "right", max_deletions
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so an automatic broadcast is unsafe.
    id_pairs_df = (
        left_variants_df.join(right_variants_df.hint("merge"), "variant")
        .drop("variant")
        .distinct()
    )
    return id_pairs_df.join(left_df, "left_id").join(
        right_df, ["right_id", *block_keys]
    )


def _generate_deletion_variants(
    texts_df: DataFrame, block_keys: Sequence[str], side: str, max_deletions: int
) -> DataFrame:
    """Return each text id with a hash per distinct variant of up to `max_deletions` deletions. Position 0 is a no-op."""
    text_col = f"{side}_text"
    first_positions = (
        f"sequence(0, length({text_col}))" if max_deletions >= 1 else "array(0)"
    )
    second_positions = (
        "sequence(0, greatest(j - 1, 0))" if max_deletions >= 2 else "array(0)"
    )
    first_deletions = f"transform({first_positions}, j -> if(j = 0, {text_col}, overlay({text_col}, '', j, 1)))"
    second_deletion_hash = (
        "xxhash64(block_hash, if(i = 0, rest, overlay(rest, '', i, 1)))"
    )
    variants = f"transform({first_deletions}, (rest, j) -> transform({second_positions}, i -> {second_deletion_hash}))"
    return (
        texts_df.repartition(
            get_shuffle_partitions(texts_df.sparkSession), f"{side}_id"
        )
        .withColumn("block_hash", F.xxhash64(*block_keys))
        .selectExpr(
            f"{side}_id", f"explode(array_distinct(flatten({variants}))) AS variant"
        )
    )
