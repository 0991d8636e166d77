"""Reports on duplicate transactions: those entered more than once under different ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.frames import find_duplicate_keys
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.skew import join_lookup
from tieout.schema import BOOKINGS, LINES
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, open_tables
from tieout.transactions import (
    DUPLICATE_KEY,
    EXACT_KEY,
    IS_BOOKING,
    get_all_transactions,
)

# Key columns used to detect duplicate bookings and duplicate statement lines.
_MOVEMENT_COLUMNS = ("transaction_type", "direction", "currency_code", "amount")
_BOOKING_IDENTIFIERS = (
    "fund_id",
    "account_id",
    "transaction_reference",
    "matching_reference",
)
_LINE_IDENTIFIERS = (
    "account_id",
    "external_reference",
    "matching_reference",
    "statement_reference",
)
BOOKING_DUPLICATE_KEY = (*_BOOKING_IDENTIFIERS, *_MOVEMENT_COLUMNS, "settlement_date")
LINE_DUPLICATE_KEY = (*_LINE_IDENTIFIERS, *_MOVEMENT_COLUMNS, "value_date")

_ID_RANGE_BITS = 16


def duplicate_internal_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return groups of duplicate bookings with all their ids, largest group first."""
    groups = find_duplicate_groups(
        open_tables(spark, source).bookings, BOOKING_DUPLICATE_KEY, BOOKINGS.key
    )
    return groups.orderBy(
        F.desc("duplicate_count"), "transaction_reference", *BOOKING_DUPLICATE_KEY
    )


def duplicate_external_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return groups of duplicate lines within a statement with all their ids, largest group first."""
    groups = find_duplicate_groups(
        open_tables(spark, source).lines, LINE_DUPLICATE_KEY, LINES.key
    )
    return groups.orderBy(
        F.desc("duplicate_count"), "external_reference", *LINE_DUPLICATE_KEY
    )


def duplicate_review(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each duplicate booking and statement line as ORIGINAL, CONFIRMED or SURPLUS.

    Returns one row per group member, regardless of group size. The lowest id is the ORIGINAL and serves as the
    group id. A later copy is CONFIRMED if the other side has at least `copy_no` exact matches, otherwise SURPLUS.
    """
    transactions = get_all_transactions(open_tables(spark, source)).select(
        "transaction_id", *DUPLICATE_KEY
    )
    verdict_sql = "if(copy_no = 1, 'ORIGINAL', if(copy_no <= counterpart_count, 'CONFIRMED', 'SURPLUS'))"
    duplicates = SkewAwareGroups.of(transactions, EXACT_KEY).separately(
        transactions, _number_duplicates
    )
    return duplicates.selectExpr(
        "side",
        "transaction_id",
        "group_id",
        "account_id",
        "currency_code",
        "amount",
        "duplicate_count",
        "copy_no",
        "counterpart_count",
        f"{verdict_sql} AS verdict",
    )


def _number_duplicates(transactions: DataFrame, alike: SkewAwareGroups) -> DataFrame:
    """Number the rows in each duplicate group and count their exact matches on the other side.

    Duplicates share the exact-match key, so each duplicate group is a subset of an `alike` group, which spans
    both sides.
    """
    counts_df = alike.with_totals(
        transactions, alike=F.count("*"), bookings=F.expr(f"count_if({IS_BOOKING})")
    )
    same_side_count = F.expr(f"if({IS_BOOKING}, bookings, alike - bookings)")
    counterpart_count = F.when(is_blank("matching_reference"), 0).otherwise(
        F.col("alike") - same_side_count
    )
    candidates = counts_df.filter(same_side_count > 1).withColumn(
        "counterpart_count", counterpart_count
    )

    (subgroups,) = alike.finer(transactions, [DUPLICATE_KEY])
    totals_df = subgroups.with_totals(
        subgroups.prepare(candidates),
        duplicate_count=F.count("*"),
        group_id=F.min("transaction_id"),
    )
    return subgroups.with_position(
        subgroups.prepare(totals_df.filter("duplicate_count > 1")),
        ["transaction_id"],
        "copy_no",
    )


def find_duplicate_groups(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return each duplicate key with its row count and its ids in ascending order.

    The id list is a single string, which Spark limits to 2 GB; `duplicate_review` has no such limit. It is built
    from chunks that are sorted and formatted in parallel, so the final task holds no more than the output string.
    """
    hashed_df = df.withColumn("fingerprint", F.xxhash64(*key_columns))
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed_df, ["fingerprint"]).select("fingerprint")
    )
    candidates = join_lookup(
        hashed_df, duplicate_hashes, ["fingerprint"], id_column, "left_semi"
    )
    id_chunks = candidates.groupBy(
        *key_columns, F.shiftright(id_column, _ID_RANGE_BITS).alias("id_range")
    ).agg(
        F.count("*").alias("size"),
        F.expr(
            f"array_join(CAST(sort_array(collect_list({id_column})) AS array<string>), ', ') AS ids"
        ),
    )
    groups = id_chunks.groupBy(*key_columns).agg(
        F.sum("size").alias("duplicate_count"),
        F.expr(
            f"array_join(sort_array(collect_list(struct(id_range, ids))).ids, ', ') AS {id_column}s"
        ),
    )
    return groups.filter("duplicate_count > 1")
