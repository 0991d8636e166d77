"""Data quality checks for statements: duplicate file imports and outlier amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.groups import SkewAwareGroups
from tieout.operators.joins import join_aggregate
from tieout.operators.medians import with_median
from tieout.schema import LINES
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, open_tables

_STATEMENT_KEY = ("account_id", "statement_reference")
_CONTENT_COLUMNS = (
    "amount",
    "external_reference",
    "transaction_type",
    "direction",
    "currency_code",
    "value_date",
)
_ITEM_KEY = (*_CONTENT_COLUMNS, "account_id")


def repeated_statement_imports(spark: SparkSession, source: Source) -> DataFrame:
    """Find statements re-imported under a different name, which the line-level duplicate rule cannot detect.

    Returns each pair of statements in an account that share at least two distinct items and have a Jaccard
    similarity of at least 0.5.
    """
    shared_items = _find_shared_items(open_tables(spark, source).lines)
    first_items, second_items = (
        shared_items.selectExpr(
            *_ITEM_KEY,
            f"statement_reference AS {prefix}_statement",
            f"item_count AS {prefix}_item_count",
        )
        for prefix in ("first", "second")
    )
    union_size = "first_item_count + second_item_count - shared_item_count"
    return (
        first_items.join(
            _find_duplicate_candidates(shared_items), ["account_id", "first_statement"]
        )
        .join(second_items, [*_ITEM_KEY, "second_statement"])
        .groupBy(
            "account_id",
            "first_statement",
            "second_statement",
            "first_item_count",
            "second_item_count",
        )
        .agg(F.count("*").alias("shared_item_count"))
        .filter(f"shared_item_count >= 2 AND 2 * shared_item_count >= {union_size}")
        .withColumn("overlap", F.expr(f"shared_item_count / ({union_size})"))
    )


def unusual_statement_amounts(
    spark: SparkSession, source: Source, min_lines: int = 10, deviations: int = 10
) -> DataFrame:
    """Find lines with unusually high amounts for their account, currency and type, such as data entry errors.

    A line is an outlier if it exceeds its group's exact median by more than `deviations` times the median absolute
    deviation (MAD). Both statistics are robust to outliers. Groups with fewer than `min_lines` lines are skipped.
    """
    group_key = ["account_id", "currency_code", "transaction_type"]
    lines = open_tables(spark, source).lines.select(LINES.key, *group_key, "amount")

    def with_median_and_mad(df: DataFrame, groups: SkewAwareGroups) -> DataFrame:
        eligible = groups.with_totals(df, line_count=F.count("*")).filter(
            F.col("line_count") >= min_lines
        )
        with_stats = with_median(
            eligible, groups, "amount", LINES.key, "line_count", "median_amount"
        )
        with_stats = with_stats.withColumn(
            "deviation", F.expr("abs(amount - median_amount)")
        )
        return with_median(
            with_stats, groups, "deviation", LINES.key, "line_count", "median_deviation"
        )

    return (
        SkewAwareGroups.of(lines, group_key)
        .separately(lines, with_median_and_mad)
        .filter(
            F.expr("amount - median_amount") > F.col("median_deviation") * deviations
        )
        .select(
            LINES.key,
            *group_key,
            "amount",
            "median_amount",
            "median_deviation",
            "line_count",
        )
    )


def _find_shared_items(lines: DataFrame) -> DataFrame:
    """Return items that appear on multiple statements, with the statement's `item_count` and their `rarity` rank in it."""
    items = materialize(lines.select(*_ITEM_KEY, "statement_reference").distinct())
    item_groups, statement_groups = SkewAwareGroups.of_each(
        items, [_ITEM_KEY, _STATEMENT_KEY]
    )
    shared_items = item_groups.with_totals(items, statements=F.count("*")).filter(
        "statements > 1"
    )
    item_counts = items.groupBy(*_STATEMENT_KEY).agg(F.count("*").alias("item_count"))
    with_counts = join_aggregate(shared_items, item_counts, _STATEMENT_KEY).withColumn(
        "commonest_first", -F.col("statements")
    )
    ranked = statement_groups.with_position(
        statement_groups.prepare(with_counts),
        ["commonest_first", *_CONTENT_COLUMNS],
        "rarity",
    )
    return materialize(ranked)


def _find_duplicate_candidates(shared_items: DataFrame) -> DataFrame:
    """Return all statement pairs that could meet the similarity threshold, using prefix filtering on the rarest items.

    Statements with m <= n items must share at least (m + n) / 3 of them, which is at least 2m / 3 and at least
    n / 2. Their rarest shared item ranks at least that high in both, so a very frequent item does not generate
    candidate pairs on its own (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008).
    """

    def select_rare_items(alias: str, rank_condition: str) -> DataFrame:
        statement_expr = (
            f"struct(item_count, statement_reference AS name, rarity) AS {alias}"
        )
        return shared_items.filter(f"rarity >= 2 AND {rank_condition}").selectExpr(
            *_ITEM_KEY, statement_expr
        )

    return (
        select_rare_items("smaller", "3 * rarity >= 2 * item_count")
        .join(select_rare_items("larger", "2 * rarity >= item_count"), list(_ITEM_KEY))
        .filter("smaller < larger")
        .filter(
            "3 * least(smaller.rarity, larger.rarity) >= smaller.item_count + larger.item_count"
        )
        .selectExpr(
            "account_id",
            "least(smaller.name, larger.name) AS first_statement",
            "greatest(smaller.name, larger.name) AS second_statement",
        )
        .distinct()
    )
