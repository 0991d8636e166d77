"""Connected-component clustering of related transactions and of counterparty name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.components import connected_components
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.similar_text import find_one_edit_links
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, open_tables
from tieout.transactions import (
    IS_BOOKING,
    IS_LINE,
    REFERENCE_KEY,
    get_all_transactions,
    outstanding,
)

_CASH_KEY = ("amount", "account_id", "currency_code", "business_date")
_TRANSACTION_KEY = ("side", "transaction_id")


def investigation_cases(
    spark: SparkSession, source: Source, min_transactions: int = 3
) -> DataFrame:
    """Group related outstanding transactions into cases, so that one analyst can review them together.

    A booking and a line on the same account are linked if they share a reference, or a currency, amount and
    date. Each case is a connected component, identified by its lowest booking id.
    """
    tables = open_tables(spark, source)
    transactions = get_all_transactions(tables).select(
        *_TRANSACTION_KEY, "reference_hash", "matching_reference", *_CASH_KEY
    )
    reference_groups, cash_groups = SkewAwareGroups.of_each(
        transactions, [REFERENCE_KEY, _CASH_KEY]
    )

    # A group with both sides is already connected, so one of its bookings can represent it. Each transaction
    # then adds a single edge between its two groups, instead of one edge per counterpart.
    with_hubs = _with_min_booking_id(
        outstanding(transactions, tables.results), reference_groups, "reference_hub"
    )
    with_hubs = with_hubs.withColumn(
        "reference_hub", F.when(~is_blank("matching_reference"), F.col("reference_hub"))
    )
    edges = materialize(
        _with_min_booking_id(with_hubs, cash_groups, "cash_hub")
        .selectExpr(
            *_TRANSACTION_KEY, "cash_hub", "coalesce(reference_hub, cash_hub) AS node"
        )
        .filter("node IS NOT NULL")
    )
    labelled = edges.join(
        connected_components(edges.select("node", "cash_hub")), "node", "left"
    )
    members = materialize(
        labelled.selectExpr(*_TRANSACTION_KEY, "coalesce(component, node) AS case_id")
    )
    with_counts = SkewAwareGroups.of(members, ["case_id"]).with_totals(
        members,
        booking_count=F.expr(f"count_if({IS_BOOKING})"),
        line_count=F.expr(f"count_if({IS_LINE})"),
    )
    return with_counts.filter(F.expr("booking_count + line_count") >= min_transactions)


def counterparty_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the spelling variants of each counterparty, so that lines can be aggregated per payer or payee.

    Names are normalized to lowercase letters and digits, and linked if they are within edit distance 1. Each
    cluster is a connected component, named after its lexicographically smallest normalized name.
    """
    spellings = materialize(
        open_tables(spark, source)
        .lines.groupBy("counterparty")
        .agg(F.count("*").alias("line_count"))
        .withColumn(
            "node", F.regexp_replace(F.lower("counterparty"), r"[^\p{L}\p{Nd}]", "")
        )
    ).filter("node <> ''")
    components = connected_components(
        find_one_edit_links(spellings.selectExpr("node AS text"))
    )
    labelled = spellings.join(components, "node", "left")
    members = materialize(
        labelled.selectExpr(
            "counterparty", "coalesce(component, node) AS cluster_name", "line_count"
        )
    )
    return SkewAwareGroups.of(members, ["cluster_name"]).with_totals(
        members, cluster_line_count=F.sum("line_count")
    )


def _with_min_booking_id(
    transactions: DataFrame, groups: SkewAwareGroups, output_column: str
) -> DataFrame:
    """Add the lowest booking id of each group that has both bookings and lines."""
    with_group_stats = groups.with_totals(
        groups.prepare(transactions),
        _booking=F.expr(f"min(if({IS_BOOKING}, transaction_id, NULL))"),
        _lines=F.expr(f"count_if({IS_LINE})"),
    )
    return with_group_stats.selectExpr(
        "* EXCEPT (_booking, _lines)",
        f"if(_lines > 0, _booking, NULL) AS {output_column}",
    )
