"""Fast approximate aggregations using mergeable sketches. Each task shuffles a fixed-size sketch instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import is_blank
from tieout.operators.joins import join_aggregate
from tieout.schema import LINES
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, open_tables
from tieout.transactions import IS_BOOKING, IS_LINE, get_all_transactions

# 2^14 HLL buckets or Theta sketch entries give distinct counts a standard error of 0.8 percent.
_SKETCH_LG_K = 14
# The relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
# The count error is at most 3.5 * row count / _MAX_TRACKED_COUNTERPARTIES.
_MAX_TRACKED_COUNTERPARTIES = 4_096
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct references, counterparties and accounts per statement source and month, with rollup totals.

    `level` is MONTH, SOURCE or ALL. Totals merge the monthly HLL sketches, so values are not double-counted.
    """
    sketch_inputs = {
        "distinct_references": F.when(
            ~is_blank("matching_reference"), F.xxhash64("matching_reference")
        ),
        "distinct_counterparties": F.when(
            F.col("counterparty").isNotNull(), F.xxhash64("counterparty")
        ),
        "distinct_accounts": F.col("account_id"),
    }
    group_keys = ["statement_source", "value_month"]
    return (
        open_tables(spark, source)
        .lines.groupBy(
            "statement_source", F.trunc("value_date", "month").alias("value_month")
        )
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.hll_sketch_agg(column, _SKETCH_LG_K).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
        .rollup(*group_keys)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'MONTH' WHEN 1 THEN 'SOURCE' ELSE 'ALL' END AS level"
            ),
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .select("level", *group_keys, "line_count", *sketch_inputs)
    )


def approx_difference_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of absolute amount differences per source and currency, to help set tolerances."""
    tables = open_tables(spark, source)
    group_keys = ["statement_source", "currency_code"]
    differences = materialize(
        tables.results.filter("amount_difference <> 0")
        .join(tables.lines, LINES.key)
        .selectExpr(*group_keys, "abs(amount_difference) AS difference")
    )
    difference_double = F.col("difference").cast("double")
    percentiles = differences.groupBy(*group_keys).agg(
        F.percentile_approx(
            difference_double, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("marks")
    )
    # The sketch uses doubles, which lose cents on very large amounts, so map each percentile back to its decimal value.
    decimal_percentiles = (
        F.min(
            F.when(difference_double == F.col("marks")[index], F.col("difference"))
        ).alias(name)
        for index, name in enumerate(_PERCENTILES)
    )
    return (
        join_aggregate(differences, percentiles, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("result_count"),
            *decimal_percentiles,
            F.max("difference").alias("max_difference"),
        )
    )


def approx_frequent_counterparties(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Return the counterparties with at least `min_share` of statement line breaks, with approximate counts.

    The sketch never undercounts, so there are no false negatives, but a counterparty just below the threshold may
    be included.
    """
    tables = open_tables(spark, source)
    lines_with_counterparty = tables.lines.filter(~is_blank("counterparty"))
    return (
        tables.results.filter("match_status <> 'MATCHED'")
        .join(lines_with_counterparty, LINES.key)
        .selectExpr(
            f"approx_top_k(counterparty, {_MAX_TRACKED_COUNTERPARTIES}, {_MAX_TRACKED_COUNTERPARTIES}) AS frequent",
            "count(*) AS total_breaks",
        )
        .selectExpr(
            "inline(frequent) AS (counterparty, estimated_breaks)", "total_breaks"
        )
        .filter(F.expr("estimated_breaks / total_breaks") >= min_share)
    )


def approx_reference_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many references the ledger and statements share per currency, before running full matching."""
    return (
        get_all_transactions(open_tables(spark, source))
        .filter(~is_blank("matching_reference"))
        .groupBy("currency_code")
        .agg(
            F.expr(
                f"theta_sketch_agg(if({IS_BOOKING}, reference_hash, NULL), {_SKETCH_LG_K}) AS booked"
            ),
            F.expr(
                f"theta_sketch_agg(if({IS_LINE}, reference_hash, NULL), {_SKETCH_LG_K}) AS stated"
            ),
        )
        .selectExpr(
            "currency_code",
            "theta_sketch_estimate(booked) AS ledger_items",
            "theta_sketch_estimate(stated) AS statement_items",
            "theta_sketch_estimate(theta_intersection(booked, stated)) AS shared_items",
        )
        .withColumn(
            "shared_items", F.least("shared_items", "ledger_items", "statement_items")
        )
    )
