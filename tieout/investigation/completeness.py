"""Completeness controls: transactions present on one side but missing from the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.sources.tables import Source, open_tables
from tieout.transactions import (
    IS_BOOKING,
    IS_LINE,
    get_all_transactions,
    with_unmatched_reference_flag,
)


def missing_counterparts(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize transactions whose reference is missing from the other side, per account, currency and side."""
    is_unmatched = F.col("is_stray")
    return (
        with_unmatched_reference_flag(get_all_transactions(open_tables(spark, source)))
        .groupBy("account_id", "currency_code", "side")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_unmatched).alias("stray_count"),
            total(F.when(is_unmatched, F.col("amount"))).alias("stray_amount"),
            F.min(F.when(is_unmatched, F.col("business_date"))).alias(
                "oldest_stray_date"
            ),
        )
        .filter("stray_count > 0")
    )


def statement_gaps(
    spark: SparkSession, source: Source, min_silent_days: int = 3
) -> DataFrame:
    """Find periods in which an account has bookings but no statement lines, which suggests missing files.

    A day counts toward `min_silent_days` if it has settled bookings and no lines. Only a statement line ends a
    gap; days with no activity do not.
    """
    daily_activity = (
        get_all_transactions(open_tables(spark, source))
        .groupBy("account_id", "business_date")
        .agg(
            F.expr(f"count_if({IS_BOOKING}) AS bookings"),
            F.expr(f"bool_or({IS_LINE}) AS has_line"),
        )
    )
    # The window sees one row per day regardless of account volume. Days with the same next line date form one gap.
    latest_first = Window.partitionBy("account_id").orderBy(F.desc("business_date"))
    next_line_date = F.min(F.expr("if(has_line, business_date, NULL)")).over(
        latest_first
    )
    return (
        daily_activity.withColumn("next_line_date", next_line_date)
        .filter("NOT has_line")
        .groupBy("account_id", "next_line_date")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count("*").alias("silent_day_count"),
            F.sum("bookings").alias("booking_count"),
        )
        .filter(F.col("silent_day_count") >= min_silent_days)
        .selectExpr("* EXCEPT (next_line_date)", "next_line_date")
    )
