"""Statement provider analytics: accuracy, timeliness and deducted fees."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.defaults import AGING_THRESHOLD_DAYS
from tieout.functions.amounts import percent
from tieout.reports.detail import get_results_with_codes
from tieout.schema import BOOKINGS, LINES
from tieout.sources.tables import Source, open_tables
from tieout.transactions import PAIR_ID_COLUMNS


def provider_scorecard(
    spark: SparkSession, source: Source, late_after_days: int = AGING_THRESHOLD_DAYS
) -> DataFrame:
    """Compare monthly accuracy and timeliness across statement sources to detect deteriorating feeds.

    A statement line counts as reviewed if any result references it, and as matched if all such results are MATCHED.
    """
    tables = open_tables(spark, source)
    match_flags = tables.results.groupBy(LINES.key).agg(
        F.expr("bool_and(match_status = 'MATCHED') AS matched")
    )
    monthly_stats = (
        tables.lines.join(match_flags, LINES.key, "left")
        .groupBy(
            "statement_source", F.trunc("value_date", "month").alias("value_month")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(
                F.datediff(F.to_date("created_at"), "value_date") > late_after_days
            ).alias("late_count"),
            F.count("matched").alias("reviewed_count"),
            F.count_if("matched").alias("matched_count"),
        )
        .withColumn(
            "accuracy_pct", percent(F.col("matched_count"), F.col("reviewed_count"))
        )
    )
    source_window = Window.partitionBy("statement_source").orderBy("value_month")
    is_consecutive_month = F.add_months(
        F.lag("value_month").over(source_window), 1
    ) == F.col("value_month")
    accuracy_change = F.when(
        is_consecutive_month,
        F.col("accuracy_pct") - F.lag("accuracy_pct").over(source_window),
    )
    return monthly_stats.withColumn("change_pct", accuracy_change.cast("decimal(5,2)"))


def fee_schedule_fit(
    spark: SparkSession, source: Source, max_fee_share: Decimal = Decimal("0.05")
) -> DataFrame:
    """Estimate each source's fixed and proportional fee per currency from past amount mismatches.

    Fits a least-squares regression of shortfall on booked amount, using the distinct pairs whose shortfall is
    small enough to be a fee. Each fit requires at least three pairs and two distinct booked amounts.
    """
    tables = open_tables(spark, source)
    bookings = tables.bookings.selectExpr(
        BOOKINGS.key, "currency_code", "amount AS booked"
    )
    lines = tables.lines.selectExpr(
        LINES.key, "currency_code", "amount AS stated", "statement_source"
    )
    return (
        get_results_with_codes(tables)
        .filter("exception_code = 'AMOUNT_MISMATCH'")
        .select(*PAIR_ID_COLUMNS)
        .distinct()
        .join(bookings, BOOKINGS.key)
        .join(lines, [LINES.key, "currency_code"])
        .withColumn("shortfall", F.expr("booked - stated"))
        .filter(
            (F.col("shortfall") > 0)
            & (F.col("shortfall") <= F.col("booked") * max_fee_share)
        )
        .groupBy("statement_source", "currency_code")
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_intercept("shortfall", "booked").alias("fixed_fee"),
            F.regr_slope("shortfall", "booked").alias("fee_rate"),
            F.expr("min(booked) < max(booked) AS amounts_vary"),
        )
        .filter("pair_count >= 3 AND amounts_vary")
        .drop("amounts_vary")
    )
