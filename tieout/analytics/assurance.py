"""Audit evidence: the manual adjustment trail, reconciliation run coverage and monetary-unit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.codes import EXTERNAL, INTERNAL
from tieout.functions.amounts import total
from tieout.matching.results import explode_run_periods
from tieout.operators.frames import union_all
from tieout.operators.groups import SkewAwareGroups
from tieout.operators.joins import join_aggregate
from tieout.schema import ADJUSTMENTS, BOOKINGS, MONEY_TOTAL, RESULTS, RUNS
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, open_tables
from tieout.transactions import get_all_transactions, explode_by_transaction

_TIMING_STATUS_SQL = """CASE
    WHEN result_exists IS NULL THEN 'NO_RESULT'
    WHEN break_open_date IS NULL THEN 'NO_OPEN_DATE'
    WHEN adjustment_date < break_open_date THEN 'BEFORE_OPEN'
    WHEN adjustment_date > break_resolved_date THEN 'AFTER_RESOLVED'
    ELSE 'IN_TIME' END"""


def adjustment_audit_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each result's manual adjustments, numbered by date, with running totals and a timing status."""
    tables = open_tables(spark, source)
    adjustment_steps = SkewAwareGroups.of(
        tables.adjustments, [RESULTS.key]
    ).with_running(
        tables.adjustments.drop("adjustment_reason", "created_at"),
        ["adjustment_date", ADJUSTMENTS.key],
        sums={
            "step_no": F.lit(1),
            "running_amount": F.expr("coalesce(adjustment_amount, 0)"),
        },
        previous={"previous_date": F.col("adjustment_date")},
    )
    results = tables.results.withColumn("result_exists", F.lit(True))
    return join_aggregate(adjustment_steps, results, [RESULTS.key], "left").selectExpr(
        ADJUSTMENTS.key,
        RESULTS.key,
        "adjustment_date",
        "adjustment_type",
        "adjusted_by",
        "int(step_no) AS step_no",
        "datediff(adjustment_date, previous_date) AS days_since_previous",
        f"CAST(running_amount AS {MONEY_TOTAL}) AS running_amount",
        f"{_TIMING_STATUS_SQL} AS timing",
    )


def run_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the covered, late-arriving and missed transactions in each run's period, per side."""
    tables = open_tables(spark, source)
    transactions = get_all_transactions(tables).withColumn(
        "arrived_on", F.to_date("created_at")
    )
    common_columns = (RUNS.key, "side", "arrived_on > run_date AS late")
    # Run periods overlap, so pre-aggregate transactions to daily counts before the join. The merge hint stops
    # Spark from broadcasting the exploded periods, whose row count it estimates from the runs table.
    in_period = (
        transactions.groupBy("side", "business_date", "arrived_on")
        .count()
        .join(explode_run_periods(tables.runs).hint("merge"), "business_date")
        .selectExpr(*common_columns, "count AS due", "0L AS covered")
    )
    covered = (
        explode_by_transaction(tables.results, RUNS.key)
        .distinct()
        .join(transactions, ["transaction_id", "side"])
        .join(tables.runs.drop("created_at"), RUNS.key)
        .filter("business_date BETWEEN period_start_date AND period_end_date")
        .selectExpr(*common_columns, "0L AS due", "1L AS covered")
    )
    zero_counts = tables.runs.selectExpr(
        RUNS.key,
        f"explode(array('{INTERNAL}', '{EXTERNAL}')) AS side",
        "false AS late",
        "0L AS due",
        "0L AS covered",
    )
    return (
        union_all([in_period, covered, zero_counts])
        .groupBy(RUNS.key, "side")
        .agg(
            F.expr("sum(due) AS in_period_count"),
            F.expr("sum(covered) AS covered_count"),
            F.expr("sum(if(late, due - covered, 0)) AS late_count"),
            F.expr("sum(if(late, 0, due - covered)) AS missed_count"),
        )
    )


def audit_sample(spark: SparkSession, source: Source, points: int = 100) -> DataFrame:
    """Draw a deterministic monetary-unit sample of the matched bookings in each currency.

    Amounts are accumulated in booking ID order and sampled at evenly spaced points along the cumulative total,
    so larger bookings are more likely to be selected. A large booking can be hit by several sampling points.
    """
    tables = open_tables(spark, source)
    matched_ids = (
        tables.results.filter("match_status = 'MATCHED'")
        .select(BOOKINGS.key)
        .distinct()
    )
    positive_bookings = tables.bookings.filter("amount > 0").select(
        BOOKINGS.key, "currency_code", "amount"
    )
    population = materialize(
        positive_bookings.join(matched_ids, BOOKINGS.key, "left_semi")
    )
    totals = population.groupBy("currency_code").agg(
        total("amount").alias("population_amount")
    )
    cumulative_amounts = SkewAwareGroups.of(population, ["currency_code"]).with_running(
        population,
        [BOOKINGS.key],
        {"cumulative_amount": F.col("amount").cast(MONEY_TOTAL)},
    )

    def count_points_sql(amount_sql: str) -> str:
        """Build SQL counting sampling points at or below an amount. Point k is at total * (2k - 1) / (2 * points)."""
        return f"({2 * points} * ({amount_sql}) + population_amount) div (2 * population_amount)"

    hit_count_sql = f"int({count_points_sql('cumulative_amount')} - {count_points_sql('cumulative_amount - amount')})"
    return (
        join_aggregate(cumulative_amounts, totals, ["currency_code"])
        .selectExpr(
            *population.columns,
            "cumulative_amount",
            "population_amount",
            f"{hit_count_sql} AS hit_count",
        )
        .filter("hit_count > 0")
    )
