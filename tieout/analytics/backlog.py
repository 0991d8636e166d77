"""Break backlog analytics: daily trends, aging, resolution times and concentration by account."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.defaults import AGING_THRESHOLD_DAYS, AS_OF, FISCAL_YEAR_START
from tieout.functions.amounts import percent
from tieout.functions.breaks import aging_bucket, days_to_close, is_closed, is_open
from tieout.operators.groups import top_n_per_group
from tieout.reports.detail import get_results_with_codes, with_transactions
from tieout.sources.scratch import materialize
from tieout.sources.tables import Source, Tables, open_tables


def break_backlog_daily(
    spark: SparkSession,
    source: Source,
    since: date = FISCAL_YEAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count opened, closed and unresolved breaks by exception code for each day from `since` to `as_of`."""
    # Clamp all earlier history to the day before `since` to form the opening backlog.
    baseline_date = F.lit(since - timedelta(days=1))
    daily_changes = (
        _get_break_lifetimes(open_tables(spark, source))
        .selectExpr(
            "exception_code",
            "stack(2, true, break_open_date, false, end_date) AS (opens, changed_on)",
        )
        .filter("changed_on IS NOT NULL")
        .groupBy(
            "exception_code",
            F.greatest("changed_on", baseline_date).alias("backlog_date"),
        )
        .agg(
            F.expr(
                "struct(count_if(opens) AS opened, count_if(NOT opens) AS closed) AS change"
            )
        )
    )
    daily_counts = (
        daily_changes.groupBy("exception_code")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(backlog_date, change))) AS changes"
            )
        )
        .withColumn("backlog_date", F.explode(F.sequence(baseline_date, F.lit(as_of))))
        .selectExpr(
            "exception_code",
            "backlog_date",
            "coalesce(changes[backlog_date].opened, 0) AS opened_count",
            "coalesce(changes[backlog_date].closed, 0) AS closed_count",
        )
    )
    running_window = Window.partitionBy("exception_code").orderBy("backlog_date")
    backlog = F.sum(F.expr("opened_count - closed_count")).over(running_window)
    return daily_counts.withColumn("backlog_count", backlog).filter(
        F.col("backlog_date") > baseline_date
    )


def month_end_aging(
    spark: SparkSession,
    source: Source,
    since: date = FISCAL_YEAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return a snapshot of the aging report at each past month end, to show whether aged breaks are accumulating."""
    months = F.sequence(
        F.lit(since.replace(day=1)), F.lit(as_of), F.expr("INTERVAL 1 MONTH")
    )
    age_days = F.datediff("snapshot_date", "break_open_date")
    return (
        _get_break_lifetimes(open_tables(spark, source))
        .groupBy("exception_priority", "break_open_date", "end_date")
        .count()
        .withColumn("month", F.explode(months))
        .withColumn("snapshot_date", F.last_day("month"))
        .filter(F.col("snapshot_date").between(F.col("break_open_date"), F.lit(as_of)))
        .filter("end_date IS NULL OR end_date > snapshot_date")
        .groupBy(
            "snapshot_date",
            "exception_priority",
            aging_bucket(age_days).alias("aging_bucket"),
        )
        .agg(
            F.sum("count").alias("break_count"),
            F.max(age_days).alias("oldest_age_days"),
        )
    )


def resolution_times(
    spark: SparkSession, source: Source, threshold_days: int = AGING_THRESHOLD_DAYS
) -> DataFrame:
    """Summarize days to close a break by exception code and month opened, with exact percentiles."""
    cohort_keys = ["exception_code", "opened_month"]
    # Compute percentiles from a histogram with one row per cohort and duration in days.
    histogram = (
        get_results_with_codes(open_tables(spark, source))
        .withColumns(
            {
                "opened_month": F.trunc("break_open_date", "month"),
                "days": days_to_close(),
            }
        )
        .filter("days IS NOT NULL")
        .groupBy(*cohort_keys, "days")
        .agg(F.count("*").alias("breaks"))
    )
    window = Window.partitionBy(*cohort_keys)
    count_columns = {
        "so_far": F.sum("breaks").over(window.orderBy("days")),
        "size": F.sum("breaks").over(window),
    }
    return (
        histogram.withColumns(count_columns)
        .groupBy(*cohort_keys)
        .agg(
            F.expr("sum(breaks) AS closed_count"),
            F.expr(
                f"sum(if(days <= {threshold_days}, breaks, 0)) AS within_threshold_count"
            ),
            F.expr("sum(days * breaks) / sum(breaks) AS mean_days"),
            F.expr("min(if(2 * so_far >= size, days, NULL)) AS median_days"),
            F.expr("min(if(10 * so_far >= 9 * size, days, NULL)) AS p90_days"),
            F.expr("max(days) AS max_days"),
        )
    )


def top_break_accounts(
    spark: SparkSession, source: Source, accounts_per_fund: int = 5
) -> DataFrame:
    """Return each fund's top accounts by open break count, with their share of the fund's total."""
    tables = open_tables(spark, source)
    account_counts = materialize(
        with_transactions(tables.results.filter(is_open()), tables)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("open_count"),
            F.min("break_open_date").alias("oldest_open_date"),
        )
        .join(
            tables.accounts.select("account_id", "account_number", "fund_id"),
            "account_id",
        )
    )
    fund_counts = account_counts.groupBy("fund_id").agg(
        F.sum("open_count").alias("fund_count")
    )
    rank_order = [F.desc("open_count"), "account_id"]
    return (
        top_n_per_group(
            account_counts, ["fund_id"], rank_order, accounts_per_fund, "account_rank"
        )
        .join(fund_counts, "fund_id")
        .select(
            "fund_id",
            "account_rank",
            "account_id",
            "account_number",
            "open_count",
            "oldest_open_date",
            percent(F.col("open_count"), F.col("fund_count")).alias("fund_share_pct"),
        )
    )


def _get_break_lifetimes(tables: Tables) -> DataFrame:
    """Return breaks with valid dates, adding an `end_date` that is null unless the break is closed."""
    dated_breaks = get_results_with_codes(tables).filter("break_open_date IS NOT NULL")
    valid_breaks = dated_breaks.filter(is_open() | days_to_close().isNotNull())
    return valid_breaks.withColumn(
        "end_date", F.when(is_closed(), F.col("break_resolved_date"))
    )
