"""Predict how long a new break will take to resolve."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import HOLDOUT_START
from tieout.functions.breaks import days_to_close
from tieout.learning.common import (
    SCORE_DECIMALS,
    categories,
    fit_categorical_pipeline,
    report_model_metrics,
)
from tieout.reports.detail import with_transactions
from tieout.schema import EXCEPTION_TYPES, RESULTS
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables

_PREDICTORS = (
    "exception_code",
    "statement_source",
    "coalesce(internal_transaction_type, external_transaction_type)",
    "fund_id",
    "account_type",
    "floor(log10(1 + abs(coalesce(internal_amount, external_amount))))",
    "amount_difference <> 0",
    "date_difference_days <> 0",
)


def resolution_time_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict days to close for each break opened from `holdout_start` onwards, so slow ones can be escalated early.

    Durations are long-tailed, so a ridge regression is fitted to the log durations of earlier breaks, which
    approximates the median. The mean absolute error on the holdout set is written to
    `resolution_time_quality`, along with that of a baseline that always predicts the training median.
    """
    breaks = materialize(
        _build_break_features(open_tables(spark, source), holdout_start)
    )
    train_df = materialize(
        breaks.filter("NOT is_later").groupBy("categories", "actual_days").count()
    )
    min_days, median_days, max_days = train_df.selectExpr(
        "min(actual_days)",
        "coalesce(percentile(actual_days, 0.5, count), 0)",
        "max(actual_days)",
    ).first()

    holdout_df = breaks.filter("is_later")
    if min_days == max_days:
        predictions = holdout_df.withColumn("days", F.lit(median_days))
    else:
        regression = LinearRegression(
            weightCol="count", regParam=0.01, solver="l-bfgs", maxIter=50, tol=1e-4
        )
        model = fit_categorical_pipeline(
            regression, train_df.withColumn("label", F.log1p("actual_days"))
        )
        clamped_days = F.expr(
            f"least(greatest(expm1(prediction), {min_days}), {max_days})"
        )
        predictions = model.transform(holdout_df).withColumn("days", clamped_days)

    scored = materialize(
        predictions.select(
            RESULTS.key,
            F.round("days", SCORE_DECIMALS).alias("predicted_days"),
            "actual_days",
        )
    )
    metrics = {
        "held_out_rows": F.count("actual_days"),
        "mean_absolute_error": F.expr("avg(abs(actual_days - predicted_days))"),
        "error_of_median": F.avg(F.abs(F.col("actual_days") - median_days)),
    }
    report_model_metrics(Store(spark, target), "resolution_time", scored, metrics)
    return scored


def _build_break_features(tables: Tables, holdout_start: date) -> DataFrame:
    """Return training results with a known duration and all holdout breaks, with the features known at open time."""
    with_duration = tables.results.withColumns(
        {
            "actual_days": days_to_close(),
            "is_later": F.col("break_open_date") >= holdout_start,
        }
    )
    eligible = with_duration.filter(
        "(is_later AND match_status <> 'MATCHED') OR (NOT is_later AND actual_days IS NOT NULL)"
    )
    return (
        with_transactions(
            eligible.join(tables.exception_types, EXCEPTION_TYPES.key, "left"), tables
        )
        .join(tables.accounts, "account_id", "left")
        .select(RESULTS.key, "is_later", "actual_days", categories(*_PREDICTORS))
    )
