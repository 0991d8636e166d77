"""Predict which bookings are likely to cause a reconciliation break."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import HOLDOUT_START
from tieout.learning.common import (
    SCORE_DECIMALS,
    categories,
    fit_categorical_pipeline,
    report_model_metrics,
)
from tieout.schema import BOOKINGS
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, Tables, open_tables

_PREDICTORS = (
    "transaction_type",
    "direction",
    "currency_code",
    "source_system",
    "transaction_status",
    "fund_id",
    "account_type",
    "floor(log10(1 + abs(amount)))",
    "transaction_reference = matching_reference",
)


def break_risk_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train on past results to predict the break probability of later bookings before their statement lines arrive.

    Fits a logistic regression on booking and account features, using bookings that settle before `holdout_start`.
    A booking is labelled broken if any of its results has a status other than MATCHED. The ROC AUC on the
    holdout set is written to `break_risk_quality`.
    """
    bookings = materialize(_build_booking_features(open_tables(spark, source)))
    is_holdout = F.col("settlement_date") >= holdout_start
    # All features are categorical, so identical rows can be aggregated into one weighted row to keep training small.
    train_df = materialize(
        bookings.filter(~is_holdout & F.col("is_broken").isNotNull())
        .groupBy("categories", F.expr("double(is_broken) AS label"))
        .agg(F.count("*").alias("weight"))
    )
    scored = materialize(
        _with_break_probability(bookings.filter(is_holdout), train_df).select(
            BOOKINGS.key,
            F.round("chance", SCORE_DECIMALS).alias("break_probability"),
            "is_broken",
        )
    )
    _report_ranking_metrics(Store(spark, target), scored)
    return scored


def _build_booking_features(tables: Tables) -> DataFrame:
    labels = tables.results.groupBy(BOOKINGS.key).agg(
        F.expr("bool_or(match_status <> 'MATCHED') AS is_broken")
    )
    return (
        tables.bookings.join(
            tables.accounts.select("account_id", "account_type"), "account_id", "left"
        )
        .join(labels, BOOKINGS.key, "left")
        .select(BOOKINGS.key, "settlement_date", "is_broken", categories(*_PREDICTORS))
    )


def _with_break_probability(bookings: DataFrame, train_df: DataFrame) -> DataFrame:
    broken_count, total_count = train_df.selectExpr(
        "coalesce(sum(label * weight), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if not 0 < broken_count < total_count:
        return bookings.withColumn(
            "chance", F.lit((broken_count + 1) / (total_count + 2))
        )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
    )
    scored = fit_categorical_pipeline(regression, train_df).transform(bookings)
    return scored.withColumn("chance", vector_to_array("probability")[1])


def _report_ranking_metrics(store: Store, scored: DataFrame) -> None:
    labelled = scored.filter("is_broken IS NOT NULL").selectExpr(
        "break_probability", "double(is_broken) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="break_probability").evaluate(
        labelled
    )
    has_both_labels = F.min("label") < F.max("label")
    metrics = {
        "held_out_rows": F.count("*"),
        "area_under_roc": F.when(has_both_labels, auc),
    }
    report_model_metrics(store, "break_risk", labelled, metrics)
