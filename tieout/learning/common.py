"""Shared feature encoding and metrics reporting for the machine learning jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.sources.store import Store

log = logging.getLogger(__name__)

_FEATURES_PER_CATEGORY = 256
_MAX_FEATURES = 1 << 20

# Round scores to this many decimals. Further digits are nondeterministic, as they depend on task completion order.
SCORE_DECIMALS = 6


def categories(*expressions: str) -> Column:
    """Build the `categories` array column with one token per expression. Null is treated as its own category."""
    tokens = (
        f"concat_ws('=', '{index}', string({expr}))"
        for index, expr in enumerate(expressions)
    )
    return F.expr(f"array({', '.join(tokens)}) AS categories")


def fit_categorical_pipeline(
    estimator: Estimator, train_df: DataFrame
) -> PipelineModel:
    """Fit the estimator on category indicators. Feature hashing means no category is dropped at high cardinality."""
    num_categories = train_df.select(F.explode("categories")).distinct().count()
    num_features = min(_FEATURES_PER_CATEGORY * num_categories, _MAX_FEATURES)
    hashing_tf = HashingTF(
        inputCol="categories", outputCol="features", numFeatures=num_features
    )
    return Pipeline(stages=[hashing_tf, estimator]).fit(train_df)


def report_model_metrics(
    store: Store, name: str, holdout_df: DataFrame, metrics: Mapping[str, Column]
) -> None:
    """Compute the metrics on the holdout set, write them to `<name>_quality` and log them."""
    metrics_df = holdout_df.agg(
        *(metric.alias(metric_name) for metric_name, metric in metrics.items())
    )
    log.info(
        "Quality of %s: %s",
        name,
        store.replace(f"{name}_quality", metrics_df).first().asDict(),
    )
