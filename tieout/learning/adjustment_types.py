"""Predict an adjustment's type from the analyst's free-text reason."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.defaults import HOLDOUT_START
from tieout.functions.text import words
from tieout.learning.common import report_model_metrics
from tieout.schema import ADJUSTMENTS
from tieout.sources.scratch import materialize
from tieout.sources.store import Store
from tieout.sources.tables import Source, open_tables

_NUM_HASH_FEATURES = 2**15


def adjustment_type_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the type of each adjustment from `holdout_start` onwards. A mismatch may indicate a mislabelled one.

    Trains a Naive Bayes classifier on the tokenized reasons of earlier adjustments. Holdout accuracy is written
    to `adjustment_type_quality`, along with the accuracy of a majority-class baseline.
    """
    adjustments = open_tables(spark, source).adjustments
    # Deduplicate tokens within each reason so that repeated words in long pasted text add no weight.
    tokenized = adjustments.withColumn(
        "words", F.sort_array(F.array_distinct(words(F.col("adjustment_reason"))))
    )
    is_holdout = F.col("adjustment_date") >= holdout_start
    train_df = materialize(
        tokenized.filter(~is_holdout).groupBy("adjustment_type", "words").count()
    )
    type_counts = (
        train_df.groupBy("adjustment_type")
        .sum("count")
        .orderBy(F.desc("sum(count)"), "adjustment_type")
    )
    top_types = [row.adjustment_type for row in type_counts.take(2)]
    majority_type = F.lit(top_types[0] if top_types else None).cast("string")

    holdout_df = tokenized.filter(is_holdout)
    predictions = (
        _classify(holdout_df, train_df)
        if len(top_types) > 1
        else holdout_df.withColumn("predicted_type", majority_type)
    )
    scored = materialize(
        predictions.select(ADJUSTMENTS.key, "adjustment_type", "predicted_type")
    )
    metrics = {
        "held_out_rows": F.count("*"),
        "accuracy": F.expr("avg(int(adjustment_type <=> predicted_type))"),
        "accuracy_of_commonest": F.avg(
            F.col("adjustment_type").eqNullSafe(majority_type).cast("int")
        ),
    }
    report_model_metrics(Store(spark, target), "adjustment_type", scored, metrics)
    return scored


def _classify(adjustments: DataFrame, train_df: DataFrame) -> DataFrame:
    label_indexer = StringIndexer(
        inputCol="adjustment_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    classifier = NaiveBayes(weightCol="count", smoothing=0.01)
    model = Pipeline(stages=[hashing_tf, classifier]).fit(
        label_indexer.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    return label_decoder.transform(model.transform(adjustments))
