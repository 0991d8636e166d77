"""Evaluate the positive-unlabelled quality classifier on held-out documents. The low-quality text is synthetic."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_passed_through,
    documents,
    edge_case_rows,
    random_text,
    split,
    words,
)
from tests.support.compare import values
from tieout.llm import queries
from tieout.llm.corpus import read_table
from tieout.llm.quality_classifier import QualityModel, features, fit, with_scores
from tieout.llm.text_features import FEATURES, extract_text_features
from tieout.sources.scratch import stage


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 10 < 7


def text_of(doc_id: int) -> str:
    doc_words = words(60 + doc_id % 97, doc_id)
    low_quality_texts = {
        7: " | ".join(doc_words),
        8: "!! ".join(doc_words).upper(),
        9: " ".join(doc_words[:4] * 30),
    }
    return low_quality_texts.get(doc_id % 10, " ".join(doc_words))


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(spark, ((doc_id, text_of(doc_id)) for doc_id in range(1_500)))
    return stage(
        docs.select(
            features().alias("features"),
            F.expr("doc_id < 500 AND doc_id % 10 < 7 AS trusted"),
        )
    )


@pytest.fixture(scope="module")
def model(examples) -> QualityModel:
    return fit(examples)


def test_features_match_hand_computed_values():
    feature_matrix, has_words = extract_text_features(
        pa.array(["Go | go | go | 7!", "", "a"])
    )
    actual = {
        name: value
        for name, value in zip(FEATURES, feature_matrix[0], strict=True)
        if value
    }
    byte_class_counts = {
        "capitals": 1,
        "digits": 1,
        "spaces": 6,
        "exclamations": 1,
        "separators": 3,
    }
    word_counts = {
        "one_byte_words": 3,
        "commonest_word": 2,
        "repeated_pairs": 2,
        "repeated_triples": 1,
    }
    expected = {name: count / 17 for name, count in byte_class_counts.items()}
    expected |= {name: count / 7 for name, count in word_counts.items()}
    assert actual == pytest.approx(
        expected | {"log_words": np.log(8), "log_word_length": np.log(18 / 7)}
    )
    assert has_words.tolist() == [True, False, True] and not feature_matrix[1].any()


def test_estimates_prior_and_classifies_held_out_documents(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.03)
    held_out_df = documents(
        spark, ((doc_id, text_of(doc_id)) for doc_id in range(5_000, 5_500))
    )
    scores = values(with_scores(held_out_df, model), "doc_id", "score")
    assert (
        sum((score >= 0.5) == is_high_quality(doc_id) for doc_id, score in scores)
        >= 495
    )


@pytest.mark.parametrize("prior", [0.5, 0.9])
def test_risk_and_weights_match_reference_gradient_descent(examples, prior):
    feature_matrix, trusted = (
        np.array(column) for column in zip(*values(examples), strict=True)
    )
    mean = feature_matrix.mean(axis=0)
    scale = np.sqrt(np.maximum(feature_matrix.var(axis=0), 1e-6))
    design_matrix = np.column_stack(
        [(feature_matrix - mean) / scale, np.ones(len(feature_matrix))]
    )
    l2_penalty = 1e-3 + 4 / trusted.sum()

    def compute_risk_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = 1 / (1 + np.exp(-design_matrix @ weights))
        regularized_positive_risk = (
            -prior * np.log(scores[trusted]).mean() + l2_penalty * weights @ weights / 2
        )
        negative_risk = (
            prior * np.log1p(-scores[trusted]).mean() - np.log1p(-scores).mean()
        )
        positive_weights = prior * trusted / trusted.sum()
        logit_gradients = (
            positive_weights * (scores - 1)
            + (negative_risk > 0)
            * (1 / len(feature_matrix) - positive_weights)
            * scores
        )
        return (
            regularized_positive_risk + max(negative_risk, 0),
            logit_gradients @ design_matrix + l2_penalty * weights,
        )

    reference_weights = np.zeros(design_matrix.shape[1])
    for step in range(20_000):
        reference_weights -= compute_risk_and_gradient(reference_weights)[1] / (
            5 + step * l2_penalty
        )
    model = fit(examples, prior)
    fitted_weights = np.append(model.weights * scale, model.bias + model.weights @ mean)
    assert compute_risk_and_gradient(fitted_weights)[0] == pytest.approx(
        compute_risk_and_gradient(reference_weights)[0], abs=5e-4
    )
    assert fitted_weights == pytest.approx(reference_weights, abs=0.05)


def test_handles_missing_duplicate_and_conflicting_labels(spark, odd_docs, tmp_path):
    def score_with_labels(name: str, labels: list[tuple]) -> list[float]:
        odd_docs.select("doc_id", "text").write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        return sorted(
            values(queries.quality_scores(spark, f"{tmp_path}/{name}"), "score")
        )

    assert score_with_labels("none", []) == [0] * 4 + [0.5] * 8
    baseline_scores = score_with_labels("tidy", [(1, 1), (7, 1)])
    assert score_with_labels(
        "untidy", [(1, 1), (1, 0), (7, 1), (7, 1), (None, 1), (6, None)]
    ) == pytest.approx(baseline_scores)
    assert 0.5 not in baseline_scores


def test_weights_do_not_diverge_with_overestimated_prior(examples):
    # Without clamping, the risk would be unbounded below as all margins grow, and only the L2 penalty would limit them.
    scores = values(examples.select(fit(examples, prior=0.95).score(F.col("features"))))
    assert 0.9 < np.median(scores) < 0.99


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, model):
    scored_df = with_scores(odd_docs.selectExpr("*", "'stale' AS score"), model)
    scores = values(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert all(
        score == 0
        for row, score in zip(edge_case_rows(), scores, strict=True)
        if not split(row[1])
    )
    assert_columns_passed_through(scored_df)
    assert with_scores(no_docs, model).collect() == []

    model_with_nulls = fit(
        stage(
            odd_docs.select(
                features().alias("features"), F.expr("doc_id = 1 AS trusted")
            )
        )
    )
    assert np.isfinite([*model_with_nulls.weights, model_with_nulls.bias]).all()
    untrained_model = fit(
        no_docs.select(features().alias("features"), F.lit(True).alias("trusted"))
    )
    assert values(
        with_scores(documents(spark, [(1, random_text(9, 1))]), untrained_model),
        "score",
    ) == [0.5]


def test_sample_data_scores_are_accurate_without_negative_or_held_out_labels(
    spark, sample, tmp_path
):
    labels_df = read_table(spark, sample, "labels")
    scored_df = queries.quality_scores(spark, sample)
    assert (
        scored_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in values(scored_df, "doc_id", "held_out")
    )
    positive_rates_df = (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
    )
    false_positive_rate, true_positive_rate = values(
        positive_rates_df.orderBy("quality"), "avg(predicted)"
    )
    assert false_positive_rate < 0.15 and true_positive_rate > 0.95

    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    labels_df.filter("quality = 1 AND crc32(string(doc_id)) % 5 <> 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    retrained_scores = values(
        queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id"), "score"
    )
    assert retrained_scores == pytest.approx(
        values(scored_df.orderBy("doc_id"), "score"), abs=1e-6
    )
