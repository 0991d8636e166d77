"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled text with no negative examples.

The corpus is a mixture of positive (good) and negative (junk) text, where the class prior is the positive fraction.
The loss on negatives is therefore the loss on the corpus minus the prior times the loss on trusted text. A flexible
model can push that estimate below zero, so it is clamped at zero (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", 2017):

    risk = prior * loss(trusted as positive) + max(0, loss(corpus as negative) - prior * loss(trusted as negative))

The prior is estimated from the highest scores, where the corpus is as good as the trusted text (Garg et al., "Mixture
proportion estimation and PU learning", 2021). Training is full-batch: each step aggregates over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.tasks import apply_text_udf, map_batches
from tieout.llm.text_features import FEATURES, extract_text_features

_INITIAL_PRIOR = 0.5
_SCORE_BINS = 1_000
_BOUND_FAILURE_PROBABILITY = 0.1
_PRIOR_RANGE = (0.01, 0.99)
_PENALTY_PER_TRUSTED_ROW = 4
_TOLERANCE = 1e-5
_PRIOR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over `text_features.FEATURES`, with the class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, where higher is more likely good text. Null features (no words) score 0."""
        margin = sum(
            (weight * features[index] for index, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )
        return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


def features() -> Column:
    """Return the feature array computed from the full `text`, or null if it has no words."""

    def extract_features(texts: pa.Array) -> pa.Array:
        feature_matrix, has_words = extract_text_features(texts)
        offsets = pa.array(np.arange(len(texts) + 1) * len(FEATURES), pa.int32())
        return pa.ListArray.from_arrays(
            offsets,
            feature_matrix.astype(np.float32).ravel(),
            mask=pa.array(~has_words),
        )

    return apply_text_udf(extract_features, "array<float>")


def with_scores(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the model's score for each document, computed from its full `text` alone.

    Null, empty or blank text scores 0. Identical texts get the same score, duplicate rows are kept, and empty input
    gives empty output. Other columns pass through unchanged, except that an existing `output_col` is replaced.
    """
    return docs.withColumn(output_col, F.transform(F.array(features()), model.score)[0])


def fit(
    examples: DataFrame, prior: float | None = None, penalty: float = 1e-3
) -> QualityModel:
    """Fit a model by minimising the non-negative PU risk over a materialised table of `features` and `trusted`.

    All rows form the unlabelled corpus, and rows where `trusted` is true are known positives. `prior` is the fraction
    of good text. If omitted, it is estimated and clipped to [0.01, 0.99], since the risk needs both classes. `penalty`
    is the L2 regularisation strength on the standardised weights, and is increased when there are few trusted rows.

    Rows with null features are dropped, a null `trusted` means unlabelled, and duplicate rows each count.
    With no trusted rows there is nothing to learn from, and the model scores every text that has words 0.5.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1.")
    examples = examples.filter("features IS NOT NULL").selectExpr(
        "features", "trusted IS TRUE AS trusted"
    )
    if examples.filter("trusted").isEmpty():
        return QualityModel((0.0,) * len(FEATURES), 0.0, prior or _INITIAL_PRIOR)
    return _Trainer(examples, penalty).fit(prior or _estimate_prior(examples, penalty))


def _estimate_prior(examples: DataFrame, penalty: float) -> float:
    """Estimate the class prior using preliminary models, which only need to rank negatives below most positives.

    The fraction of the corpus above any score threshold is at least the prior times the fraction of trusted text above
    it, with equality when no negatives exceed the threshold. The estimate is that ratio at the threshold with the
    lowest upper confidence bound. A model overestimates the scores of its own trusted training rows, so two-fold
    cross-fitting is used: each half of the corpus is scored by a model trained on the other half.
    """

    def fit_and_score(train_filter: Column) -> Column:
        train_df = (
            examples
            if examples.filter(train_filter & F.col("trusted")).isEmpty()
            else examples.filter(train_filter)
        )
        return _Trainer(train_df, penalty).fit(_INITIAL_PRIOR).score(F.col("features"))

    in_first_fold = F.xxhash64("features") < 0
    score = F.when(in_first_fold, fit_and_score(~in_first_fold)).otherwise(
        fit_and_score(in_first_fold)
    )
    score_bin = F.floor(score * _SCORE_BINS)
    histogram = sorted(
        examples.groupBy(score_bin).agg(F.count("*"), F.count_if("trusted")).collect(),
        reverse=True,
    )
    n_corpus, n_trusted = np.cumsum([counts for _, *counts in histogram], axis=0).T
    uncertainty = sum(
        math.sqrt(math.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * size))
        for size in (n_corpus[-1], n_trusted[-1])
    )
    corpus_fraction = (n_corpus / n_corpus[-1])[n_trusted > 0]
    trusted_fraction = (n_trusted / n_trusted[-1])[n_trusted > 0]
    best_index = np.argmin((corpus_fraction + uncertainty) / trusted_fraction)
    return float(
        np.clip(
            corpus_fraction[best_index] / trusted_fraction[best_index], *_PRIOR_RANGE
        )
    )


class _RiskTerms(NamedTuple):
    """The positive (`good`) and negative (`junk`) risk terms at given weights, with their gradients and Hessians.

    `good` includes the L2 penalty, and `junk` is not yet clamped.
    """

    good: float
    junk: float
    good_gradient: np.ndarray
    junk_gradient: np.ndarray
    good_curvature: np.ndarray
    junk_curvature: np.ndarray

    @property
    def value(self) -> float:
        return self.good + max(self.junk, 0.0)

    def step(self) -> np.ndarray:
        """Return the Newton step, bisecting for the largest multiplier on `junk` that keeps that term non-negative."""
        low, high = 0.0, 1.0
        while high - low > _PRIOR_TOLERANCE:
            multiplier = (low + high) / 2
            hessian = self.good_curvature + multiplier * self.junk_curvature
            step = -np.linalg.solve(
                hessian, self.good_gradient + multiplier * self.junk_gradient
            )
            predicted_neg_risk = self.junk + step @ (
                self.junk_gradient + self.junk_curvature @ step / 2
            )
            low, high = (
                (multiplier, high) if predicted_neg_risk > 0 else (low, multiplier)
            )
        return step


class _Trainer:
    """Fits weights on standardised features. The last weight is the bias."""

    def __init__(self, examples: DataFrame, penalty: float):
        self._examples = examples
        moments = _sum_over_batches(
            examples,
            lambda rows, trusted: [
                len(rows),
                trusted.sum(),
                rows.sum(0),
                (rows**2).sum(0),
            ],
        )
        self._count, self._trusted_count = moments[:2]
        self._penalty = penalty + _PENALTY_PER_TRUSTED_ROW / self._trusted_count
        self._mean, mean_squares = moments[2:].reshape(2, -1) / self._count
        self._scale = np.sqrt(np.maximum(mean_squares - self._mean**2, 1e-6))

    def fit(self, prior: float) -> QualityModel:
        weights = self._minimise(prior)
        unscaled = weights[:-1] / self._scale
        return QualityModel(
            tuple(unscaled.tolist()), float(weights[-1] - unscaled @ self._mean), prior
        )

    def _minimise(self, prior: float) -> np.ndarray:
        """Run damped Newton steps to convergence. This terminates as risk is non-negative and failed steps halve."""
        weights = np.zeros(len(self._mean) + 1)
        risk, step_size = self._risk(weights, prior), 1.0
        while math.isfinite(risk.value):
            trial_weights = weights + step_size * risk.step()
            trial_risk = self._risk(trial_weights, prior)
            improvement = risk.value - trial_risk.value
            if improvement > 0:
                weights, risk = trial_weights, trial_risk
            if abs(improvement) < _TOLERANCE:
                return weights
            step_size = min(2 * step_size, 1.0) if improvement > 0 else step_size / 2
        raise ValueError("The features must be finite.")

    def _risk(self, weights: np.ndarray, prior: float) -> _RiskTerms:
        mean, scale = self._mean, self._scale
        row_weight = 1 / self._count
        trusted_row_weight = prior / self._trusted_count

        def compute_partial_sums(rows: np.ndarray, trusted: np.ndarray) -> list:
            inputs = np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
            margins = inputs @ weights
            pos_loss = np.logaddexp(0, -margins)
            neg_loss = np.logaddexp(0, margins)
            scores = np.exp(-pos_loss)
            pos_weights = trusted * trusted_row_weight
            neg_weights = row_weight - pos_weights
            return [
                pos_weights @ pos_loss,
                neg_weights @ neg_loss,
                (pos_weights * (scores - 1)) @ inputs,
                (neg_weights * scores) @ inputs,
                *(
                    inputs.T * (sample_weights * scores * (1 - scores)) @ inputs
                    for sample_weights in (pos_weights, neg_weights)
                ),
            ]

        totals = _sum_over_batches(self._examples, compute_partial_sums)
        pos_gradient, neg_gradient, *hessian_rows = totals[2:].reshape(-1, len(weights))
        pos_hessian, neg_hessian = np.split(np.array(hessian_rows), 2)
        return _RiskTerms(
            totals[0] + self._penalty * (weights @ weights) / 2,
            totals[1],
            pos_gradient + self._penalty * weights,
            neg_gradient,
            pos_hessian + self._penalty * np.eye(len(weights)),
            neg_hessian,
        )


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], list]
) -> np.ndarray:
    """Sum `batch_fn(features, trusted)` over all batches of examples and return the result as a flat vector."""

    def sum_batches(batches):
        for batch in batches:
            rows = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .astype(np.float64)
            )
            partial_sums = batch_fn(
                rows, batch["trusted"].to_numpy(zero_copy_only=False)
            )
            yield [
                [
                    np.concatenate(
                        [np.ravel(partial_sum) for partial_sum in partial_sums]
                    )
                ]
            ]

    batch_sums = map_batches(examples, sum_batches, "sums array<double>")
    return batch_sums.agg(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()
