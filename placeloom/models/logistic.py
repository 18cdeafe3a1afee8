"""Logistic regression with a Gaussian prior on the weights (MAP estimation).

MLlib regularizes weights towards zero and requires both classes. This implementation regularizes
towards the given prior weights, so it works without training data, and the prior's influence
decreases as the training set grows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PRIOR_VARIANCE = 4.0
_CONVERGENCE_TOLERANCE = 1e-3


def fit(training_df: DataFrame, prior: Sequence[float]) -> np.ndarray:
    """Estimate MAP weights from `features` and a 0/1 `label` using damped Newton steps."""
    prior = weights = np.array(prior, float)
    loss, gradient, hessian = _compute_loss_and_derivatives(training_df, weights, prior)
    step = np.linalg.solve(hessian, gradient)
    while gradient @ step > _CONVERGENCE_TOLERANCE * (1 + loss):
        candidate = _compute_loss_and_derivatives(training_df, weights - step, prior)
        if candidate[0] < loss:
            weights, (loss, gradient, hessian) = weights - step, candidate
            step = np.linalg.solve(hessian, gradient)
        else:
            step = step / 4
    return weights


def predict_probability(weights: Sequence[float]) -> Column:
    """Return the predicted probability of label 1 as an expression over `features`."""
    terms = (f"{float(weight)}D * features[{i}]" for i, weight in enumerate(weights))
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def _compute_loss_and_derivatives(
    training_df: DataFrame, weights: np.ndarray, prior: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian in one pass using per-partition partial sums."""
    n = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n + n * n)
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, n)
            labels = batch["label"].to_numpy()
            logits = features @ weights
            probs = np.exp(-np.logaddexp(0, -logits))
            sums[0] += (np.logaddexp(0, logits) - labels * logits).sum()
            sums[1 : n + 1] += (probs - labels) @ features
            sums[n + 1 :] += (features.T * (probs * (1 - probs)) @ features).ravel()
        yield pa.RecordBatch.from_arrays(
            [np.arange(len(sums)), sums], ["slot", "total"]
        )

    input_df = training_df.select("features", "label")
    partial_sums = input_df.mapInArrow(
        compute_partial_sums, "slot bigint, total double"
    )
    sums = np.zeros(1 + n + n * n)
    for slot, total in partial_sums.groupBy("slot").sum("total").collect():
        sums[slot] = total
    prior_grad = (weights - prior) / _PRIOR_VARIANCE
    hessian = sums[n + 1 :].reshape(n, n) + np.eye(n) / _PRIOR_VARIANCE
    return (
        sums[0] + prior_grad @ (weights - prior) / 2,
        sums[1 : n + 1] + prior_grad,
        hessian,
    )
