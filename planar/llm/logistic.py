"""Logistic regression on a few dense features, fitted on the driver from a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on, about; beyond it a share of them is chosen by a hash of their ids.
MAX_LABELLED = 20_000


def bounded_sample(labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """All rows of ``labels`` if they are at most ``limit``, else about that many, chosen by doc_id alone."""
    rows = labels.count()
    if rows <= limit:
        return labels
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * limit / rows))


def fit(features: np.ndarray, targets: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Intercept and weights by Newton steps with a penalty on the weights.

    With only one class among the targets the weights are 0 and the intercept follows
    the smoothed share of that class.
    """
    weights = np.zeros(features.shape[1] + 1)
    share = (targets.sum() + 0.5) / (len(targets) + 1)
    weights[0] = np.log(share / (1 - share))
    if not len(targets) or targets.min() == targets.max():
        return weights
    spread = np.maximum(features.std(axis=0), 1e-6)
    design = np.column_stack([np.ones(len(features)), features / spread])
    penalty = np.diag([1e-6, *np.full(features.shape[1], ridge)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (targets - p) - penalty @ weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, slope)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    weights[1:] /= spread
    return weights


def log_odds(weights: np.ndarray, features: list[Column]) -> Column:
    """The model's log-odds as an expression of the feature columns."""
    total = F.lit(float(weights[0]))
    for weight, feature in zip(weights[1:], features):
        total = total + F.lit(float(weight)) * feature
    return total
