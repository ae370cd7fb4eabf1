"""Ordinal regression with the cumulative logit link, on sparse features.

All grades share one score s = weights . features, and the probability of grade k or higher is
sigmoid(s - thresholds[k - 1]). The thresholds are increasing, so these probabilities never cross.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Adam's learning rate, beta1, beta2 and epsilon. Gradients below epsilon give smaller updates.
_STEP = 0.1
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_DAMPING = 0.1


class SparseRows(NamedTuple):
    """A CSR matrix: row n is slice ``bounds[n]:bounds[n + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        products = np.zeros(len(self.bounds) - 1)
        products[non_empty] = np.add.reduceat(
            weights[self.columns] * self.values, self.bounds[non_empty]
        )
        return products


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of exceeding each threshold, with one row per score."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    rows: SparseRows, labels: np.ndarray, width: int, sparsity: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``width`` weights and the thresholds to zero-based ordinal ``labels``.

    Minimises the negative log-likelihood plus an L1 penalty of strength ``sparsity``, using
    full-batch proximal Adam. Thresholds are parameterised as the first one and the log of each gap.
    """
    active, columns = np.unique(rows.columns, return_inverse=True)
    rows, row_sizes = rows._replace(columns=columns), np.diff(rows.bounds)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(label_cdf / (1 - label_cdf))
    parameters = np.concatenate(
        [np.zeros(len(active)), logits[:1], np.log(np.diff(logits))]
    )
    weights = parameters[: len(active)]
    spacing = parameters[len(active) :]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)

    def get_thresholds() -> np.ndarray:
        return np.cumsum([*spacing[:1], *np.exp(spacing[1:])])

    for step in range(1, steps + 1):
        score_grad, threshold_grad = _gradients(
            rows.times(weights), get_thresholds(), labels
        )
        weight_grad = np.bincount(
            columns, np.repeat(score_grad, row_sizes) * rows.values, len(active)
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1]
        spacing_grad[1:] *= np.exp(spacing[1:])
        gradient = np.concatenate([weight_grad, spacing_grad])
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _DAMPING
        rate = _STEP * min(1, 2 - 2 * step / steps) / scale
        parameters -= rate * first_moment / (1 - _MEAN_DECAY**step)
        weights[:] = np.sign(weights) * np.maximum(
            abs(weights) - rate[: len(active)] * sparsity, 0
        )

    all_weights = np.zeros(width, np.float32)
    all_weights[active] = weights
    return all_weights, get_thresholds()


def _gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[labels]
    upper = cutpoints[labels + 1]
    # The likelihood is sigmoid(upper - s) * sigmoid(s - lower) * (1 - exp(lower - upper)).
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    upper_grad = -_sigmoid(scores - upper) - gap_term
    lower_grad = _sigmoid(lower - scores) + gap_term
    size = len(cutpoints)
    cutpoint_grad = np.bincount(labels, lower_grad, size) + np.bincount(
        labels + 1, upper_grad, size
    )
    return -(upper_grad + lower_grad), cutpoint_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
