"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

Each example's score is compared against ordered thresholds:
`P(level > k) = sigmoid(score - thresholds[k])`.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Maps a parameter vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_STEPS = 200
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-5


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return `P(level > k)` for each score and each threshold `k`."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_logit(
    features: SparseMatrix, levels: np.ndarray, num_features: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `num_features` weights and the thresholds by maximum likelihood with a ridge penalty.

    `levels` holds each example's 0-based ordinal label. Every level up to the highest must occur.
    """
    cdf = np.cumsum(np.bincount(levels))[:-1] / max(len(levels), 1)
    if not len(cdf):
        return np.zeros(num_features), cdf
    logits = np.log(cdf / (1 - cdf))
    initial_params = np.concatenate(
        (np.zeros(num_features), logits[:1], np.log(np.diff(logits)))
    )
    solution = _minimize_lbfgs(
        lambda params: negative_log_likelihood(params, features, levels, ridge),
        initial_params,
    )
    return solution[:num_features], _decode_thresholds(solution[num_features:])


def negative_log_likelihood(
    params: np.ndarray, features: SparseMatrix, levels: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the ridge-penalized negative log likelihood and its gradient.

    `params` holds the weights, the first threshold and the log increments between consecutive
    thresholds. This parameterization keeps the thresholds ordered.
    """
    num_thresholds = levels.max()
    weights = params[:-num_thresholds]
    threshold_params = params[-num_thresholds:]
    bounds = np.concatenate(([-np.inf], _decode_thresholds(threshold_params), [np.inf]))
    scores = features.times(weights, len(levels))
    lower_margin = scores - bounds[levels]
    upper_margin = bounds[levels + 1] - scores
    widths = np.diff(bounds)[levels]
    # A level's probability is sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-width)).
    width_factor = -np.expm1(-widths)
    losses = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(width_factor)
    )
    p_below = _sigmoid(-lower_margin)
    p_above = _sigmoid(-upper_margin)
    width_term = 1 / width_factor - 1

    grad_entries = (p_above - p_below)[features.rows] * features.values
    grad_weights = (
        np.bincount(features.columns, grad_entries, len(weights)) + ridge * weights
    )
    grad_thresholds = (
        np.bincount(levels, p_below + width_term)[1:]
        - np.bincount(levels, p_above + width_term)[:-1]
    )
    grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    return losses.sum() + ridge / 2 * np.square(weights).sum(), np.concatenate(
        (grad_weights, grad_threshold_params)
    )


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimize `objective` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    vector, alphas = vector.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        vector *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector += step * (alphas.pop() - grad_delta @ vector / (step @ grad_delta))
    return vector
