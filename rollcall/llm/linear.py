"""Logistic regression with sparse features and soft labels, for samples of bounded size."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from rollcall.llm.label_model import sigmoid


class SparseMatrix(NamedTuple):
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def fit_logistic(
    batches: Sequence[tuple[SparseMatrix, np.ndarray]],
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the weights that minimize cross-entropy plus an L2 `penalty` centered on `prior`.

    Examples are passed as (features, targets) batches to keep temporary arrays small.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        delta = weights - prior
        loss = penalty * _dot(delta, delta) / 2
        gradient = penalty * delta
        for features, targets in batches:
            logits = features.dot(weights)
            loss += (np.logaddexp(0, logits) - targets * logits).sum()
            gradient_terms = (
                features.values * (sigmoid(logits) - targets)[features.rows]
            )
            gradient += np.bincount(features.columns, gradient_terms, len(weights))
        return loss, gradient

    return _minimise_lbfgs(compute_loss_and_gradient, prior)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=8)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        if _dot(gradient, gradient) < 1e-4:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * _dot(gradient, step):
            step /= 2
        if (curvature := _dot(step, trial[1] - gradient)) <= 0:
            break
        history.append((step, trial[1] - gradient, curvature))
        x, (loss, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, result) / curvature)
        result -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    result *= curvature / _dot(gradient_delta, gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - _dot(gradient_delta, result) / curvature)
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product to avoid BLAS thread contention on busy Spark hosts."""
    return np.einsum("i,i", left, right)
