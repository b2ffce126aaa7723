"""Logistic regression on a bounded sample of sparse rows.

These classifiers are fitted repeatedly on a few thousand rows, so training in a single process is
faster than launching the jobs for a distributed fit.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import lengths_to_row_indices

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_RELATIVE_TOLERANCE = 1e-6


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        terms = (self.values * column[self.columns] for column in dense.T)
        return np.stack(
            [np.bincount(self.rows, term, self.shape[0]) for term in terms], axis=1
        )

    def transposed(self) -> "Sparse":
        return self._replace(
            rows=self.columns, columns=self.rows, shape=self.shape[::-1]
        )


def build_count_matrix(
    columns: np.ndarray, lengths: np.ndarray, n_columns: int
) -> Sparse:
    """Count the occurrences of each column index in each row, ignoring the index -1."""
    is_valid = columns >= 0
    flat_indices = (
        lengths_to_row_indices(lengths)[is_valid] * n_columns + columns[is_valid]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return Sparse(
        *np.divmod(flat_indices, max(n_columns, 1)), counts, (len(lengths), n_columns)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities, prepending a zero logit for reference class 0."""
    logits = np.pad(logits, ((0, 0), (1, 0)))
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the total negative log-likelihood of the labels."""
    return -np.log(
        probabilities[np.arange(len(labels)), labels] + np.finfo(float).tiny
    ).sum()


def fit_logistic(
    features: Sparse, labels: np.ndarray, classes: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and intercepts of the :func:`softmax` logits, with an L2 ``penalty``."""
    one_hot_labels = np.eye(classes)[labels]
    features_t = features.transposed()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercepts = params[:-1], params[-1]
        probabilities = softmax(features.times(weights) + intercepts)
        errors = (probabilities - one_hot_labels)[:, 1:]
        loss = log_loss(probabilities, labels) + penalty * np.sum(weights**2) / 2
        return loss, np.vstack(
            [features_t.times(errors) + penalty * weights, errors.sum(axis=0)]
        )

    params = _minimise_lbfgs(objective, np.zeros((features.shape[1] + 1, classes - 1)))
    return params[:-1], params[-1]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective returning ``(loss, gradient)`` by L-BFGS with backtracking."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss:
            step /= 2
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        if np.sum(step * grad_diff) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
        if improvement <= _RELATIVE_TOLERANCE * max(loss, 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.abs(gradient).sum(), 1)
    direction, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.sum(step * direction) / np.sum(step * grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * np.sum(step * grad_diff) / np.sum(grad_diff * grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - np.sum(grad_diff * direction) / np.sum(step * grad_diff)
        )
    return direction
