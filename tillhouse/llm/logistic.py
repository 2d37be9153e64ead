"""Logistic regression on a bounded sample with sparse binary features and a few dense features."""

from collections.abc import Callable

import numpy as np

from tillhouse.llm.arrays import RaggedArray

_TOLERANCE = 1e-8
_MAX_STEPS = 200


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _conjugate_gradients(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite matrix, preconditioned by its diagonal."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(_MAX_STEPS):
        if norm_sq <= 1e-4 * initial_norm_sq:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return solution


def fit_logistic(
    sparse: RaggedArray, dense: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised log loss with damped Newton steps and return the weights, sparse features first."""
    n_sparse = len(penalties) - dense.shape[1]
    row_indices = sparse.owners

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return sparse @ weights[:n_sparse] + dense @ weights[n_sparse:]

    def transpose_matvec(
        vector: np.ndarray, dense_features: np.ndarray = dense
    ) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(sparse.values, vector[row_indices], n_sparse),
                vector @ dense_features,
            ]
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * compute_margins(weights)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        probs = sigmoid(compute_margins(weights))
        gradient, variances = transpose_matvec(
            probs - labels
        ) + penalties * weights, probs * (1 - probs)
        step = _conjugate_gradients(
            lambda vector: transpose_matvec(variances * compute_margins(vector))
            + penalties * vector,
            gradient,
            transpose_matvec(variances, dense**2) + penalties,
        )
        if gradient @ step <= _TOLERANCE:
            return weights
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step = step / 2
        weights = weights - step
    raise ArithmeticError(
        f"the logistic regression did not converge in {_MAX_STEPS} steps"
    )
