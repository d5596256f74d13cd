"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1.

A position's emission score for label 1 is linear in its own features and those of both neighbors.
Each pair of equal adjacent labels adds the transition score `coupling`. With binary labels, each
forward-backward message is a scalar: the log-odds of label 1.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6


class ChainModel(NamedTuple):
    """CRF parameters. `weights` has one row each for the previous, current and next position."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return P(label = 1) at each position of the non-empty sequences defined by `offsets`."""
        emissions, forward, backward = self.sweep(features, offsets)
        return _sigmoid(forward + backward - emissions)

    def sweep(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward, returning per-position emission, forward and backward log-odds."""
        previous_scores, current_scores, next_scores = self.weights @ features.T
        emissions = (
            _lag(previous_scores, offsets)
            + current_scores
            + _lead(next_scores, offsets)
        )
        forward = emissions.copy()
        backward = emissions.copy()
        first_indices = offsets[:-1]
        last_indices = offsets[1:] - 1
        for step in range(1, np.diff(offsets).max(initial=0)):
            is_active = last_indices - first_indices >= step
            first_indices = first_indices[is_active]
            last_indices = last_indices[is_active]
            forward[first_indices + step] += self._message(
                forward[first_indices + step - 1]
            )
            backward[last_indices - step] += self._message(
                backward[last_indices - step + 1]
            )
        return emissions, forward, backward

    def _message(self, log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + self.coupling, 0) - np.logaddexp(
            log_odds, self.coupling
        )


def fit_chain_model(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> ChainModel:
    """Fit a CRF by minimizing the negative log-likelihood plus `l2_penalty * ||params||^2 / 2`."""

    def unpack_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-1].reshape(3, -1), float(params[-1]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            unpack_model(params), features, labels, offsets
        )
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    return unpack_model(_minimise(objective, np.zeros(3 * features.shape[1] + 1)))


def negative_log_likelihood(
    model: ChainModel, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the flattened weights, then the coupling."""
    emissions, forward, backward = model.sweep(features, offsets)
    right_indices = np.delete(np.arange(len(labels)), offsets[:-1])
    left = forward[right_indices - 1]
    right = backward[right_indices]
    n_equal = np.sum(labels[right_indices - 1] == labels[right_indices])
    log_partition = (
        np.logaddexp(left, model.coupling).sum()
        + np.logaddexp(forward[offsets[1:] - 1], 0).sum()
    )
    loss = log_partition - emissions @ labels - model.coupling * n_equal

    residuals = _sigmoid(forward + backward - emissions) - labels
    aligned_residuals = np.stack(
        [_lead(residuals, offsets), residuals, _lag(residuals, offsets)]
    )
    prob_equal = _sigmoid(
        model.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    return loss, np.append(aligned_residuals @ features, prob_equal.sum() - n_equal)


def _lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = 0
    return shifted


def _lead(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, -1)
    shifted[offsets[1:] - 1] = 0
    return shifted


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using BFGS with a backtracking line search.

    `objective` must return both its value and its gradient.
    """
    value, gradient = objective(params)
    inverse_hessian = np.eye(len(params))
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= _TOLERANCE * (1 + abs(value)):
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        correction = np.eye(len(params)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = correction @ inverse_hessian @ correction.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
    return params
