"""In-memory training of small logistic models. Callers are responsible for bounding the sample size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps a weight vector to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(
    logits: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | float
) -> tuple[float, np.ndarray]:
    """Return the sample-weighted log loss and its gradient with respect to the logits."""
    return float(
        np.sum(sample_weight * (np.logaddexp(0, logits) - labels * logits))
    ), sample_weight * (sigmoid(logits) - labels)


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def minimize(
    objective: Objective, n_weights: int, max_steps: int = 300, tolerance: float = 1e-7
) -> np.ndarray:
    """Return the weights that minimize a smooth convex objective, using L-BFGS initialized at zero."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=10)
    loss, gradient = objective(weights)
    for _ in range(max_steps):
        if np.abs(gradient).max(initial=0) < tolerance:
            break
        step = _descent_direction(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
        weights, (loss, gradient) = weights + step, trial
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression without an intercept. Empty input produces all-zero weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_gradient = logistic_loss(
            features @ weights, labels, 1 / max(len(labels), 1)
        )
        return (
            loss + l2_penalty / 2 * (weights @ weights),
            logit_gradient @ features + l2_penalty * weights,
        )

    return minimize(objective, features.shape[1])
