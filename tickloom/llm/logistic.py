"""Small dense logistic regressions, for calibrating and combining scores."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the logit of each row. The last entry of ``weights`` is the intercept."""
    return (features * weights[:-1]).sum(axis=1) + weights[-1]


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    prior: np.ndarray | None = None,
    importance: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit weights and intercept by Newton's method, regularised towards ``prior`` (default 0)."""
    design = np.column_stack([features, np.ones(len(features))])
    prior = np.zeros(design.shape[1]) if prior is None else np.asarray(prior, float)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_loss = np.sum(importance * (np.logaddexp(0, logits) - labels * logits))
        return log_loss + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (importance * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        hessian = (design.T * (importance * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        if gradient @ step < 1e-8:
            return weights
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"the regression didn't settle in {_MAX_ITERATIONS} steps")
