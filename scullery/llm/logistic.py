"""Logistic regression for bounded samples with few features."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_weights: np.ndarray, l2: float = 1.0
) -> np.ndarray:
    """Minimize log loss with an L2 penalty towards ``prior_weights``, which are returned if there are no rows."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + l2 / 2 * (
            (weights - prior_weights) ** 2
        ).sum()

    weights = prior_weights.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + l2 * (weights - prior_weights)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features
            + l2 * np.eye(len(prior_weights)),
            gradient,
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError("the logistic regression did not converge")
