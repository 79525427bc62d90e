"""Ridge logistic regression on rows that Spark has already split into bounded-size blocks."""

import numpy as np

from gridlens.functions.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_STEPS = 100
TOLERANCE = 1e-9


def compute_loss_sums(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the total log loss, gradient and Hessian as one vector that can be summed over blocks.

    Row ``i`` of ``features`` represents ``totals[i]`` readings, ``positives[i]`` of them outages.
    """
    margins = features @ weights
    probs = np.exp(-np.logaddexp(0, -margins))
    loss = totals @ np.logaddexp(0, margins) - positives @ margins
    hessian = (features.T * (totals * probs * (1 - probs))) @ features
    return np.concatenate(
        [[loss], features.T @ (totals * probs - positives), hessian.ravel()]
    )


def newton_step(
    weights: np.ndarray, loss_sums: np.ndarray, last_step: np.ndarray, last_loss: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the updated weights, the step taken and the penalised loss before that step.

    Newton steps can overshoot far from the minimum. If the last one did, backtrack by half of it.
    """
    n_weights = len(weights)
    loss = loss_sums[0] + weights @ weights / 2
    if loss > last_loss * (1 + TOLERANCE):
        return weights + last_step / 2, last_step / 2, last_loss
    hessian = loss_sums[n_weights + 1 :].reshape(n_weights, n_weights) + np.eye(
        n_weights
    )
    step = np.linalg.solve(hessian, loss_sums[1 : n_weights + 1] + weights)
    return weights - step, step, loss


def fit_ridge_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the total log loss plus half their squared L2 norm."""
    weights = step = np.zeros(features.shape[1])
    loss = np.inf
    for _ in range(MAX_STEPS):
        loss_sums = compute_loss_sums(features, positives, totals, weights)
        weights, step, loss = newton_step(weights, loss_sums, step, loss)
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
