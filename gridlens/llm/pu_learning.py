"""Positive-unlabelled (PU) logistic regression using non-negative risk minimisation.

Uses the risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017). Given the positive class
prior p, the negative risk is estimated as the negative-label loss on unlabelled rows minus p times
the negative-label loss on known positives. This estimate is unbiased, but a model can drive it
below zero by overfitting the positives, so it is clamped at zero.

The class prior p is estimated from a ranking using best bin estimation (Garg et al., 2021).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_PASSES = 40
# Stop after a step whose predicted relative decrease in risk is below this threshold.
TOLERANCE = 0.002
# L2 regularisation strength, relative to the summed loss of the known positives.
RIDGE = 0.5


class Loss(NamedTuple):
    """The value, gradient and Hessian (``curvature``) of a loss at a given weight vector."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def plus(self, factor: float, other: "Loss") -> "Loss":
        """Return this loss plus ``factor`` times ``other``."""
        return Loss(*(left + factor * right for left, right in zip(self, other)))

    def after(self, step: np.ndarray) -> float:
        """Return the second-order Taylor approximation of the loss after ``step``."""
        return self.value + step @ (self.gradient + self.curvature @ step / 2)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def compute_loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the statistics for a Newton step as a flat array that can be summed across batches.

    The array holds the row count, feature sums, and negative-label loss, gradient and Hessian.
    """
    log_odds = features @ weights
    probs = sigmoid(log_odds)
    scaled = features * np.sqrt(probs * (1 - probs))[:, None]
    loss = (
        [np.logaddexp(0, log_odds).sum()],
        probs @ features,
        (scaled.T @ scaled).ravel(),
    )
    return np.concatenate([[len(features)], features.sum(axis=0), *loss])


def minimise_risk(
    aggregate_loss_sums: Callable[[np.ndarray], np.ndarray],
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Newton's method, starting from ``weights``.

    The first weight is the unregularised intercept. ``aggregate_loss_sums`` makes one pass over the
    data and returns the ``compute_loss_sums`` totals for the positive and unlabelled rows. A step
    that increases the risk is halved.
    """
    best_risk, step = np.inf, np.zeros_like(weights)
    for _ in range(MAX_PASSES):
        pos_risk, neg_risk = _compute_risks(
            aggregate_loss_sums(weights + step), prior, weights + step
        )
        risk = pos_risk.value + max(0, neg_risk.value)
        if risk > best_risk:
            step /= 2
            continue
        best_risk = risk
        weights = weights + step
        step = _newton_step(pos_risk, neg_risk)
        if (
            risk - pos_risk.after(step) - max(0, neg_risk.after(step))
            < TOLERANCE * risk
        ):
            return weights + step
    return weights


def estimate_prior(pos_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from per-bin counts.

    Bins must be ordered from most to least typical of positives. The top bins contain almost only
    positives, so the ratio of the two CDFs there approximates the prior. The cutoff with the lowest
    ratio is selected, after adding a sampling-error margin that penalises small samples. One
    standard error is subtracted, since overestimating the prior would cause false positives.
    """
    pos_cdf, unlabelled_cdf = (
        np.cumsum(counts) / counts.sum() for counts in (pos_counts, unlabelled_counts)
    )
    pos_cdf, unlabelled_cdf = pos_cdf[pos_cdf > 0], unlabelled_cdf[pos_cdf > 0]
    best_bin = np.argmin((unlabelled_cdf + pos_counts.sum() ** -0.5) / pos_cdf)
    variance = sum(
        (1 - fraction + 1 / size) / (fraction * size + 1)
        for fraction, size in [
            (pos_cdf[best_bin], pos_counts.sum()),
            (unlabelled_cdf[best_bin], unlabelled_counts.sum()),
        ]
    )
    return float(unlabelled_cdf[best_bin] / pos_cdf[best_bin] / (1 + np.sqrt(variance)))


def _compute_risks(
    loss_sums: np.ndarray, prior: float, weights: np.ndarray
) -> tuple[Loss, Loss]:
    """Return the regularised positive risk and the unbiased estimate of the negative risk."""
    n_features = len(weights)
    n_positives = loss_sums[0, 0]
    (pos_mean, pos_as_neg_loss), (_, unlabelled_as_neg_loss) = (
        (mean, Loss(value[0], gradient, hessian.reshape(n_features, n_features)))
        for mean, value, gradient, hessian in (
            np.split(row[1:] / row[0], [n_features, n_features + 1, 2 * n_features + 1])
            for row in loss_sums
        )
    )
    ridge = np.diag((np.arange(n_features) > 0) + 1e-6) * RIDGE / n_positives
    penalty = Loss(weights @ ridge @ weights / 2, ridge @ weights, ridge)
    # A row's positive-label loss equals its negative-label loss minus its log-odds.
    pos_loss = pos_as_neg_loss.plus(-1, Loss(pos_mean @ weights, pos_mean, 0))
    return penalty.plus(prior, pos_loss), unlabelled_as_neg_loss.plus(
        -prior, pos_as_neg_loss
    )


def _newton_step(pos_risk: Loss, neg_risk: Loss) -> np.ndarray:
    """Return the step that minimises the second-order approximation of the risk.

    ``max(0, x)`` is the maximum of ``multiplier * x`` over multipliers in [0, 1], and the risk is
    convex for each one. Bisection finds the multiplier at which the negative risk reaches zero.
    """
    low, high = 0.0, 1.0
    for _ in range(30):
        multiplier = (low + high) / 2
        risk = pos_risk.plus(multiplier, neg_risk)
        step = -np.linalg.solve(risk.curvature, risk.gradient)
        low, high = (
            (multiplier, high) if neg_risk.after(step) > 0 else (low, multiplier)
        )
    return step
