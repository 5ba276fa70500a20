"""Label model and classifier for weak supervision (Ratner et al., "Data programming", 2016), fitted on aggregates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1
_PSEUDO_COUNT = 0.25
# Weight of an unlabelled row relative to a hand-labelled one (Nigam et al., 2000). At full weight, the latent label
# would drift towards whatever best explains the votes, such as the language.
_UNLABELLED_WEIGHT = 0.05
_MAX_ITERATIONS = 10_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """Generative model of labelling functions (LFs) that fire or abstain given a latent binary label.

    Each LF depends on the label and on at most one parent LF, so correlated LFs are not double-counted.
    ``firing[label, lf, parent fired]`` is the probability that the LF fires. An LF without a parent has its own index
    in ``parents``.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean matrix with one column per LF."""
        fire_probs = self.firing[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_likelihood = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihood[1]
            - log_likelihood[0]
        )


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a label model by expectation maximisation on distinct vote rows weighted by ``counts``.

    For rows labelled :data:`UNKNOWN`, the initial probability of label 1 increases with the number of LFs that fire.
    The dependency structure is learned once from these initial values, so every iteration optimises the same model.
    """
    if (labels != UNKNOWN).any():
        counts = counts * np.where(labels == UNKNOWN, _UNLABELLED_WEIGHT, 1)
    posteriors = np.where(labels == UNKNOWN, 1 - 0.5 ** votes.sum(axis=1), labels)
    parents = _fit_chow_liu_forest(_pair_counts(votes, posteriors, counts))
    lf_indices = np.arange(len(parents))
    for _ in range(_MAX_ITERATIONS):
        pairs = _pair_counts(votes, posteriors, counts)[
            :, lf_indices, :, parents
        ].transpose(1, 0, 2, 3)
        marginal = (pairs[:, :, 1].sum(axis=2) + _PSEUDO_COUNT) / (
            pairs.sum(axis=(2, 3)) + 2 * _PSEUDO_COUNT
        )
        conditional = (pairs[:, :, 1] + marginal[:, :, None]) / (pairs.sum(axis=2) + 1)
        fire_probs = np.where(
            (parents == lf_indices)[:, None], marginal[:, :, None], conditional
        )
        model = LabelModel(
            (counts @ posteriors + _PSEUDO_COUNT) / (counts.sum() + 1),
            parents,
            fire_probs,
        )
        previous = posteriors
        posteriors = np.where(labels == UNKNOWN, model.posterior(votes), labels)
        if counts @ np.abs(posteriors - previous) <= 1e-6 * counts.sum():
            return model
    raise RuntimeError(
        f"The label model did not converge in {_MAX_ITERATIONS} iterations"
    )


def _pair_counts(
    votes: np.ndarray, posteriors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return expected row counts indexed by ``[label, lf, lf fired, other lf, other lf fired]``."""
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * num_lfs).astype(float)
    )
    tables = [
        one_hot.T * (counts * label_probs) @ one_hot
        for label_probs in (1 - posteriors, posteriors)
    ]
    return np.reshape(tables, (2, num_lfs, 2, num_lfs, 2))


def _fit_chow_liu_forest(pair_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest of mutual information given the label (Chow and Liu, 1968).

    An edge is added only if its log-likelihood gain exceeds the BIC penalty for its two parameters.
    """
    totals = pair_counts.sum(axis=(2, 4), keepdims=True)
    expected = pair_counts.sum(axis=4, keepdims=True) * pair_counts.sum(
        axis=2, keepdims=True
    )
    ratios = np.divide(
        pair_counts * totals,
        expected,
        out=np.ones_like(pair_counts),
        where=pair_counts > 0,
    )
    gains = (pair_counts * np.log(ratios)).sum(axis=(0, 2, 4)) - np.log(
        totals[:, 0, 0, 0].sum() + 2
    )

    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, with a ``row``, ``column`` and ``value`` per entry."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weight: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights by minimising cross entropy to soft ``targets`` with a per-weight L2 ``penalty``.

    Uses Newton's method with a conjugate gradient solver and a backtracking line search to avoid overshooting.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            sample_weight @ (np.logaddexp(0, logits) - targets * logits)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features.times(weights))
        current_loss = compute_loss(weights)
        neg_gradient = (
            features.transposed_times(sample_weight * (targets - predicted))
            - penalty * weights
        )
        curvature = sample_weight * predicted * (1 - predicted)
        step = np.zeros(len(weights))
        residual = neg_gradient
        direction = neg_gradient
        while residual @ residual > 1e-6 * (neg_gradient @ neg_gradient):
            hessian_product = (
                features.transposed_times(curvature * features.times(direction))
                + penalty * direction
            )
            prev_residual_sq = residual @ residual
            alpha = residual @ residual / (direction @ hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            direction = residual + (residual @ residual) / prev_residual_sq * direction
        if neg_gradient @ step <= 1e-8 * current_loss:
            return weights
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    raise RuntimeError(
        f"The classifier did not converge in {_MAX_ITERATIONS} iterations"
    )
