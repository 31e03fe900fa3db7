"""A generative model of noisy, correlated labeling functions, fitted by expectation maximization.

Given the latent label, the votes form a Chow-Liu forest (Chow and Liu, 1968): each labeling function
(LF) depends on the one it is most conditionally correlated with, so redundant LFs are not counted
twice. Unless known labels anchor the model, an edge requires positive correlation under both labels,
since a less constrained model would let the latent classes drift from their intended meaning.
Fitting needs only the count of each distinct vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillbook.llm.fitting import sigmoid

_SMOOTHING = 0.25
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """A label model over binary labeling functions (LFs).

    ``prior`` is the probability of label 1. ``joint[y, i, j, a, b]`` is the probability, given
    label ``y``, that LF ``i`` votes ``a`` and LF ``j`` votes ``b``. ``parents`` holds each LF's
    parent in the forest, where a root is its own parent.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        posteriors: np.ndarray,
    ) -> LabelModel:
        """Fit the model to patterns of 0/1 ``votes`` weighted by ``counts``.

        ``labels`` is NaN for unlabeled patterns. Their probabilities are initialized from
        ``posteriors`` and re-estimated until the log-likelihood stops improving.
        """
        is_labeled = ~np.isnan(labels)
        best_log_likelihood = -np.inf
        has_both_labels = set(labels[is_labeled]) == {0, 1}
        while True:
            model = cls._from_posteriors(
                votes, counts, np.where(is_labeled, labels, posteriors), has_both_labels
            )
            log_clean, log_toxic = model._log_joint(votes)
            log_probs = np.where(
                is_labeled,
                np.where(labels == 1, log_toxic, log_clean),
                np.logaddexp(log_clean, log_toxic),
            )
            log_likelihood = counts @ log_probs / max(counts.sum(), 1)
            if log_likelihood < best_log_likelihood + _TOLERANCE:
                return model
            best_log_likelihood = log_likelihood
            posteriors = sigmoid(log_toxic - log_clean)

    @classmethod
    def _from_posteriors(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        posteriors: np.ndarray,
        has_both_labels: bool,
    ) -> LabelModel:
        n_lfs = votes.shape[1]
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * n_lfs)
            .astype(float)
        )
        weights = counts * np.stack([1 - posteriors, posteriors])
        cooccurrence = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
        joint = cooccurrence.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
        # Smooth both labels towards the pooled rates, so an LF that never fires is uninformative.
        pooled = joint.sum(axis=0) + _SMOOTHING
        joint = joint + pooled / pooled.sum(axis=(2, 3), keepdims=True)
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        prior = (weights[1].sum() + _SMOOTHING) / (counts.sum() + 1)
        allowed_edges = has_both_labels | (np.linalg.det(joint) > 0).all(axis=0)
        return cls(
            prior,
            joint,
            _maximum_spanning_forest(_dependence(joint, prior) * allowed_edges),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_clean, log_toxic = self._log_joint(votes)
        return sigmoid(log_toxic - log_clean)

    @property
    def firing_rates(self) -> np.ndarray:
        """Probability that each LF fires given label 0 (first row) and label 1 (second row)."""
        return self.joint[:, :, 0, 1].sum(axis=2)

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each LF: the probability of label 1 given that it fires."""
        false_positives, true_positives = self.firing_rates * np.array(
            [[1 - self.prior], [self.prior]]
        )
        return true_positives / (false_positives + true_positives)

    @property
    def dependence(self) -> np.ndarray:
        """Conditional mutual information of each pair of LFs, given the label."""
        return _dependence(self.joint, self.prior)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        log_probs = np.log([[1 - self.prior], [self.prior]]) + np.zeros(len(votes))
        for lf, parent in enumerate(self.parents):
            table = self.joint[:, lf, parent]
            if parent == lf:
                table = table.sum(axis=2, keepdims=True).repeat(2, axis=2)
            conditional = table / table.sum(axis=1, keepdims=True)
            log_probs += np.log(conditional[:, votes[:, lf], votes[:, parent]])
        return log_probs


def _dependence(joint: np.ndarray, prior: float) -> np.ndarray:
    marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    mi_clean, mi_toxic = (joint * np.log(joint / marginal_product)).sum(axis=(3, 4))
    return (1 - prior) * mi_clean + prior * mi_toxic


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest over the positive ``edge_weights``."""
    parents = np.zeros(len(edge_weights), int)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights.max() > 0 else child
        ), True
    return parents
