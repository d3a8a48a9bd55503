"""Generative label model for weak supervision: combine noisy labelling function votes into probabilistic labels."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.features import sigmoid

_SMOOTHING = 0.05
_TOLERANCE = 1e-6
# Minimum correlation to model as a dependency. Including weaker ones would stop agreement counting as evidence.
_ECHO = 0.7


@dataclass(frozen=True)
class LabelModel:
    """Model in which each labelling function (LF) depends on a latent binary label and at most one parent LF.

    `joint[y, i, a, j, b]` is the probability that LF `i` votes `a` and LF `j` votes `b` given label `y`,
    where 1 means fire and 0 means abstain. The parents form a maximum spanning forest over the correlations,
    so highly correlated LFs are not counted as independent evidence.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit by expectation maximisation until the log-likelihood stops improving.

        `counts` is the number of documents per row of `votes`. `labels` is 0 or 1 where known, and NaN otherwise.
        """
        is_labelled = ~np.isnan(labels)
        counts = counts.astype(float)
        posteriors = np.where(is_labelled, labels, 1 - 0.25 ** votes.sum(axis=1))
        log_likelihood = -np.inf
        while True:
            model = cls._estimate(
                votes, np.stack((counts * (1 - posteriors), counts * posteriors))
            )
            log_prob_neg, log_prob_pos = model._log_probabilities(votes)
            posteriors = np.where(
                is_labelled, labels, sigmoid(log_prob_pos - log_prob_neg)
            )
            row_log_probs = np.where(
                is_labelled,
                np.where(labels == 1, log_prob_pos, log_prob_neg),
                np.logaddexp(log_prob_neg, log_prob_pos),
            )
            prev_log_likelihood = log_likelihood
            log_likelihood = counts @ row_log_probs / max(counts.sum(), 1)
            if log_likelihood - prev_log_likelihood < _TOLERANCE:
                return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_prob_neg, log_prob_pos = self._log_probabilities(votes)
        return sigmoid(log_prob_pos - log_prob_neg)

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF fires, given label 0 and given label 1."""
        return np.einsum("yii->yi", self.joint[:, :, 1, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of label 1 given that it fires."""
        false_positives, true_positives = self.firing_rates * [
            [1 - self.prior],
            [self.prior],
        ]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after conditioning on the label."""
        rates = self.firing_rates
        covariance_by_label = (
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot([1 - self.prior, self.prior], covariance_by_label, 1)
        return covariance / np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        n_lfs = votes.shape[1]
        one_hot_votes = (
            np.stack((1 - votes, votes), axis=2)
            .reshape(len(votes), 2 * n_lfs)
            .astype(float)
        )
        # Smooth with a fractional pseudo-document on which every LF votes independently and uniformly at random.
        pseudocounts = 1 + np.kron(np.eye(n_lfs), [[1, -1], [-1, 1]])
        totals = weights.sum(axis=1) + 4 * _SMOOTHING
        pair_counts = np.stack(
            [
                (one_hot_votes.T * weight) @ one_hot_votes + _SMOOTHING * pseudocounts
                for weight in weights
            ]
        )
        joint = (pair_counts / totals[:, None, None]).reshape(2, n_lfs, 2, n_lfs, 2)
        independent_model = cls(
            float(totals[1] / totals.sum()), joint, np.arange(n_lfs)
        )
        return replace(
            independent_model,
            parents=_maximum_spanning_forest(independent_model.correlations),
        )

    def _log_probabilities(self, votes: np.ndarray) -> np.ndarray:
        lf_indices = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, lf_indices, votes, self.parents, parent_votes]
        parent_marginals = self.joint[
            :, self.parents, parent_votes, self.parents, parent_votes
        ]
        conditional_probs = joint_probs / np.where(
            self.parents == lf_indices, 1, parent_marginals
        )
        return np.log(conditional_probs).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, dropping edges below `_ECHO`. A root is its own parent."""
    parents = np.arange(len(weights))
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        parent, child = divmod(
            np.where(visited[:, None] & ~visited, weights, -np.inf).argmax(),
            len(weights),
        )
        parents[child], visited[child] = (
            parent if weights[parent, child] >= _ECHO else child
        ), True
    return parents
