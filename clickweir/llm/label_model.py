"""Generative label model that estimates the probability that a row is positive from noisy votes.

As in data programming (Ratner et al., 2016), the true label is latent and each voter (labelling function) has
unknown accuracies. To avoid double counting voters with correlated errors, each may also depend on one parent voter.
These dependencies form a tree of the strongest correlations conditional on the label (Friedman et al., "Bayesian
network classifiers", 1997). Expectation maximization (EM) needs only the row count of each vote pattern.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

SMOOTHING = 0.5
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model of binary votes.

    `fires[voter, label, parent_vote]` is the probability of a positive vote. `parents` is -1 for root voters.
    """

    prior: float
    parents: np.ndarray
    fires: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Self:
        """Fit to patterns of 0/1 `votes` that occur `counts` times, with `labels` that are 0, 1 or NaN for unknown."""
        posteriors = np.where(np.isnan(labels), 1 - 0.5 ** votes.sum(axis=1), labels)
        no_parents = np.full(votes.shape[1], -1)
        is_labelled = ~np.isnan(labels)
        if 0 < np.nansum(labels) < is_labelled.sum():
            initial_model = cls._estimate(
                votes[is_labelled], labels[is_labelled], counts[is_labelled], no_parents
            )
            posteriors = np.where(is_labelled, labels, initial_model.posterior(votes))
        model, posteriors = cls._converge(
            votes,
            labels,
            counts,
            posteriors,
            _build_dependency_tree(votes, posteriors, counts),
        )
        return cls._converge(
            votes,
            labels,
            counts,
            posteriors,
            _build_dependency_tree(votes, posteriors, counts),
        )[0]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        log_negative, log_positive = self._log_joint(votes)
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        voters = np.arange(len(self.parents))
        parent_votes = _parent_votes(votes, self.parents)
        vote_probs = np.stack(
            [self.fires[voters, label, parent_votes] for label in (0, 1)]
        )
        return np.log([[1 - self.prior], [self.prior]]) + np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)

    @classmethod
    def _converge(
        cls, votes, labels, counts, posteriors, parents
    ) -> tuple[Self, np.ndarray]:
        """Run EM until the mean log-likelihood per row improves by less than `TOLERANCE`."""
        best_log_likelihood = -np.inf
        while True:
            model = cls._estimate(votes, posteriors, counts, parents)
            log_negative, log_positive = model._log_joint(votes)
            posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
            log_probs = np.select(
                [labels == 0, labels == 1],
                [log_negative, log_positive],
                np.logaddexp(log_negative, log_positive),
            )
            log_likelihood = (log_probs * counts).sum() / max(counts.sum(), 1)
            if log_likelihood - best_log_likelihood < TOLERANCE:
                return model, posteriors
            best_log_likelihood = log_likelihood

    @classmethod
    def _estimate(cls, votes, posteriors, counts, parents) -> Self:
        weights = _class_weights(posteriors, counts)
        parent_votes = _parent_votes(votes, parents)
        vote_rates = (
            np.einsum("lp,pv->vl", weights, votes)
            + SMOOTHING * weights.sum(1) / max(counts.sum(), 1)
            + 1e-9
        ) / (weights.sum(1) + 2 * SMOOTHING)
        parent_masks = np.stack([parent_votes == 0, parent_votes == 1])
        positive_counts, total_counts = (
            np.einsum("lp,gpv->vlg", weights, mask)
            for mask in (parent_masks * votes, parent_masks)
        )
        vote_probs = (positive_counts + vote_rates[:, :, None]) / (total_counts + 1)
        correct_counts = np.einsum("lp,lpv->v", weights, np.stack([1 - votes, votes]))
        prior = (weights[1].sum() + SMOOTHING) / (counts.sum() + 2 * SMOOTHING)
        return cls(
            prior,
            parents,
            vote_probs,
            correct_counts / max(counts.sum(), 1),
            _conditional_correlations(votes, weights),
        )


def _class_weights(posteriors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.stack([(1 - posteriors) * counts, posteriors * counts])


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _conditional_correlations(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise correlations between voters, conditional on the label."""
    means = np.einsum("lp,pv->lv", weights, votes) / np.maximum(
        weights.sum(1, keepdims=True), 1e-12
    )
    deviations = votes[None] - means[:, None]
    covariance = np.einsum("lp,lpv,lpw->vw", weights, deviations, deviations)
    std = np.sqrt(np.diag(covariance)) + 1e-12
    return covariance / np.outer(std, std)


def _build_dependency_tree(
    votes: np.ndarray, posteriors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of statistically significant correlations."""
    edge_weights = (
        _conditional_correlations(votes, _class_weights(posteriors, counts)) ** 2
    )
    significance_threshold = 2 * np.log(counts.sum() + 2) / (counts.sum() + 1)
    parents = np.full(len(edge_weights), -1)
    best_weights = np.full(len(edge_weights), significance_threshold)
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_weights, -1).argmax()
        unvisited[voter] = False
        has_better_edge = unvisited & (edge_weights[voter] > best_weights)
        parents[has_better_edge], best_weights[has_better_edge] = (
            voter,
            edge_weights[voter, has_better_edge],
        )
    return parents
