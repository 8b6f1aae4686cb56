"""A generative label model that combines labeling function (LF) votes into a label probability.

Given the latent label, the probability that an LF fires may also depend on one other LF, its parent. The parents form
a maximum spanning forest of the dependencies (Chow and Liu, 1968), so correlated LFs are not counted as independent
evidence. Only a significant positive correlation adds an edge; if every edge were allowed, the votes could be
explained without the label. Expectation-maximisation fits the forest and the probabilities to vote pattern counts.
"""

import logging
from dataclasses import dataclass

import numpy as np

log = logging.getLogger(__name__)

MAX_ROUNDS = 500
CONVERGED_WITHIN = 1e-7
# Prior probability that an LF fires on a negative and on a positive document, weighted as one observation.
PRIOR_FIRE_RATES = np.array([0.01, 0.5])


@dataclass(frozen=True)
class LabelModel:
    """A fitted model, parameterised by `fire_chances[lf, label, parent fired]`. Root LFs have -1 in `parents`.

    `accuracies` holds each LF's probability of a positive label given that it fires. `correlations` holds the pairwise
    correlations between LFs, conditional on the label.
    """

    positive_share: float
    parents: np.ndarray
    fire_chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of 0/1 votes."""
        fire_probs = self.fire_chances[
            np.arange(votes.shape[1]), :, _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(
            np.where(votes[..., None] == 1, fire_probs, 1 - fire_probs)
        ).sum(axis=1)
        prior_odds = self.positive_share / (1 - self.positive_share)
        return sigmoid(
            log_likelihoods[:, 1] - log_likelihoods[:, 0] + np.log(prior_odds)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of 0/1 votes weighted by `counts`. `labels` is 0, 1 or NaN (unknown); all may be NaN."""
    is_labeled = ~np.isnan(labels)
    posteriors = np.where(is_labeled, labels, 1 - 0.3 ** votes.sum(axis=1))
    for _ in range(MAX_ROUNDS):
        model = _fit_max_likelihood(
            votes, np.stack([1 - posteriors, posteriors]) * counts
        )
        posteriors, prev_posteriors = (
            np.where(is_labeled, labels, model.posterior(votes)),
            posteriors,
        )
        if np.abs(posteriors - prev_posteriors).max(initial=0) < CONVERGED_WITHIN:
            break
    else:
        log.warning(
            "the label model's posteriors still moved after %d rounds", MAX_ROUNDS
        )
    return model


def _fit_max_likelihood(votes: np.ndarray, soft_counts: np.ndarray) -> LabelModel:
    """Run the M-step. `soft_counts[label, row]` is the expected number of documents with that label and vote row."""
    one_hot_votes = np.stack([1 - votes, votes], axis=2).astype(float)
    joint_counts = np.einsum(
        "yn,nia,njb->yijab", soft_counts, one_hot_votes, one_hot_votes, optimize=True
    )
    fire_counts = soft_counts @ votes
    expected_counts = (
        fire_counts[:, :, None]
        * fire_counts[:, None]
        / (soft_counts.sum(axis=1) + 1e-9)[:, None, None]
    )
    covariance = (joint_counts[..., 1, 1] - expected_counts).sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    # An edge adds two parameters, which the Bayesian information criterion penalises by log(number of documents).
    parents = _max_spanning_forest(
        np.where(
            covariance > 0,
            _conditional_mutual_information(joint_counts) - np.log1p(soft_counts.sum()),
            0,
        )
    )
    parent_states = _parent_votes(votes, parents)
    parent_states = np.stack([1 - parent_states, parent_states], axis=2)
    n_fired = np.einsum("yn,ni,nip->iyp", soft_counts, votes, parent_states)
    n_total = np.einsum("yn,nip->iyp", soft_counts, parent_states)
    return LabelModel(
        positive_share=(soft_counts[1].sum() + 0.1) / (soft_counts.sum() + 1),
        parents=parents,
        fire_chances=(n_fired + PRIOR_FIRE_RATES[:, None]) / (n_total + 1),
        accuracies=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(std, std),
    )


def _conditional_mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    """Return the mutual information of each LF pair given the label, scaled by the number of documents."""
    joint_counts = joint_counts + 1e-9
    expected = (
        joint_counts.sum(4, keepdims=True)
        * joint_counts.sum(3, keepdims=True)
        / joint_counts.sum((3, 4), keepdims=True)
    )
    return (joint_counts * np.log(joint_counts / expected)).sum((0, 3, 4))


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    parents = np.full(len(weights), -1)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if weights[parent, child] > 0 else -1
        ), True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
