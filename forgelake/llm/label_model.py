"""Generative label model that estimates class probabilities from noisy, correlated labelling functions (LFs).

Each vote is conditioned on the latent class and on the vote of at most one other LF. These dependencies form a
Chow-Liu forest (Chow and Liu, 1968) over the LFs' class-conditional mutual information, so redundant LFs are not
double-counted. Expectation maximisation fits the forest and its probability tables on the vote pattern counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SILENT, WEAK, STRONG = range(3)
UNLABELLED = -1

# Priors: an LF's vote distribution on negative and positive rows, and the class balance.
_PRIOR_VOTES = np.array([[0.985, 0.014, 0.001], [0.85, 0.05, 0.10]])
_PRIOR_CLASSES = np.array([0.9, 0.1])
_PRIOR_PSEUDOCOUNT = 2.0

# Minimum normalised conditional mutual information for an edge between two LFs. If weaker edges were allowed,
# the model could explain all agreement without the class.
_MIN_DEPENDENCE = 0.2

# When some labels are known, the total unlabelled weight is capped at the larger of this and the labelled weight.
_MIN_UNLABELLED_WEIGHT = 200


class LabelModel(NamedTuple):
    """A fitted model. ``tables[lf, class, parent vote, vote]`` holds probabilities. A root LF is its own parent."""

    class_shares: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    dependence: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        parent_votes = np.where(self.parents == lf_ids, SILENT, votes[:, self.parents])
        log_lik_neg, log_lik_pos = (
            np.log(self.tables[lf_ids, label, parent_votes, votes]).sum(axis=1)
            for label in (0, 1)
        )
        return sigmoid(
            log_lik_pos
            - log_lik_neg
            + np.log(self.class_shares[1] / self.class_shares[0])
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit on distinct rows of ``votes``, each seen ``counts`` times with a label of 0, 1 or ``UNLABELLED``.

    Labels are optional. Known labels anchor the classes, and unlabelled rows are downweighted so that they do not
    dominate. ``accuracies`` is the fraction of each LF's non-abstaining votes that fall on positive rows, and
    ``dependence`` is the pairwise class-conditional mutual information, normalised by the smaller entropy.
    """
    is_labelled = labels != UNLABELLED
    weights = counts.astype(float)
    if is_labelled.any() and not is_labelled.all():
        weights[~is_labelled] *= min(
            1.0,
            max(weights[is_labelled].sum(), _MIN_UNLABELLED_WEIGHT)
            / weights[~is_labelled].sum(),
        )

    def refit(positive_probs: np.ndarray, weights: np.ndarray) -> LabelModel:
        return _m_step(votes, weights * np.stack([1 - positive_probs, positive_probs]))

    model = refit(np.maximum(labels, 0), weights * is_labelled)
    for _ in range(max_iter):
        prev_model = model
        model = refit(np.where(is_labelled, labels, model.posterior(votes)), weights)
        if np.allclose(prev_model.tables, model.tables, atol=1e-5):
            break
    return model


def _m_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Estimate the model parameters, weighting row ``i`` by ``expected_counts[c, i]`` for class ``c``."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = (
        (votes[:, :, None] == np.arange(3))
        .reshape(len(votes), 3 * len(lf_ids))
        .astype(float)
    )
    joint_counts = np.stack(
        [one_hot.T * weights @ one_hot for weights in expected_counts]
    ).reshape(2, len(lf_ids), 3, len(lf_ids), 3)
    # Axes: LF, other LF, class, other LF's vote, this LF's vote.
    joint_counts = joint_counts.transpose(3, 1, 0, 2, 4)
    marginal_product = joint_counts.sum(axis=3, keepdims=True) * joint_counts.sum(
        axis=4, keepdims=True
    )
    lift = (joint_counts * joint_counts.sum(axis=(3, 4), keepdims=True) + 1e-12) / (
        marginal_product + 1e-12
    )
    mutual_info = (joint_counts * np.log(lift)).sum(axis=(2, 3, 4))
    dependence = mutual_info / (
        np.minimum.outer(mutual_info.diagonal(), mutual_info.diagonal()) + 1
    )

    parents = _spanning_forest(dependence)
    marginal_counts = joint_counts[lf_ids, lf_ids].sum(axis=2, keepdims=True)
    vote_counts = np.where(
        (parents == lf_ids)[:, None, None, None],
        marginal_counts,
        joint_counts[lf_ids, parents],
    )
    smoothed = vote_counts + _PRIOR_PSEUDOCOUNT * _PRIOR_VOTES[:, None, :]
    class_counts = expected_counts.sum(axis=1) + _PRIOR_PSEUDOCOUNT * _PRIOR_CLASSES
    non_abstains = (
        marginal_counts[:, :, 0, WEAK:]
        + _PRIOR_CLASSES[:, None] * _PRIOR_VOTES[:, WEAK:]
    ).sum(axis=2)
    tables = smoothed / smoothed.sum(axis=3, keepdims=True)
    return LabelModel(
        class_counts / class_counts.sum(),
        parents,
        tables,
        non_abstains[:, 1] / non_abstains.sum(axis=1),
        dependence,
    )


def _spanning_forest(dependence: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest (Prim's algorithm). Independent LFs remain roots."""
    parents = np.arange(len(dependence))
    best_weights = np.full(len(dependence), _MIN_DEPENDENCE)
    unvisited = np.ones(len(dependence), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (dependence[node] > best_weights)
        parents[improved], best_weights[improved] = node, dependence[node, improved]
    return parents
