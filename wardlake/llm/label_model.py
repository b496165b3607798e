"""A generative model of noisy labelling function (LF) votes, given a mostly unobserved label.

As in data programming (Ratner et al., 2016), LF accuracies are estimated from their agreement.
Conditionally correlated LFs would be double-counted, so each LF may also depend on one other.
These dependencies form the maximum spanning tree over conditional mutual information
(Friedman et al., 1997), which is rebuilt in each expectation maximisation (EM) iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FIT_ITERATIONS = 30

# Prior pseudo-counts and LF vote rates for each label. They smooth the estimates and break the
# symmetry between the labels: a vote is evidence for label 1.
_PRIOR_EXAMPLES = np.array([20.0, 2.0])
_PRIOR_VOTE_RATES = np.array([0.002, 0.2])


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured label model. `joint[y, i, a, j, b]` is P(label = y, LF i = a, LF j = b)."""

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        guesses: np.ndarray,
    ) -> LabelModel:
        """Fit the model with EM on distinct rows of 0/1 votes, weighted by `counts`.

        `labels` is NaN for unlabelled rows, and `guesses` holds their initial probabilities.
        """
        one_hot = np.eye(2)[votes].reshape(len(votes), 2 * votes.shape[1])
        shape = (votes.shape[1], 2) * 2
        rates = np.tile(
            np.column_stack([1 - _PRIOR_VOTE_RATES, _PRIOR_VOTE_RATES]), shape[0]
        )
        prior = np.einsum("y,yi,yj->yij", _PRIOR_EXAMPLES, rates, rates)
        for _ in range(_FIT_ITERATIONS):
            positive_probs = np.where(np.isnan(labels), guesses, labels)
            weights = (counts * (1 - positive_probs), counts * positive_probs)
            expected_counts = prior + [
                (one_hot.T * weight) @ one_hot for weight in weights
            ]
            joint = expected_counts.reshape(2, *shape) / (
                counts.sum() + _PRIOR_EXAMPLES.sum()
            )
            model = cls(
                joint, _maximum_spanning_tree(_conditional_mutual_information(joint))
            )
            guesses = model.posterior(votes)
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """P(label = 1 | vote = 1) for each LF."""
        vote_probs = self.joint[:, :, 1, 0, :].sum(axis=-1)
        return vote_probs[1] / vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Conditional mutual information of each pair of LFs given the label, in nats."""
        return _conditional_mutual_information(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_probs = np.log(self.joint[:, 0, :, 0, :].sum(axis=-1))[:, votes[:, 0]]
        for child, parent in enumerate(self.parents[1:], start=1):
            pair_probs = self.joint[:, parent, :, child, :]
            conditional_probs = pair_probs / pair_probs.sum(axis=-1, keepdims=True)
            log_probs += np.log(conditional_probs)[:, votes[:, parent], votes[:, child]]
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=2, keepdims=True)
    label_probs = marginal_i.sum(axis=2, keepdims=True)
    return (joint * np.log(joint * label_probs / (marginal_i * marginal_j))).sum(
        axis=(0, 2, 4)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
