"""A generative label model that infers a latent binary label from noisy, possibly correlated voters.

Conditioned on the label, each voter depends on one other voter, and the dependencies form a tree (Chow and Liu, 1968;
Friedman, Geiger and Goldszmidt, 1997). This avoids double-counting voters with correlated errors.
Expectation-maximization learns the tree and its probability tables from the count of each vote combination. Known
labels anchor the fit but are optional.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Negative, abstain and positive votes.
VOTE_VALUES = np.array([-1, 0, 1])

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """The label ``prior`` and the pairwise vote probabilities ``joint[label, voter_a, voter_b, vote_a, vote_b]``.

    ``parent`` holds each voter's parent in the dependency tree. Voter 0 is the root and is its own parent.
    """

    prior: np.ndarray
    joint: np.ndarray
    parent: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the model with EM from rows of ``votes``, their ``counts`` and their 0/1 ``labels`` (NaN if unknown)."""
        probs = np.where(np.isnan(labels), votes.sum(axis=1) > 0, labels)
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(votes, counts * np.array([1 - probs, probs]))
            prev_probs = probs
            probs = np.where(np.isnan(labels), model.posterior(votes), labels)
            if counts @ np.abs(probs - prev_probs) <= _TOLERANCE * counts.sum():
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of votes."""
        joint_with_parent = self.joint[:, np.arange(len(self.parent)), self.parent]
        conditionals = joint_with_parent / joint_with_parent.sum(axis=2, keepdims=True)
        conditionals[:, 0] = joint_with_parent[:, 0].sum(axis=2, keepdims=True)
        log_ratios = np.log(conditionals[1] / conditionals[0])
        vote_log_ratios = log_ratios[
            np.arange(len(self.parent)), votes + 1, votes[:, self.parent] + 1
        ]
        return np.exp(
            -np.logaddexp(
                0, np.log(self.prior[0] / self.prior[1]) - vote_log_ratios.sum(axis=1)
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each voter's estimated accuracy, excluding abstentions."""
        (true_neg, _, false_pos), (false_neg, _, true_pos) = np.einsum(
            "l,lvvab->lav", self.prior, self.joint
        )
        return (true_neg + true_pos) / (true_neg + true_pos + false_neg + false_pos)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, conditioned on the label."""
        means = np.einsum("lvvab,a->lv", self.joint, VOTE_VALUES)
        products = np.einsum("lvwab,a,b->lvw", self.joint, VOTE_VALUES, VOTE_VALUES)
        covariances = np.einsum(
            "l,lvw->vw", self.prior, products - means[:, :, None] * means[:, None]
        )
        variances = self.prior @ (
            np.einsum("lvvab,a->lv", self.joint, VOTE_VALUES**2) - means**2
        )
        return covariances / np.sqrt(np.outer(variances, variances))

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> Self:
        """Run the M-step on rows weighted per label. One pseudo-count per label avoids zero probabilities."""
        n_voters = votes.shape[1]
        one_hot = (
            (votes[:, :, None] == VOTE_VALUES)
            .reshape(len(votes), n_voters * len(VOTE_VALUES))
            .astype(float)
        )
        pair_counts = (
            np.array(
                [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
            )
            + 1 / len(VOTE_VALUES) ** 2
        )
        totals = weights.sum(axis=1) + 1
        joint = (
            (pair_counts / totals[:, None, None])
            .reshape(2, n_voters, len(VOTE_VALUES), n_voters, len(VOTE_VALUES))
            .swapaxes(2, 3)
        )
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "l,lvwab->vw", totals, joint * np.log(joint / marginal_product)
        )
        return cls(totals / totals.sum(), joint, _maximum_spanning_tree(mutual_info))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parent = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        src, dst = np.unravel_index(cut_weights.argmax(), weights.shape)
        parent[dst], in_tree[dst] = src, True
    return parent
