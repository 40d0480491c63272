"""A generative label model for weak supervision with noisy, correlated voters (labelling functions).

The true label is latent. Conditioned on it, each vote depends on at most one other vote: the dependencies form a
Chow-Liu forest of the strongly correlated voters. Expectation-maximisation jointly estimates the class balance, the
forest and each voter's conditional probabilities, so correlated voters are not double-counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstream.llm.training import sigmoid

UNLABELLED = -1

_PRIOR_COUNT = 0.05
# Weaker dependencies are pruned: they could explain away the agreement that identifies the latent label.
_MIN_CORRELATION = 0.4
# Upweight labelled rows, or the far more numerous unlabelled rows would bias the classes towards fitting the votes.
_LABEL_WEIGHT = 20


@dataclass(frozen=True, eq=False)
class LabelModel:
    """``joint[y, a, b, i, j]`` is the joint probability of label y, vote a from voter i and vote b from voter j.

    ``parents`` holds each voter's parent in the dependency forest; a root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        max_iter: int = 100,
    ) -> LabelModel:
        """Fit to rows of binary ``votes`` weighted by ``counts``. Labels other than UNLABELLED are held fixed."""
        posteriors = np.where(
            labels == UNLABELLED, sigmoid(3.0 * votes.sum(axis=1) - 5.0), labels
        )
        weights = counts * np.where(labels == UNLABELLED, 1, _LABEL_WEIGHT)
        for _ in range(max_iter):
            joint = _estimate_joint(votes, weights, posteriors)
            model = cls(joint, _maximum_spanning_forest(np.abs(_correlations(joint))))
            prev_posteriors = posteriors
            posteriors = model.posterior(votes, labels)
            if np.abs(posteriors - prev_posteriors).max(initial=0) < 1e-6:
                break
        return model

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return P(label = 1 | votes) for each row, or the row's label if it is known."""
        voters = np.arange(len(self.parents))
        conditionals = self.joint / self.joint.sum(axis=1, keepdims=True)
        priors = self.joint[..., 0, 0].sum(axis=(1, 2))
        conditionals[..., voters, voters] = (
            self.joint[..., voters, voters] / priors[:, None, None, None]
        )
        log_likelihoods = np.log(
            conditionals[:, votes, votes[:, self.parents], voters, self.parents]
        ).sum(axis=2)
        log_odds = (
            log_likelihoods[1] - log_likelihoods[0] + np.log(priors[1] / priors[0])
        )
        return np.where(labels == UNLABELLED, sigmoid(log_odds), labels)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each voter: P(label = 1 | vote = 1)."""
        positive_vote_probs = np.diagonal(self.joint[:, 1, 1], axis1=1, axis2=2)
        return positive_vote_probs[1] / positive_vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise voter correlations after controlling for the label."""
        return _correlations(self.joint)


def _estimate_joint(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    one_hot = (1.0 - votes, votes.astype(float))
    weights = (counts * (1 - posteriors), counts * posteriors)
    joint = (
        np.array(
            [
                [[(a.T * weight) @ b for b in one_hot] for a in one_hot]
                for weight in weights
            ]
        )
        + _PRIOR_COUNT
    )
    return joint / joint.sum(axis=(0, 1, 2))


def _correlations(joint: np.ndarray) -> np.ndarray:
    marginal_i = joint[:, 1].sum(axis=1)
    marginal_j = joint[:, :, 1].sum(axis=1)
    expected = marginal_i * marginal_j / joint.sum(axis=(1, 2))
    std = np.sqrt(np.diagonal((marginal_i - expected).sum(axis=0)))
    return (joint[:, 1, 1] - expected).sum(axis=0) / np.outer(std, std)


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree (Prim's algorithm), with weak edges pruned."""
    parents = np.arange(len(edge_weights))
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        in_tree[child] = True
        if edge_weights[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents
