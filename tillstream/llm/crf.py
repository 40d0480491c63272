"""A binary linear-chain conditional random field (CRF), vectorised over many sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstream.llm.batches import lengths_to_offsets
from tillstream.llm.training import minimise, sigmoid

_ITEMS_PER_BATCH = 1 << 14


@dataclass(frozen=True, eq=False)
class LinearChainCRF:
    """A CRF with unary score ``features @ weights`` for label 1 and transition score ``agreement`` for equal labels.

    Sequences are passed concatenated, along with their ``lengths``, which must be positive.
    """

    weights: np.ndarray
    agreement: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 0.5,
    ) -> LinearChainCRF:
        """Fit the model by maximising the L2-regularised conditional log-likelihood of the labels."""

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = cls(params[:-1], params[-1]).surprise(
                features, labels, lengths
            )
            return (
                nll + l2_penalty * params @ params,
                gradient + 2 * l2_penalty * params,
            )

        best_params = minimise(loss, np.zeros(features.shape[1] + 1))
        return cls(best_params[:-1], float(best_params[-1]))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        return self.smooth(features @ self.weights, lengths)

    def smooth(self, unary_scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginals for precomputed unary scores (``features @ weights``)."""
        forward, backward = self._forward_backward(unary_scores, lengths)
        return sigmoid(forward + backward - unary_scores)

    def surprise(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to ``weights`` and ``agreement``."""
        unary_scores = features @ self.weights
        forward, backward = self._forward_backward(unary_scores, lengths)
        last_idx = lengths_to_offsets(lengths)[1:] - 1
        left_idx = np.delete(np.arange(len(unary_scores)), last_idx)
        log_partition = (
            np.logaddexp(self.agreement, forward[left_idx]).sum()
            + np.logaddexp(0, forward[last_idx]).sum()
        )
        left = forward[left_idx]
        right = backward[left_idx + 1]
        expected_agreements = sigmoid(
            self.agreement + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        ).sum()
        observed_agreements = np.sum(labels[left_idx] == labels[left_idx + 1])
        gradient = np.append(
            (sigmoid(forward + backward - unary_scores) - labels) @ features,
            expected_agreements - observed_agreements,
        )
        return (
            log_partition
            - unary_scores @ labels
            - self.agreement * observed_agreements,
            gradient,
        )

    def _forward_backward(
        self, unary_scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log-odds. Both include the item's own unary score."""
        return (
            self._forward(unary_scores, lengths),
            self._forward(unary_scores[::-1], lengths[::-1])[::-1],
        )

    def _forward(self, unary_scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        forward = unary_scores.copy()
        is_first = np.zeros(len(unary_scores), bool)
        is_first[lengths_to_offsets(lengths)[:-1]] = True
        # Batches overlap by one item, whose forward log-odds carry the sequence state into the next batch.
        for start in range(0, len(unary_scores), _ITEMS_PER_BATCH):
            batch, is_first[start] = slice(start, start + _ITEMS_PER_BATCH + 1), True
            forward[batch] = self._scan(forward[batch], is_first[batch])
        return forward

    def _scan(self, unary_scores: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        # Uniform transition probabilities at the start of each sequence keep the sequences independent.
        p_stay, p_switch = (
            np.where(is_first, 0.5, sigmoid(sign * self.agreement)) for sign in (1, -1)
        )
        p_positive = sigmoid(unary_scores)
        transitions = np.array([[p_stay, p_switch], [p_switch, p_stay]]) * [
            1 - p_positive,
            p_positive,
        ]
        prev_negative, prev_positive = np.roll(
            _prefix_products(transitions)[0], 1, axis=1
        )
        return unary_scores + np.log(
            (p_switch * prev_negative + p_stay * prev_positive)
            / (p_stay * prev_negative + p_switch * prev_positive)
        )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the prefix products of 2 x 2 matrices along the last axis, each up to a scale factor.

    A parallel prefix scan multiplies adjacent pairs to halve the problem, so it takes O(log n) array operations.
    """
    products = matrices.copy()
    if matrices.shape[-1] > 1:
        products[..., 1::2] = _prefix_products(
            _normalised_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = _normalised_matmul(
            products[..., 1:-1:2], matrices[..., 2::2]
        )
    return products


def _normalised_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return products / products.sum(axis=(0, 1))
