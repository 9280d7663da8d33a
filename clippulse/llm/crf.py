"""A linear-chain conditional random field with binary tags and hashed features.

Follows Lafferty, McCallum and Pereira (2001). A batch is concatenated into one chain with no
transitions across sequence boundaries. Forward-backward is a prefix product of 2 x 2 matrices,
computed with a recursive parallel scan so that long sequences need few vectorised operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 20

# Clipping bound that keeps tag odds and their products from overflowing or underflowing.
_MAX_LOG_ODDS = 30.0


class TokenSequences(NamedTuple):
    """Sequences of tokens. ``features[i][t]`` is the index of token ``t``'s ``i``-th feature."""

    features: np.ndarray
    bounds: np.ndarray


class LinearChainCRF:
    """A binary CRF. A tag sequence's score sums ``bias`` and the feature ``weights`` for each token
    tagged 1, plus ``transitions[a][b]`` for each transition from tag ``a`` to tag ``b``.
    """

    def __init__(
        self, weights: np.ndarray, bias: float, transitions: np.ndarray
    ) -> None:
        self.weights = weights
        self.bias = bias
        self.transitions = transitions

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        epochs: int = 6,
        learning_rate: float = 1.0,
        l2_penalty: float = 1e-3,
    ) -> LinearChainCRF:
        """Maximise the likelihood of the tags with AdaGrad, taking one step per batch per epoch.

        If no training token is tagged 1, the model never predicts that tag.
        """
        batches = [(tokens, tags) for tokens, tags in batches if len(tags)]
        positive_count = sum(np.count_nonzero(tags) for _, tags in batches)
        model = cls(
            np.zeros(2**FEATURE_BITS, np.float32), -_MAX_LOG_ODDS, np.zeros((2, 2))
        )
        if not positive_count:
            return model
        model.bias = float(
            np.log(
                positive_count
                / (sum(len(tags) for _, tags in batches) - positive_count + 1)
            )
        )
        weight_sum_sq = np.ones_like(model.weights)
        bias_sum_sq = 1
        transition_sum_sq = np.ones((2, 2))
        for _ in range(epochs):
            for tokens, tags in batches:
                token_grad, transition_grad = model.gradient(tokens, tags)
                feature_ids, inverse = np.unique(
                    tokens.features.ravel(), return_inverse=True
                )
                weight_grad = np.bincount(
                    inverse, np.tile(token_grad, len(tokens.features))
                )
                weight_grad -= l2_penalty * model.weights[feature_ids]
                weight_sum_sq[feature_ids] += weight_grad**2
                bias_sum_sq += token_grad.sum() ** 2
                transition_sum_sq += transition_grad**2
                model.weights[feature_ids] += (
                    learning_rate * weight_grad / np.sqrt(weight_sum_sq[feature_ids])
                )
                model.bias += learning_rate * token_grad.sum() / np.sqrt(bias_sum_sq)
                model.transitions += (
                    learning_rate * transition_grad / np.sqrt(transition_sum_sq)
                )
        return model

    def marginals(self, tokens: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        _, forward, backward = self._forward_backward(tokens)
        return _normalize(forward * backward)[1]

    def gradient(
        self, tokens: TokenSequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to token scores and transitions."""
        potentials, forward, backward = self._forward_backward(tokens)
        non_starts = np.flatnonzero(~_sequence_start_mask(tokens))
        pair_marginals = _normalize(
            forward[:, None, non_starts - 1] * (potentials * backward)[..., non_starts]
        )
        observed_counts = np.bincount(
            2 * tags[non_starts - 1] + tags[non_starts], minlength=4
        ).reshape(2, 2)
        return tags - _normalize(forward * backward)[
            1
        ], observed_counts - pair_marginals.sum(axis=2)

    def _forward_backward(self, tokens: TokenSequences) -> tuple[np.ndarray, ...]:
        """Return the potentials and the forward and backward messages.

        ``potentials[a][b][t]`` is the weight of tag ``b`` at token ``t`` following tag ``a``.
        """
        scores = (
            self.weights.take(tokens.features).sum(axis=0, dtype=np.float64) + self.bias
        )
        potentials = np.where(
            _sequence_start_mask(tokens), 1.0, np.exp(self.transitions)[..., None]
        )
        potentials[:, 1] *= np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        backward = np.ones((2, len(scores)))
        backward[:, :-1] = _prefix_products(potentials.transpose(1, 0, 2)[..., :0:-1])[
            :, ::-1
        ]
        return potentials, _prefix_products(potentials), backward


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Multiply the row vector ``(1, 1)`` by each prefix of ``matrices``, scaled to sum to 1."""
    size = matrices.shape[2]
    vectors = np.ones((2, size + 1))
    if size > 1:
        left = matrices[..., : size - 1 : 2]
        right = matrices[..., 1::2]
        pair_products = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        vectors[:, 2::2] = _prefix_products(_normalize(pair_products))
    prev_vectors = vectors[:, :size:2]
    even_matrices = matrices[..., ::2]
    vectors[:, 1::2] = _normalize(
        prev_vectors[0] * even_matrices[0] + prev_vectors[1] * even_matrices[1]
    )
    return vectors[:, 1:]


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(values.ndim - 1)))


def _sequence_start_mask(tokens: TokenSequences) -> np.ndarray:
    is_start = np.zeros(tokens.bounds[-1] + 1, bool)
    is_start[tokens.bounds] = True
    return is_start[:-1]
