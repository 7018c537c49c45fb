"""A binary linear-chain conditional random field (CRF), vectorized across sequences."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_SCORE_LIMIT = 30.0


class LinearChainCRF(NamedTuple):
    """A CRF that scores a labelling by summing the feature `weights` of positive tokens and the label `transitions`."""

    weights: (
        np.ndarray
    )  # indexed by feature id; id 0 means no feature and has zero weight
    transitions: np.ndarray  # indexed by [previous label, next label]

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's probability of being positive. `features` has shape (feature types, tokens)."""
        forward, backward, _ = self._messages(features, offsets)
        return _odds_to_probability(forward * backward)

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `marginals` and the expected transition counts."""
        forward, backward, emissions = self._messages(features, offsets)
        non_initial = _non_initial_tokens(offsets)
        prev_odds = np.stack([np.ones(len(non_initial)), forward[non_initial - 1]])
        next_odds = np.stack(
            [np.ones(len(non_initial)), emissions[non_initial] * backward[non_initial]]
        )
        pairs = (
            prev_odds[:, None] * np.exp(self.transitions)[:, :, None] * next_odds[None]
        )
        return _odds_to_probability(forward * backward), (
            pairs / pairs.sum(axis=(0, 1))
        ).sum(axis=2)

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's forward message, backward message and emission as positive-to-negative odds."""
        emissions = np.exp(
            np.clip(self.weights[features].sum(axis=0), -_SCORE_LIMIT, _SCORE_LIMIT)
        )
        is_boundary = np.zeros(len(emissions) + 1, bool)
        is_boundary[offsets] = True
        transition_matrix = np.exp(self.transitions)
        forward = emissions * _forward_messages(
            emissions, is_boundary[:-1], transition_matrix
        )
        return (
            forward,
            _forward_messages(emissions[::-1], is_boundary[:0:-1], transition_matrix.T)[
                ::-1
            ],
            emissions,
        )


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    steps: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with per-feature L2 penalties, using resilient backpropagation (Rprop)."""
    n_features = len(penalties)
    non_initial = _non_initial_tokens(offsets)
    observed = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    penalties = np.append(penalties, np.ones(4))
    params = np.zeros(n_features + 4)
    step_sizes = np.full(n_features + 4, 0.25)
    prev_signs = np.zeros(n_features + 4)
    for _ in range(steps):
        marginals, expected = LinearChainCRF(
            params[:n_features], params[n_features:].reshape(2, 2)
        ).expectations(features, offsets)
        feature_gradient = sum(
            np.bincount(feature_ids, labels - marginals, n_features)
            for feature_ids in features
        )
        signs = np.sign(
            np.append(feature_gradient, observed - expected.ravel())
            - penalties * params
        )
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        params[1:] += (prev_signs * step_sizes)[1:]
    return LinearChainCRF(params[:n_features], params[n_features:].reshape(2, 2))


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)


def _non_initial_tokens(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all tokens except the first of each sequence."""
    return np.setdiff1d(np.arange(offsets[-1]), offsets, assume_unique=True)


def _forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Compute each token's incoming message, as odds, from all earlier tokens in its sequence.

    The recurrence is sequential, so tokens are reshaped into a square matrix and vectorized across its rows.
    The first pass multiplies each row's 2 x 2 matrices to derive the rows' initial states; the second computes the
    per-token messages.
    """
    width = math.isqrt(len(emissions)) + 1
    padding = (0, width * width - len(emissions))
    emission_grid, start_mask = (
        np.pad(values, padding, constant_values=1).reshape(width, width).T.copy()
        for values in (emissions, is_start)
    )

    def apply_transition(state: np.ndarray, column: int) -> np.ndarray:
        return np.where(
            start_mask[column],
            state.sum(axis=-2, keepdims=True),
            transition_matrix.T @ state,
        )

    products = np.repeat(np.eye(2)[:, :, None], width, axis=2)
    for column in range(width):
        products = apply_transition(products, column)
        products[:, 1] *= emission_grid[column]
        products /= products[0, 0]

    state, initial_state = np.empty((2, width)), np.ones(2)
    for row in range(width):
        state[:, row] = initial_state
        initial_state = initial_state @ products[:, :, row]
        initial_state /= initial_state[0]

    messages = np.empty((width, width))
    for column in range(width):
        state = apply_transition(state, column)
        messages[column] = state[1] / state[0]
        state[0], state[1] = 1, messages[column] * emission_grid[column]
    return messages.T.ravel()[: len(emissions)]
