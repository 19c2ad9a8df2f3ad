"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Each token is represented by a tuple of attributes. Its features are the individual attributes and
the full tuple, for both the token and its neighbours. Sequences are packed by time step, longest
first, so each forward-backward and Viterbi step is vectorised across the whole batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from quayline.llm.batches import concat_ranges

CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)

TokenFeatures = tuple[str, ...]


class TokenSequences:
    """Packed, nonempty sequences of indices into a vocabulary of token attribute tuples."""

    def __init__(self, token_ids: np.ndarray, lengths: np.ndarray):
        by_length = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.steps = list(pairwise([0, *np.cumsum(batch_sizes).tolist()]))
        positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        seq_ids = by_length[concat_ranges(0, batch_sizes)]
        self.order = (np.cumsum(lengths) - lengths)[seq_ids] + positions
        remaining = lengths[seq_ids] - positions
        # Token IDs at each context offset, padded with -1 outside the sequence bounds.
        self.around = [
            np.where(
                (positions >= -offset) & (remaining > offset),
                token_ids.take(self.order + offset, mode="clip"),
                -1,
            )
            for offset in CONTEXT_OFFSETS
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with weights per (context offset, feature, label) and per label transition."""

    features: dict[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, vocabulary: Sequence[TokenFeatures], sequences: TokenSequences
    ) -> np.ndarray:
        """Return the Viterbi labels for each sequence, breaking ties by lowest label."""
        scores = self.emissions(
            _build_indicator_matrix(self.features, vocabulary), sequences
        )
        transitions = self.transitions.astype(scores.dtype)
        for (prev_start, _), (start, stop) in pairwise(sequences.steps):
            prev_scores = scores[prev_start : prev_start + stop - start].T.copy()
            scores[start:stop] += np.maximum.reduce(
                prev_scores[:, None] + transitions[:, :, None]
            ).T

        labels = np.empty(len(scores), np.int8)
        incoming_scores = transitions.T.copy()
        next_labels = labels[:0]
        for start, stop in reversed(sequences.steps):
            scores[start : start + len(next_labels)] += incoming_scores.take(
                next_labels, 0
            )
            labels[start:stop] = next_labels = scores[start:stop].argmax(1)
        unpacked = np.empty_like(labels)
        unpacked[sequences.order] = labels
        return unpacked

    def emissions(
        self, indicators: np.ndarray, sequences: TokenSequences
    ) -> np.ndarray:
        """Compute the emission score for each packed token and label."""
        scores = np.zeros((len(sequences.order), len(self.transitions)), np.float32)
        for weights, token_ids in zip(self.weights, sequences.around):
            scores += (indicators @ weights).astype(np.float32).take(token_ids, 0)
        return scores


def fit_crf(
    vocabulary: Sequence[TokenFeatures],
    sequences: TokenSequences,
    labels: np.ndarray,
    n_labels: int,
    l2_penalty: float = 0.05,
    iterations: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood with full-batch RMSProp."""
    names = dict.fromkeys(
        name for attrs in [*vocabulary, ()] for name in _feature_names(attrs)
    )
    features = {name: index for index, name in enumerate(names)}
    weights = np.zeros((len(CONTEXT_OFFSETS), len(features), n_labels))
    model = LinearChainCRF(features, weights, np.zeros((n_labels, n_labels)))
    indicators = _build_indicator_matrix(features, vocabulary)

    observed = np.eye(n_labels)[labels[sequences.order]]
    observed_transitions = sum(
        observed[prev_start : prev_start + stop - start].T @ observed[start:stop]
        for (prev_start, _), (start, stop) in pairwise(sequences.steps)
    )
    flat_indices = [
        (
            (token_ids % len(indicators))[:, None] * n_labels + np.arange(n_labels)
        ).ravel()
        for token_ids in sequences.around
    ]
    parameters = (model.weights, model.transitions)
    sq_grad_sums = [np.full_like(param, 1e-8) for param in parameters]
    for _ in range(iterations):
        expected, expected_transitions = compute_marginals(model, indicators, sequences)
        residuals = (observed - expected).ravel()
        token_grads = [
            np.bincount(i, residuals, len(indicators) * n_labels) for i in flat_indices
        ]
        feature_grads = indicators.T @ np.reshape(
            token_grads, (len(flat_indices), -1, n_labels)
        )
        grads = (feature_grads, observed_transitions - expected_transitions)
        for param, grad, sq_grad_sum in zip(parameters, grads, sq_grad_sums):
            grad = grad - l2_penalty * param
            sq_grad_sum *= 0.8
            sq_grad_sum += grad**2
            param += 0.2 * grad / np.sqrt(sq_grad_sum)
    return model


def compute_marginals(
    model: LinearChainCRF, indicators: np.ndarray, sequences: TokenSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get packed token label marginals and expected transition counts."""
    scores = model.emissions(indicators, sequences).astype(np.float64)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    transitions = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    transition_counts = np.zeros_like(transitions)
    step_pairs = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, _), (start, stop) in pairwise(sequences.steps)
    ]
    for prev, curr in step_pairs:
        forward[curr] = _normalise_rows(emissions[curr] * (forward[prev] @ transitions))
    for prev, curr in reversed(step_pairs):
        weighted_backward = _normalise_rows(emissions[curr] * backward[curr])
        backward[prev] = weighted_backward @ transitions.T
        normaliser = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
        transition_counts += transitions * (
            (forward[prev] / normaliser).T @ weighted_backward
        )
    return _normalise_rows(forward * backward), transition_counts


def _feature_names(attrs: TokenFeatures) -> list[tuple]:
    return [attrs, *enumerate(attrs)]


def _build_indicator_matrix(
    features: dict[tuple, int], vocabulary: Sequence[TokenFeatures]
) -> np.ndarray:
    """Multi-hot encode the known features of each vocabulary entry. The last row is for padding."""
    indicators = np.zeros((len(vocabulary) + 1, len(features)), np.float32)
    for row, attrs in enumerate([*vocabulary, ()]):
        indicators[
            row, [features[n] for n in _feature_names(attrs) if n in features]
        ] = 1
    return indicators


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
