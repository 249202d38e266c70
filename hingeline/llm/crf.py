"""A linear-chain conditional random field (CRF) for BIO tagging.

Each token has one value per feature *template*. ``features`` is a list with one array of these
values per template, and the model has one weight table per template.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from hingeline.llm.arrays import run_offsets

OUTSIDE, BEGIN, INSIDE = range(3)
N_TAGS = 3
# Fixed score for the invalid OUTSIDE -> INSIDE transition.
FORBIDDEN_SCORE = -1000.0

# Training hyperparameters for Adam on mini-batches of token segments.
SEGMENT_TOKENS = 48
SEGMENTS_PER_BATCH = 192
LEARNING_RATE = 0.08
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights[template][value, tag]`` and ``transitions[previous_tag, tag]``."""

    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission score for each token and tag."""
        pairs = zip(self.weights, features, strict=True)
        return sum(table.take(values, axis=0) for table, values in pairs)

    def best_tags(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each sequence, with ``OUTSIDE`` as the start and end state.

        A token is tagged ``OUTSIDE`` directly if no transition could offset that tag's emission
        margin. These tokens split a sequence into independent segments, decoded as one batch.
        """
        entry_gain = (self.transitions - self.transitions[:, [OUTSIDE]]).max(axis=0)
        exit_gain = (self.transitions - self.transitions[[OUTSIDE]])[:, :INSIDE].max(
            axis=1
        )
        # A following INSIDE would have to be retagged BEGIN, at a cost based on its own scores.
        retag_cost = emissions[:, INSIDE] - emissions[:, BEGIN]
        retag_cost += (self.transitions[INSIDE] - self.transitions[BEGIN]).max()
        retag_cost = (
            np.append(retag_cost[1:], -np.inf) - self.transitions[OUTSIDE, BEGIN]
        )
        is_ambiguous = np.zeros(len(emissions), bool)
        for tag in (BEGIN, INSIDE):
            next_gain = np.maximum(
                exit_gain[tag], self.transitions[tag, INSIDE] + retag_cost
            )
            is_ambiguous |= (
                emissions[:, tag] + entry_gain[tag] + next_gain >= emissions[:, OUTSIDE]
            )

        positions = np.flatnonzero(is_ambiguous)
        sequence_ids = np.searchsorted(offsets, positions, "right")
        segment_offsets = run_offsets(
            positions - np.arange(len(positions)), sequence_ids
        )
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[positions] = viterbi(
            emissions[positions], self.transitions, segment_offsets
        )
        return tags


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the best tags for non-empty sequences, with ``OUTSIDE`` as the start and end state."""
    length_order = np.argsort(-np.diff(offsets))
    starts = offsets[:-1][length_order]
    lengths = np.diff(offsets)[length_order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    scores = np.tile(
        np.where(np.arange(N_TAGS) == OUTSIDE, 0.0, -np.inf), (len(starts), 1)
    )
    backpointers = np.empty((len(emissions), N_TAGS), np.int8)
    for step, n_active in enumerate(active_counts):
        positions = starts[:n_active] + step
        path_scores = scores[:n_active, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        scores[:n_active] = path_scores.max(axis=1) + emissions[positions]
    current_tags = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    tags = np.empty(len(emissions), np.int8)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + step
        tags[positions] = current_tags[:n_active]
        current_tags[:n_active] = backpointers[positions, current_tags[:n_active]]
    return tags


def fit_crf(
    features: Sequence[np.ndarray],
    cardinalities: Sequence[int],
    tags: np.ndarray,
    steps: int = 300,
    l2_penalty: float = 1e-3,
    seed: int = 0,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood per segment."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros((N_TAGS + sum(cardinalities), N_TAGS), np.float32)
    transitions, *weights = np.split(
        parameters, np.cumsum([N_TAGS, *cardinalities[:-1]])
    )
    model = LinearChainCRF(weights, transitions)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    starts = np.flatnonzero(tags != INSIDE)
    for step in range(1, steps + 1):
        transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
        indices = (
            rng.choice(starts, SEGMENTS_PER_BATCH) + np.arange(SEGMENT_TOKENS)[:, None]
        )
        indices %= len(tags)
        grad = log_likelihood_gradient(
            model, [values[indices] for values in features], tags[indices]
        )
        grad = grad / SEGMENTS_PER_BATCH - l2_penalty * parameters
        first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-8
        parameters += LEARNING_RATE * (1 - step / steps) * first_moment / scale
    transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
    return model


def log_likelihood_gradient(
    model: LinearChainCRF, features: Sequence[np.ndarray], tags: np.ndarray
) -> np.ndarray:
    """Compute observed minus expected feature counts using the forward-backward algorithm.

    Each column of ``tags`` is a sequence. The result has the transition rows first, followed by
    the rows for each template.
    """
    emissions = model.emissions(features).astype(np.float64)
    potentials = np.exp(emissions - emissions.max(axis=-1, keepdims=True))
    exp_transitions = np.exp(model.transitions.astype(np.float64))
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    forward[0] = _normalise(exp_transitions[OUTSIDE] * potentials[0])
    for step in range(1, len(potentials)):
        forward[step] = _normalise(
            forward[step - 1] @ exp_transitions * potentials[step]
        )
        backward[-step - 1] = _normalise(
            backward[-step] * potentials[-step] @ exp_transitions.T
        )
    one_hot = np.eye(N_TAGS)[tags]
    residuals = one_hot - _normalise(forward * backward)

    messages = potentials[1:] * backward[1:]
    messages /= (forward[:-1] @ exp_transitions * messages).sum(axis=-1, keepdims=True)
    observed, expected = (
        np.tensordot(*pair, axes=([0, 1], [0, 1]))
        for pair in ((one_hot[:-1], one_hot[1:]), (forward[:-1], messages))
    )
    grads = [observed - expected * exp_transitions]
    grads[0][OUTSIDE] += residuals[0].sum(axis=0)
    tag_residuals = residuals.reshape(-1, N_TAGS).T.copy()
    for table, values in zip(model.weights, features):
        grads.append(
            np.stack(
                [np.bincount(values.ravel(), r, len(table)) for r in tag_residuals], 1
            )
        )
    return np.concatenate(grads)


def _normalise(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=-1, keepdims=True)
