"""Likelihood gradients and Viterbi decoding for a linear-chain conditional random field (CRF).

Tag 0 is the outside tag. ``transitions[a, b]`` is the score of transitioning from tag ``a`` to tag ``b``.
"""

from __future__ import annotations

import numpy as np


def compute_nll_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the total negative log-likelihood with respect to emissions and transitions.

    ``emissions`` has shape (position, tag, sequence) and the true ``tags`` have shape (position,
    sequence). Each gradient is the expected count from forward-backward minus the observed count.
    """
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for position, exp_emission in enumerate(exp_emissions):
        incoming = exp_transitions.T @ forward[position - 1] if position else 1
        exp_emission /= (exp_emission * incoming).sum(axis=0)
        forward[position] = exp_emission * incoming
    for position in range(len(exp_emissions) - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_emissions[position] * backward[position]
        )

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        emissions.dtype
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].mT
    ).sum(axis=0)
    return forward * backward - one_hot_tags, expected_transitions - (
        one_hot_tags[:-1] @ one_hot_tags[1:].mT
    ).sum(axis=0)


def compute_outside_tag_margins(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum score advantage over the outside tag from incoming and outgoing transitions.

    Where the outside tag's emission exceeds every other by more than this margin, the best path takes
    the outside tag regardless of context. Such positions split a text into segments that decode independently.
    """
    return (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)


def viterbi_decode(
    emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the most likely tags for a batch of segments, each bounded by outside tags on both sides.

    ``emissions`` has one row per position, and ``starts`` holds the first row index of each segment.
    """
    lengths = np.diff(starts, append=len(emissions))
    order = np.argsort(-lengths)
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()

    scores = transitions[0] + emissions[starts].astype(float)
    backpointers = np.zeros(emissions.shape, np.uint8)
    for step, count in enumerate(active_counts[1:], 1):
        rows = starts[:count] + step
        candidate_scores = scores[:count, :, None] + transitions
        backpointers[rows] = candidate_scores.argmax(axis=1)
        scores[:count] = candidate_scores.max(axis=1) + emissions[rows]

    tags = np.zeros(len(emissions), np.int64)
    current_tags = (scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        rows = starts[:count] + step
        tags[rows] = current_tags[:count]
        current_tags[:count] = backpointers[rows, current_tags[:count]]
    return tags
