"""A character-level BiLSTM-CRF sequence tagger, with training and inference in NumPy.

The network processes batches of overlapping windows. Each character takes its emission scores from
the window in which it is most central. The CRF then decodes a single best path over the whole text,
so spans that cross a window boundary are not split.

Tags use BIO encoding: 0 outside a span, ``2 * label + 1`` on its first character and
``2 * label + 2`` on the rest. Gates use hard sigmoid and cells use hard tanh, which are much cheaper
than the smooth activations.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from dutylens.llm import crf
from dutylens.llm.batches import lengths_to_offsets, run_start_mask

WINDOW_CORE = 256
WINDOW_MARGIN = 32

_VOCAB_SIZE = 128
_WINDOWS_PER_BATCH = 512
_MAX_TRANSITION_SCORE = 0.75


@dataclass(frozen=True)
class TaggerSettings:
    """Network dimensions and hyperparameters for training with Adam."""

    embedding: int = 7
    hidden: int = 12
    updates: int = 500
    batch: int = 32
    learning_rate: float = 0.02
    seed: int = 42


def symbols_of(text: str) -> np.ndarray:
    """Encode each code point as a symbol ID: its ASCII code, or one shared ID for non-ASCII characters."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _VOCAB_SIZE - 1
    ).astype(np.uint8)


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model weights. ``cells`` and ``outputs`` hold one matrix per direction.

    Each cell matrix maps the hidden state, the embedding and a constant 1 (for the bias) to the
    input, forget and output gates and the candidate cell state.
    """

    embeddings: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Return the text index, label, start and exclusive end of every span on the Viterbi paths."""
        margin = " " * WINDOW_MARGIN
        window_counts = [math.ceil(len(text) / WINDOW_CORE) for text in texts]
        padded = (
            text.ljust(count * WINDOW_CORE) + margin
            for text, count in zip(texts, window_counts)
        )
        symbols = symbols_of(margin + "".join(padded))
        text_starts = WINDOW_MARGIN + lengths_to_offsets(
            np.array(window_counts) * WINDOW_CORE + WINDOW_MARGIN
        )
        window_rows = np.repeat(np.arange(len(texts)), window_counts)
        core_starts = (
            np.arange(len(window_rows)) * WINDOW_CORE
            + (window_rows + 1) * WINDOW_MARGIN
        )

        positions, emissions = self._doubtful(symbols, core_starts)
        rows = np.searchsorted(text_starts, positions, "right") - 1
        in_bounds = (
            positions - text_starts[rows]
            < np.array([len(text) for text in texts], np.int64)[rows]
        )
        positions, emissions, rows = (
            positions[in_bounds],
            emissions[in_bounds],
            rows[in_bounds],
        )
        is_segment_start = run_start_mask(positions - np.arange(len(positions)))
        tags = crf.viterbi_decode(
            emissions, np.flatnonzero(is_segment_start), self.transitions
        )

        labels = (tags - 1) // 2
        is_boundary = is_segment_start | run_start_mask(labels) | (tags % 2 == 1)
        first = np.flatnonzero(is_boundary & (tags > 0))
        last = np.flatnonzero(np.roll(is_boundary, -1) & (tags > 0))
        positions -= text_starts[rows]
        return zip(
            *(
                values.tolist()
                for values in (
                    rows[first],
                    labels[first],
                    positions[first],
                    positions[last] + 1,
                )
            )
        )

    def emissions(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute scores of shape (position, tag, window) for ``symbols`` of shape (position, window).

        Both directions run in the same loop. If ``tape`` is given, the activations needed for
        backpropagation are appended to it.
        """
        num_steps, num_windows = symbols.shape
        hidden_size = self.outputs.shape[2]
        state = np.zeros((2, self.cells.shape[2], num_windows), self.cells.dtype)
        state[:, -1] = 1
        hidden = state[:, :hidden_size]
        gates = np.empty((2, 4 * hidden_size, num_windows), self.cells.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        cell = np.zeros_like(hidden)
        scores = np.empty((num_steps, len(self.bias), num_windows), self.cells.dtype)
        scores[:] = self.bias[:, None]
        for step in range(num_steps):
            self.embeddings.take(
                symbols[step], axis=1, out=state[0, hidden_size:-1], mode="clip"
            )
            self.embeddings.take(
                symbols[~step], axis=1, out=state[1, hidden_size:-1], mode="clip"
            )
            np.matmul(self.cells, state, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            if tape is not None:
                tape.append((state.copy(), gates.copy(), cell.copy()))
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            cell.clip(-1, 1, out=hidden)
            hidden *= output_gate
            forward, backward = self.outputs @ hidden
            scores[step] += forward
            scores[~step] += backward
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Tagger:
        """Compute the gradient of the summed loss for each weight, using backpropagation through time.

        The loss is the CRF negative log-likelihood plus a per-character cross-entropy. The latter
        gives ordinary text a confident outside tag, so that it can skip Viterbi decoding.
        """
        tape: list = []
        scores = self.emissions(symbols, tape)
        d_scores, d_transitions = crf.compute_nll_gradients(
            scores, self.transitions, tags
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        d_scores += exp_scores / exp_scores.sum(axis=1, keepdims=True) - (
            tags[:, None] == np.arange(len(self.bias))[:, None]
        )
        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)

        states, gates, prev_cell = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cell = prev_cell * forget_gate + candidate * input_gate
        tanh_cell = cell.clip(-1, 1)
        dh_dc = output_gate * (tanh_cell == cell)
        slopes = [
            (gate > 0) & (gate < 1) for gate in (input_gate, forget_gate, output_gate)
        ] + [np.abs(candidate) < 1]
        d_gates = np.stack(
            [
                slope * factor
                for slope, factor in zip(
                    slopes, (candidate, prev_cell, tanh_cell, input_gate)
                )
            ],
            2,
        )

        hidden_size = self.outputs.shape[2]
        d_states = np.zeros((len(states) + 1, *states.shape[1:]), states.dtype)
        d_hidden_from_outputs = self.outputs.mT @ d_outputs
        d_cell = np.zeros_like(prev_cell[0])
        for step in reversed(range(len(states))):
            d_hidden = d_hidden_from_outputs[step] + d_states[step + 1, :, :hidden_size]
            d_cell += d_hidden * dh_dc[step]
            d_gates[step, :, :2] *= d_cell[:, None]
            d_gates[step, :, 2] *= d_hidden
            d_gates[step, :, 3] *= d_cell
            np.matmul(
                self.cells.mT,
                d_gates[step].reshape(gates.shape[1:]),
                out=d_states[step],
            )
            d_cell *= forget_gate[step]

        d_inputs = (
            d_states[:-1, 0, hidden_size:-1] + d_states[-2::-1, 1, hidden_size:-1]
        )
        return Tagger(
            np.array(
                [
                    np.bincount(symbols.ravel(), row.ravel(), _VOCAB_SIZE)
                    for row in d_inputs.swapaxes(0, 1)
                ]
            ),
            (d_gates.reshape(gates.shape) @ states.mT).sum(axis=0),
            (d_outputs @ (tanh_cell * output_gate).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2)),
            d_transitions,
        )

    def _doubtful(
        self, symbols: np.ndarray, core_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate positions and their scores, pruning those provably outside every span."""
        margins = crf.compute_outside_tag_margins(self.transitions)
        positions = [np.empty(0, np.int64)]
        emissions = [np.empty((0, len(self.bias)), np.float32)]
        for batch_start in range(0, len(core_starts), _WINDOWS_PER_BATCH):
            starts = core_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            window_offsets = np.arange(-WINDOW_MARGIN, WINDOW_CORE + WINDOW_MARGIN)[
                :, None
            ]
            scores = self.emissions(symbols[starts + window_offsets])[
                WINDOW_MARGIN:-WINDOW_MARGIN
            ]
            is_candidate = np.zeros(scores[:, 0].shape, bool)
            for tag in range(1, len(margins)):
                is_candidate |= scores[:, tag] + margins[tag] >= scores[:, 0]
            window, step = np.nonzero(is_candidate.T)
            positions.append(starts[window] + step)
            emissions.append(scores[step, :, window])
        return np.concatenate(positions), np.concatenate(emissions)


def train_tagger(
    symbols: np.ndarray,
    tags: np.ndarray,
    num_labels: int,
    settings: TaggerSettings = TaggerSettings(),
) -> Tagger:
    """Train a tagger on equal-length windows, one per row of ``symbols`` and ``tags``."""
    rng = np.random.default_rng(settings.seed)
    tagger = _init_tagger(num_labels, settings, rng)
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(tagger).items()
    }
    for step in range(1, settings.updates + 1):
        batch = rng.integers(len(symbols), size=settings.batch)
        gradients = vars(tagger.gradients(symbols[batch].T, tags[batch].T))
        norm = (
            math.sqrt(
                sum(
                    np.square(gradient, dtype=float).sum()
                    for gradient in gradients.values()
                )
            )
            or 1
        )
        lr = settings.learning_rate * min(1, 2 * (1 - step / settings.updates))
        for name, weights in vars(tagger).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradients[name] / norm - first_moment)
            second_moment += 0.01 * (np.square(gradients[name] / norm) - second_moment)
            weights -= (
                lr
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        tagger.transitions.clip(
            -_MAX_TRANSITION_SCORE, _MAX_TRANSITION_SCORE, out=tagger.transitions
        )
    return tagger


def _init_tagger(
    num_labels: int, settings: TaggerSettings, rng: np.random.Generator
) -> Tagger:
    """Initialize a tagger with small random weights and gates biased to roughly half open.

    All letters start with similar embeddings, as do all digits.
    """
    hidden_size = settings.hidden
    num_tags = 2 * num_labels + 1
    embeddings = rng.normal(0, 1, (settings.embedding, _VOCAB_SIZE))
    for char_class in map(symbols_of, (string.ascii_letters + "é", string.digits)):
        embeddings[:, char_class] = (
            embeddings[:, char_class[:1]] + 0.1 * embeddings[:, char_class]
        )
    cells = rng.normal(
        0, 0.08, (2, 4 * hidden_size, hidden_size + settings.embedding + 1)
    )
    cells[:, :, -1] = np.repeat([0.5, 0.7, 0.5, 0], hidden_size)
    bias = np.where(np.arange(num_tags) == 0, 3, 0)
    weights = (
        embeddings,
        cells,
        rng.normal(0, 0.3, (2, num_tags, hidden_size)),
        bias,
        np.zeros((num_tags, num_tags)),
    )
    return Tagger(*(array.astype(np.float32) for array in weights))
