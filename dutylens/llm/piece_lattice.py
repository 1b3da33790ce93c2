"""N-best path search over the SentencePiece segmentation lattice of a text.

A forward Viterbi pass computes the best score of every prefix. A backward A* search uses those scores
as its heuristic. Because the heuristic is exact, complete paths are found in descending score order.

If two adjacent bytes never occur together in a piece, every path has a boundary between them. These
boundaries split a text into roughly word-sized *units*, and each distinct unit is solved once per
batch. A text's N best paths can deviate from the best path only in the N - 1 units with the smallest
margin between their best and second-best scores, so only those units need the search.

An edge's score is its piece's log-probability. With a BPE vocabulary, ``CONFLICT_PENALTY`` is subtracted
if BPE would never emit the piece after the best path to the edge's start. Only the BPE encoding has no
penalised edge, so it ranks first, followed by the most likely deviations from it.

Scores are integers, so ties are exact. Ties are broken in favour of the path with the longer last piece.
"""

from __future__ import annotations

import functools
import heapq
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dutylens.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from dutylens.llm.merge_order import NO_PIECE, MergeOrder

SCORE_SCALE = 2**20
CONFLICT_PENALTY = 10_000 * SCORE_SCALE

_UNREACHABLE_SCORE = -(2**61)
_LOCKSTEP_BYTES = 256
_UNIT_CACHE_SIZE = 2**16
_AGENDA_SLACK = 16


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes and scaled log-probability of each piece, indexed by piece id.

    ``ordinary`` pieces are matched against the text. A character that is not itself an ordinary piece
    can fall back to ``byte_pieces``. ``prefix`` is prepended to every non-empty text. A BPE vocabulary
    also has ``merge_ranks``, one for each ordinary piece.
    """

    surfaces: tuple[bytes, ...]
    scores: tuple[int, ...]
    ordinary: tuple[int, ...]
    byte_pieces: tuple[int, ...]
    prefix: bytes
    merge_ranks: tuple[float, ...] = ()


class Edit(NamedTuple):
    """An edit to the best path that replaces ``removed`` ids, starting at index ``position``, with ``ids``."""

    position: int
    removed: int
    ids: tuple[int, ...]


class Lattice:
    """Segments text using a trie and lookup tables precomputed from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._ids = {vocabulary.surfaces[piece]: piece for piece in vocabulary.ordinary}
        self._scores = np.array(vocabulary.scores)
        self._byte_pieces = np.array(vocabulary.byte_pieces)
        self._lengths = np.array([len(surface) for surface in vocabulary.surfaces])
        ranks = dict(zip(vocabulary.ordinary, vocabulary.merge_ranks))
        self._merges = MergeOrder(vocabulary.surfaces, ranks) if ranks else None

        # Bitmap trie with nodes numbered in level order. Bit ``256 * node + byte`` is set if that
        # child exists, and the child's index is the number of set bits up to and including that bit.
        prefixes = {
            surface[:end] for surface in self._ids for end in range(len(surface) + 1)
        }
        self._nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = np.array(
            [
                256 * self._nodes[prefix[:-1]] + prefix[-1]
                for prefix in self._nodes
                if prefix
            ]
        )
        self._children = np.zeros(4 * len(self._nodes), np.uint64)
        np.bitwise_or.at(
            self._children,
            transitions >> 6,
            np.uint64(1) << (transitions & 63).astype(np.uint64),
        )
        self._children_before = lengths_to_offsets(np.bitwise_count(self._children))
        self._piece_at = np.array([self._ids.get(prefix, -1) for prefix in self._nodes])

        self._parted = np.ones((256, 256), bool)
        self._parted[:, 0x80:0xC0] = False
        for left, right in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._parted[left, right] = False
        # UTF-8 character length by leading byte. Continuation bytes map to 1.
        self._character_bytes = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])

    @functools.cached_property
    def _short_unit_paths(
        self,
    ) -> Callable[[bytes, int], list[tuple[int, tuple[int, ...]]]]:
        """LRU-cached :meth:`best_paths`, created lazily so that each task has its own cache."""
        return functools.lru_cache(_UNIT_CACHE_SIZE)(self.best_paths)

    def segment(
        self, texts: pa.Array, n_best: int
    ) -> tuple[pa.Array, np.ndarray, list[list[tuple[int, list[Edit]]]]]:
        """Return each text's best path ids and score, plus the scores and edits of its next-best paths."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._vocabulary.prefix)
        data, offsets = flatten_bytes(
            pc.if_else(pc.greater(pc.binary_length(texts), 0), prefixed, texts)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, unit_offsets).dictionary_encode()
        units = encoded.indices.to_numpy().astype(np.int64)
        first_units = np.searchsorted(unit_offsets, offsets)

        ids, counts, scores, margins = self._solve(encoded.dictionary)
        positions = lengths_to_offsets(counts[units])
        paths = ids[concat_ranges(lengths_to_offsets(counts)[units], counts[units])]
        totals = np.diff(lengths_to_offsets(scores[units])[first_units])

        candidates: list[list[tuple[int, bytes]]] = [[] for _ in range(len(texts))]
        rows, selected = _top_k_smallest_per_row(
            margins[units], first_units, n_best - 1
        )
        relative_positions = (
            positions[selected] - positions[first_units[rows]]
        ).tolist()
        for row, position, unit in zip(
            rows,
            relative_positions,
            encoded.dictionary.take(units[selected]).to_pylist(),
        ):
            candidates[row].append((position, unit))
        alternatives = [
            self._runners_up(total, sorted(row_units), n_best)
            for total, row_units in zip(totals.tolist(), candidates)
        ]
        return (
            pa.ListArray.from_arrays(positions[first_units].astype(np.int32), paths),
            totals,
            alternatives,
        )

    def best_paths(self, unit: bytes, n_best: int) -> list[tuple[int, tuple[int, ...]]]:
        """Return the scores and ids of up to ``n_best`` highest-scoring paths through ``unit``."""
        scores = self._vocabulary.scores
        surfaces = self._vocabulary.surfaces
        forward = [0] + [_UNREACHABLE_SCORE] * len(unit)
        last_piece = [NO_PIECE] * len(forward)
        incoming: list[list[int]] = [[] for _ in forward]

        def score_edge(start: int, piece: int) -> int:
            has_conflict = self._merges is not None and self._merges.clash(
                last_piece[start], piece
            )
            return scores[piece] - CONFLICT_PENALTY * has_conflict

        for start, end, piece in self._edges(unit):
            incoming[end].append(piece)
            if (candidate_score := forward[start] + score_edge(start, piece)) > forward[
                end
            ]:
                forward[end], last_piece[end] = candidate_score, piece

        # Each heap entry is a path from some position to the end, ranked by the score of its best completion.
        # Ties are popped in LIFO order, so tied paths are expanded depth-first, one at a time.
        paths, tiebreaker = [], itertools.count(0, -1)
        agenda = [(-forward[-1], next(tiebreaker), len(unit), 0, ())]
        while agenda and len(paths) < n_best:
            _, _, end, score, tail = heapq.heappop(agenda)
            if end == 0:
                paths.append((score, tuple(_iter_linked_list(tail))))
            for piece in reversed(incoming[end]):
                start = end - len(surfaces[piece])
                extended_score = score + score_edge(start, piece)
                heapq.heappush(
                    agenda,
                    (
                        -forward[start] - extended_score,
                        next(tiebreaker),
                        start,
                        extended_score,
                        (piece, tail),
                    ),
                )
            # Every entry completes to a path with its estimated score, so pruning to the top ``n_best`` is safe.
            if len(agenda) > _AGENDA_SLACK * n_best:
                agenda = heapq.nsmallest(n_best, agenda)
        return paths

    def _edges(self, unit: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, piece)`` for every reachable edge, ordered by start."""
        reachable = bytearray([1]) + bytes(len(unit))
        for start, byte in enumerate(unit):
            if not reachable[start]:
                continue
            if unit[start : start + self._character_bytes[byte]] not in self._ids:
                reachable[start + 1] = 1
                yield start, start + 1, self._vocabulary.byte_pieces[byte]
            for end in range(start + 1, len(unit) + 1):
                if (surface := unit[start:end]) not in self._nodes:
                    break
                if surface in self._ids:
                    reachable[end] = 1
                    yield start, end, self._ids[surface]

    def _solve(
        self, units: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened best-path ids, and each unit's id count, score and margin over its second-best path.

        The forward pass is vectorised across short units, advancing one byte at a time.
        """
        data, offsets = flatten_bytes(units)
        lengths = np.diff(offsets)
        short_units = np.flatnonzero(lengths <= _LOCKSTEP_BYTES)
        best, second_best = np.full((2, len(data) + 1), _UNREACHABLE_SCORE)
        last_piece = np.zeros(len(data) + 1, np.int64)

        starts = offsets[short_units]
        limits = offsets[short_units + 1]
        prefix_scores = np.zeros(len(short_units), np.int64)
        prev_pieces = np.full(len(short_units), NO_PIECE)
        while len(starts):
            reachable = np.flatnonzero(prefix_scores > _UNREACHABLE_SCORE)
            edge_batches = list(self._edges_from(data, starts, limits, reachable))
            for (indices, pieces), edge_scores in zip(
                edge_batches, self._gains(edge_batches, prev_pieces)
            ):
                ends = starts[indices] + self._lengths[pieces]
                candidate_scores = prefix_scores[indices] + edge_scores
                current_best = best[ends]
                second_best[ends] = np.maximum(
                    second_best[ends], np.minimum(current_best, candidate_scores)
                )
                improved = np.flatnonzero(candidate_scores > current_best)
                best[ends[improved]], last_piece[ends[improved]] = (
                    candidate_scores[improved],
                    pieces[improved],
                )
            unfinished = starts + 1 < limits
            starts = starts[unfinished] + 1
            limits = limits[unfinished]
            prefix_scores = best[starts]
            prev_pieces = last_piece[starts]

        scores = best[offsets[1:]]
        margins = np.full(len(units), -_UNREACHABLE_SCORE)
        position_margins = np.where(
            second_best > _UNREACHABLE_SCORE, best - second_best, -_UNREACHABLE_SCORE
        )
        piece_by_end = np.full(len(data) + 1, -1, np.int32)
        ends = offsets[short_units + 1]
        while len(short_units):
            piece_by_end[ends] = last_piece[ends]
            margins[short_units] = np.minimum(
                margins[short_units], position_margins[ends]
            )
            ends = ends - self._lengths[last_piece[ends]]
            short_units, ends = (
                short_units[unfinished := ends > offsets[short_units]],
                ends[unfinished],
            )
        for unit in np.flatnonzero(lengths > _LOCKSTEP_BYTES):
            (scores[unit], ids), *alternatives = self.best_paths(units[unit].as_py(), 2)
            piece_by_end[offsets[unit] + self._lengths[list(ids)].cumsum()] = ids
            if alternatives:
                margins[unit] = scores[unit] - alternatives[0][0]
        piece_ends = np.flatnonzero(piece_by_end >= 0)
        return (
            piece_by_end[piece_ends],
            np.diff(np.searchsorted(piece_ends, offsets, "right")),
            scores,
            margins,
        )

    def _gains(
        self,
        edge_batches: Sequence[tuple[np.ndarray, np.ndarray]],
        prev_pieces: np.ndarray,
    ) -> list[np.ndarray]:
        """Score each batch of edges, given the piece that precedes each start position."""
        indices, pieces = map(np.concatenate, zip(*edge_batches))
        edge_scores = self._scores[pieces]
        if self._merges is not None:
            edge_scores -= CONFLICT_PENALTY * self._merges.clashes(
                prev_pieces[indices], pieces
            )
        return np.split(
            edge_scores,
            np.cumsum([len(batch_indices) for batch_indices, _ in edge_batches[:-1]]),
        )

    def _edges_from(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
        reachable: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the outgoing edges of ``starts[reachable]``, in batches with at most one edge per start."""
        indices = reachable
        nodes = np.zeros(len(reachable), np.int64)
        positions = starts[reachable]
        unknown_bytes = self._character_bytes[data[starts]]
        for length in itertools.count(1):
            transitions = (nodes << 8) | data[positions]
            bits = self._children[transitions >> 6] << (63 - (transitions & 63)).view(
                np.uint64
            )
            found = np.flatnonzero(bits.view(np.int64) < 0)
            nodes = self._children_before[transitions[found] >> 6] + np.bitwise_count(
                bits[found]
            )
            indices = indices[found]
            positions = positions[found] + 1
            pieces = self._piece_at[nodes]
            matched = indices[pieces >= 0]
            unknown_bytes[matched[unknown_bytes[matched] == length]] = 0
            yield matched, pieces[pieces >= 0]
            active = np.flatnonzero(positions < limits[indices])
            if not len(active):
                break
            indices = indices[active]
            nodes = nodes[active]
            positions = positions[active]
        unknown = reachable[unknown_bytes[reachable] > 0]
        yield unknown, self._byte_pieces[data[starts[unknown]]]

    def _runners_up(
        self, score: int, candidates: Sequence[tuple[int, bytes]], n_best: int
    ) -> list[tuple[int, list[Edit]]]:
        """Return a text's next-best paths by combining the alternative paths of its candidate units."""
        paths: list[tuple[int, list[Edit]]] = [(score, [])]
        for position, unit in candidates:
            search = (
                self._short_unit_paths
                if len(unit) <= _LOCKSTEP_BYTES
                else self.best_paths
            )
            (best_score, best_ids), *alternatives = search(unit, n_best)
            unit_edits = [
                (best_score - alt_score, Edit(position, len(best_ids), ids))
                for alt_score, ids in alternatives
            ]
            paths += [
                (total - cost, [*edits, edit])
                for total, edits in paths
                for cost, edit in unit_edits
            ]
            paths = sorted(paths, key=lambda path: -path[0])[:n_best]
        return paths[1:]


def decode_ids(ids: pa.Array, surfaces: pa.Array, prefix: bytes) -> pa.Array:
    """Decode each list of ids to text, skipping NULL and unknown ids and replacing invalid UTF-8."""
    flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        surfaces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(surfaces)))
        )
    )
    texts = to_binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.as_py().removeprefix(prefix).decode(errors="replace") for text in texts],
        pa.string(),
    )


def _iter_linked_list(node: tuple) -> Iterator[int]:
    while node:
        piece, node = node
        yield piece


def _top_k_smallest_per_row(
    margins: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[list[int], np.ndarray]:
    """Return the rows and flat indices of each row's ``k`` smallest finite margins, breaking ties by position."""
    rows, indices = [], []
    for row, (start, end) in enumerate(itertools.pairwise(offsets.tolist())):
        for _ in range(min(k, end - start)):
            index = start + margins[start:end].argmin()
            if margins[index] < -_UNREACHABLE_SCORE:
                margins[index] = -_UNREACHABLE_SCORE
                rows.append(row)
                indices.append(index)
    return rows, np.array(indices, np.int64)
