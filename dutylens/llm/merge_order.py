"""Check which pieces of a BPE vocabulary can be adjacent in an encoding.

BPE encodes a text as a given sequence of pieces if and only if it does so for each adjacent pair in
isolation: the first merge across a boundary would also happen without the rest of the text. A
lattice can therefore find the BPE encoding edge by edge, without running merges on the text.

A pair is checked by replaying the merges within both pieces in rank order. The pieces conflict if,
in any intermediate state, the two symbols at their boundary would merge first.
"""

from __future__ import annotations

import itertools
import math
from array import array
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

NO_PIECE = -1


class _MergeState(NamedTuple):
    """A partially merged piece: its first and last symbols, and the rank of its next internal merge."""

    first: bytes
    last: bytes
    next_rank: float


# 0xFF never occurs in valid UTF-8, so nothing merges with it.
_SENTINEL_STATE = _MergeState(b"\xff", b"\xff", math.inf)


class MergeOrder:
    """Detects adjacent pieces that conflict with the BPE merge order.

    ``ranks`` maps each mergeable piece id to its rank. Lower ranks merge first, and ties go to the
    leftmost pair.

    The merge states of all pieces are stored contiguously in flat arrays, a few megabytes in total.
    State 0 is the sentinel for :data:`NO_PIECE` and pieces that never merge. A boundary's key is the
    left state's ``_left_keys`` entry plus the right state's ``_right_keys`` entry.
    """

    def __init__(self, surfaces: Sequence[bytes], ranks: Mapping[int, float]) -> None:
        rank_by_surface = {surfaces[piece]: rank for piece, rank in ranks.items()}
        states = [_SENTINEL_STATE]
        self._first_stage = array("q", [0] * (len(surfaces) + 1))
        self._never_formed = bytearray(len(surfaces))
        for piece in ranks:
            self._first_stage[piece] = len(states)
            states += _trace_piece_merges(surfaces[piece], rank_by_surface)
            self._never_formed[piece] = states[-1].first != surfaces[piece]

        boundary_symbols = dict.fromkeys(
            symbol for state in states for symbol in (state.first, state.last)
        )
        symbol_ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate(boundary_symbols)
        }
        self._left_keys = array(
            "q", (symbol_ids[state.last] * len(symbol_ids) for state in states)
        )
        self._right_keys = array("i", (symbol_ids[state.first] for state in states))
        self._next_ranks = array("d", (state.next_rank for state in states))
        self._boundaries = {
            symbol_ids[surface[:split]] * len(symbol_ids)
            + symbol_ids[surface[split:]]: rank
            for surface, rank in rank_by_surface.items()
            for split in range(1, len(surface))
            if surface[:split] in symbol_ids and surface[split:] in symbol_ids
        }
        self._boundary_index = pd.Index(self._boundaries.keys(), np.int64)
        self._boundary_ranks = np.array([*self._boundaries.values(), math.inf])

    def clash(self, left: int, right: int) -> bool:
        """Return True if BPE never emits ``right`` after ``left``. At the start, ``left`` is :data:`NO_PIECE`."""
        if self._never_formed[right]:
            return True
        left_state = self._first_stage[left]
        right_state = self._first_stage[right]
        while left_state and right_state:
            left_rank = self._next_ranks[left_state]
            right_rank = self._next_ranks[right_state]
            boundary_rank = self._boundaries.get(
                self._left_keys[left_state] + self._right_keys[right_state], math.inf
            )
            if left_rank > boundary_rank <= right_rank:
                return True
            if right_rank < left_rank:
                right_state += 1
            elif left_rank < math.inf:
                left_state += 1
            else:
                break
        return False

    def clashes(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorised :meth:`clash` that evaluates each distinct pair once."""
        tables = self._first_stage, self._left_keys, self._right_keys, self._next_ranks
        first_state, left_keys, right_keys, next_ranks = map(np.asarray, tables)
        pair_codes, pairs = pd.factorize((left_ids << 32) | right_ids)
        left_ids = pairs >> 32
        right_ids = pairs & 0xFFFFFFFF
        conflicts = np.frombuffer(self._never_formed, bool)[right_ids]
        pending = np.flatnonzero(
            (first_state[left_ids] > 0) & (first_state[right_ids] > 0)
        )
        left_state = first_state[left_ids[pending]]
        right_state = first_state[right_ids[pending]]
        while len(pending):
            left_rank = next_ranks[left_state]
            right_rank = next_ranks[right_state]
            boundary_rank = self._boundary_ranks[
                self._boundary_index.get_indexer(
                    left_keys[left_state] + right_keys[right_state]
                )
            ]
            merged = (left_rank > boundary_rank) & (boundary_rank <= right_rank)
            conflicts[pending[merged]] = True
            active = np.flatnonzero(
                ~merged & (np.minimum(left_rank, right_rank) < math.inf)
            )
            advance_right = (right_rank < left_rank)[active]
            pending = pending[active]
            left_state = left_state[active] + ~advance_right
            right_state = right_state[active] + advance_right
        return conflicts[pair_codes]


def _trace_piece_merges(
    surface: bytes, rank_by_surface: Mapping[bytes, float]
) -> list[_MergeState]:
    """Run BPE on a piece's characters and return every state, up to the point where no merge applies."""
    symbols = [character.encode() for character in surface.decode()]
    states = []
    while True:
        ranks = [
            rank_by_surface.get(left + right, math.inf)
            for left, right in itertools.pairwise(symbols)
        ]
        min_rank = min(ranks, default=math.inf)
        states.append(_MergeState(symbols[0], symbols[-1], min_rank))
        if min_rank == math.inf:
            return states
        index = ranks.index(min_rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
