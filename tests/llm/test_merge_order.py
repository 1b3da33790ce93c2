"""Tests for the piece adjacency tables, checked against brute-force BPE merging of every pair."""

from __future__ import annotations

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dutylens.llm.merge_order import NO_PIECE, MergeOrder


def merged(text: str, ranks: dict[str, int]) -> list[str]:
    symbols = list(text)
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(itertools.pairwise(symbols))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(max_examples=200)
@given(st.dictionaries(st.text("aé", min_size=2, max_size=4), st.integers(0, 5)))
def test_pieces_conflict_unless_bpe_preserves_the_pair(multi_char_ranks):
    ranks = {"a": 9, "é": 9} | multi_char_ranks
    texts = list(ranks)
    merge_order = MergeOrder(
        [text.encode() for text in texts], dict(enumerate(ranks.values()))
    )
    left_pieces = {NO_PIECE: []} | {
        piece: [text]
        for piece, text in enumerate(texts)
        if merged(text, ranks) == [text]
    }
    pairs = {
        (left, right): [*left_pieces[left], texts[right]]
        for left in left_pieces
        for right in range(len(texts))
    }
    expected = [
        merged("".join(symbols), ranks) != symbols for symbols in pairs.values()
    ]
    assert [merge_order.clash(*pair) for pair in pairs] == expected
    assert merge_order.clashes(*np.array(list(pairs)).T).tolist() == expected
