"""Tests for suffix sorting and substring deduplication, checked against brute-force window counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dutylens.llm.substring_dedup import SubstringSettings, remove_repeats
from dutylens.llm.suffix_buckets import compute_bucket_pointers, find_window_anchors
from tests.llm.brute_force import remove_repeated_substrings
from tests.support import create_dataframe

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 255]), min_size=30, max_size=200
).map(bytes)


def assert_removes_repeats(docs, rows, settings):
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in remove_repeats(docs, settings=settings).collect()
    ]
    expected = [
        (row[0], len((row[1] or "").encode()), tuple(spans), kept_bytes)
        for row, (spans, kept_bytes) in zip(
            rows, remove_repeated_substrings([row[1] for row in rows], settings.length)
        )
    ]
    assert Counter(actual) == Counter(expected)


@settings(max_examples=200)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 30))
def test_bucket_pointers_order_suffixes_by_prefix(data, depth):
    prefixes = [data[i : i + depth].ljust(depth, b"\0") for i in range(len(data))]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        ranks[prefix] for prefix in prefixes
    ]


@settings(max_examples=200)
@given(SMALL_ALPHABET_BYTES, st.integers(5, 12), st.integers(1, 5))
def test_equal_windows_have_equal_anchors(data, window_size, ngram_size):
    anchors, hashes = find_window_anchors(
        np.frombuffer(data, np.uint8), window_size, ngram_size
    )
    window_anchors = {
        (data[i : i + window_size], anchor - i, hashes[anchor])
        for i, anchor in enumerate(anchors)
    }
    assert len(anchors) == len(data) - window_size + 1 and len(window_anchors) == len(
        {window for window, *_ in window_anchors}
    )


def test_edge_case_rows_with_bucket_refinement(docs, rows):
    assert_removes_repeats(docs, rows, SubstringSettings(bucket_pieces=2))


@pytest.mark.parametrize("length", [1, 14])
def test_removes_dense_overlapping_repeats(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("aé", k=rng.randrange(60)))) for i in range(40)] + [
        (40, "z")
    ]
    assert_removes_repeats(
        create_dataframe(spark, "doc_id long, text string", rows),
        rows,
        SubstringSettings(length, 20),
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    rng = random.Random(0)
    min_length_text, short_text, split_text = (
        rng.randbytes(size).hex()[:size] for size in (400, 399, 600)
    )
    texts = [
        f"<{min_length_text}>",
        f"({min_length_text})",
        f"<{short_text}>",
        f"({short_text})",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    result_df = remove_repeats(
        create_dataframe(spark, "doc_id long, text string", enumerate(texts)).coalesce(
            1
        )
    )
    assert [row.kept.decode() for row in sorted(result_df.collect())] == [
        "<>",
        "()",
        *texts[2:],
    ]


def test_removes_self_overlapping_repeats_in_long_periodic_texts(spark):
    rows = list(
        enumerate(
            [
                "<" + "a" * 3_000_000 + ">",
                "(" + "word " * 200_000 + ")",
                "b" * 400,
                "c" * 401,
            ]
        )
    )
    result_df = remove_repeats(
        create_dataframe(spark, "doc_id long, text string", rows)
    )
    assert [row.kept.decode() for row in sorted(result_df.collect())] == [
        "<>",
        "()",
        "b" * 400,
        "",
    ]
