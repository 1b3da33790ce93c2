"""Tests for SimHash fingerprints and their connected components, checked against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from dutylens.llm.simhash import (
    SimHashSettings,
    drop_near_copies,
    find_near_copies,
    link_fingerprints,
)
from tests.llm.brute_force import (
    hamming_components,
    connected_components,
    fingerprint,
    min_non_null_id,
)
from tests.support import create_dataframe


@pytest.fixture(scope="module")
def groups(rows) -> list[list[tuple]]:
    """Return the (doc_id, fingerprint) pairs in each connected component."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    roots = hamming_components(value for _, value in fingerprints)
    members_by_root = defaultdict(list)
    for doc_id, value in fingerprints:
        members_by_root[roots[value]].append((doc_id, value))
    return list(members_by_root.values())


def test_fingerprints_and_components_for_edge_case_rows(docs, groups):
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_copies(docs).collect()
    ]
    expected = [
        (*member, min_non_null_id(dict(group))) for group in groups for member in group
    ]
    assert Counter(actual) == Counter(expected)


def test_dedup_keeps_one_unmodified_row_per_component(docs, rows, groups):
    deduped_rows = list(map(tuple, drop_near_copies(docs).collect()))
    assert set(deduped_rows) <= set(rows)
    assert Counter(row[0] for row in deduped_rows) == Counter(
        min_non_null_id(dict(group)) for group in groups
    )


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(cell_size=40), SimHashSettings(max_distance=1, pivots=1)],
)
def test_edges_preserve_connectivity_in_chains_and_dense_cells(spark, settings):
    rng = random.Random(1)

    def flip_random_bits(value: int, num_flips: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 7), bit_width=30)
        for _ in range(500)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([1, 3, 3, 3, 4]))
        )
    fingerprints = [value - 2**63 for value in fingerprints]
    edges = link_fingerprints(
        create_dataframe(spark, "fingerprint long", zip(fingerprints)), settings
    ).collect()
    assert connected_components(fingerprints, edges) == hamming_components(
        fingerprints, settings.max_distance
    )
