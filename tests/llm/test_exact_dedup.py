"""Tests for counting quotient filters and the exact deduplication built on them."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dutylens.llm import exact_dedup
from dutylens.llm.exact_dedup import drop_exact_copies, find_exact_copies
from dutylens.llm.quotient_filter import QuotientFilter
from tests.llm.brute_force import min_non_null_id


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def group_by_normalised_text(rows: list[tuple]) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normalise_whitespace(text)].append(doc_id)
    return groups


@settings(max_examples=300)
@given(st.data(), st.sampled_from([2, 5, 9, 20, 60]))
def test_filters_of_any_size_merge_losslessly(data, bits):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 2**40),
        min_size=1,
    )
    parts = data.draw(st.lists(multiset, min_size=1, max_size=5))
    serialised = [
        QuotientFilter.of(*np.array(sorted(part.items())).T, bits).to_bytes()
        for part in parts
    ]
    merged = QuotientFilter.merged(
        [QuotientFilter.from_bytes(payload) for payload in serialised]
    )
    assert list(zip(*merged.items())) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_filter_stores_only_remainders():
    fingerprints = np.unique(np.random.default_rng(0).integers(0, 2**28, 3500))
    assert len(
        QuotientFilter.of(fingerprints, np.ones_like(fingerprints), 28).to_bytes()
    ) < 3 * len(fingerprints)


@pytest.mark.parametrize("spare_bits", [12, -60])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    docs, rows, spare_bits
):
    actual = find_exact_copies(docs, spare_bits=spare_bits).collect()
    expected = [
        (
            doc_id,
            min_non_null_id(ids),
            len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_by_normalised_text(rows).items()
        for doc_id in ids
    ]
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in actual
    ) == Counter(expected)
    retained = [(row.doc_id, row.text_sha256) for row in actual if row.kept]
    assert Counter(retained) == Counter(
        {(keep_id, digest) for _, keep_id, _, digest in expected}
    )


def test_text_is_never_materialised_and_is_shuffled_once_after_partial_aggregation(
    docs, monkeypatch
):
    snapshots = []
    original_snapshot = exact_dedup.snapshot

    def record_snapshot(df):
        snapshots.append(
            (df.columns, df._jdf.queryExecution().executedPlan().toString())
        )
        return original_snapshot(df)

    monkeypatch.setattr(exact_dedup, "snapshot", record_snapshot)
    find_exact_copies(docs)
    assert not any("text" in columns for columns, _ in snapshots)
    map_side_plan = (
        snapshots[-1][1]
        .partition("Exchange hashpartitioning(text")[2]
        .partition("FileScan")[0]
    )
    assert (
        "partial_count" in map_side_plan
        and "Exchange" not in map_side_plan
        and "Join" not in map_side_plan
    )


def test_dedup_keeps_one_unmodified_row_per_text(docs, rows):
    deduped_df = drop_exact_copies(docs)
    deduped_rows = list(map(tuple, deduped_df.collect()))
    assert deduped_df.columns == docs.columns and set(deduped_rows) <= set(rows)
    assert group_by_normalised_text(deduped_rows) == {
        text: [min_non_null_id(ids)]
        for text, ids in group_by_normalised_text(rows).items()
    }
