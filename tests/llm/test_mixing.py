"""Tests for water-filling source targets and the resulting document repetition counts."""

from __future__ import annotations

from collections import Counter

import pytest

from dutylens.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.brute_force import water_filling_targets, words
from tests.support import create_dataframe


@pytest.fixture(scope="module")
def weights(docs):
    return assign_cyclic_weights(docs, (1, 2, 3))


@pytest.fixture(scope="module")
def plan(docs, weights) -> list:
    return plan_mix(docs, weights).collect()


def test_targets_and_sampled_sizes_for_edge_case_rows(plan, rows):
    source_sizes = Counter()
    for _, text, source, *_ in rows:
        source_sizes[source] += len(words(text))
    assert Counter((row.doc_id, row.size, row.source_size) for row in plan) == Counter(
        (doc_id, len(words(text)), source_sizes[source])
        for doc_id, text, source, *_ in rows
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        water_filling_targets(source_sizes)
    )
    for source, target in water_filling_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_mix_matches_planned_copies_regardless_of_partitioning(
    docs, rows, weights, plan
):
    mixed_rows = list(map(tuple, mix_sources(docs.repartition(5), weights).collect()))
    assert set(mixed_rows) <= set(rows)
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (1, {"a": 30, "b": 300, "c": 780, "d": 0, "e": 0}),
        (9, {"a": 30, "b": 300, "c": 2700, "d": 0, "e": 0}),
    ],
)
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget, expected
):
    # Source b only reaches its cap after receiving its share of the excess from a and from d, which has no words.
    doc_counts = {"a": 10, "b": 100, "c": 900, "d": 5, "e": 100}
    rows = [
        (i, "" if source == "d" else "word", source)
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    docs = create_dataframe(spark, "doc_id long, text string, source string", rows)
    weights = create_dataframe(
        spark, "source string, weight double", [(source, 1) for source in "abcd"]
    )
    by_source = (
        plan_mix(docs, weights, settings=MixSettings(budget))
        .toPandas()
        .groupby("source")
    )
    assert (
        dict(by_source.target.first()) == pytest.approx(expected)
        and dict(by_source.taken.sum()) == expected
    )
