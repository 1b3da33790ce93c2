"""Tests for branch-and-bound inner product search, checked against brute-force scoring of every pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from dutylens.llm.search import ColumnarBlock, quantise_vector, top_inner_products
from tests.support import create_dataframe


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or []))
        ]

    results = []
    for query_id, query in drop_nulls(queries):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in drop_nulls(candidates)
        ]
        ranked = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("count", "block_values"), [(3, 2**22), (300, 2000)])
def test_top_k_handles_ties_edge_case_vectors_and_multiple_blocks(
    spark, count, block_values
):
    rng = random.Random(count)
    vectors = [[rng.randint(-2, 2) for _ in range(40)] for _ in range(count)]
    rows = [(i, vectors[0 if i % 3 == 0 else i]) for i in range(count)]
    rows += [(None, vectors[1]), (-1, None), (-2, [1, None])]
    if count > 3:
        rows += [
            rows[4],
            (-3, []),
            (-4, [5]),
            (-5, [2**40] * 40),
            (-6, [2**41] * 40),
            (-7, [-(2**41)] * 40),
        ]
    df = create_dataframe(spark, "vec_id long, embedding array<long>", rows).selectExpr(
        "*", "1 AS score", "2 AS serial"
    )
    result_df = top_inner_products(
        df.filter("NOT vec_id BETWEEN 60 AND 999"), df, 5, block_values=block_values
    )
    queries = [row for row in rows if row[0] is not None and row[0] < 60]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_top_k(queries, rows, 5)
    )


def test_bounds_prune_most_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.rint(
        rng.normal(0, 30, (50, 128)).repeat(40, axis=0) + rng.normal(0, 2, (2000, 128))
    )
    block = ColumnarBlock(np.arange(2000), vectors)
    ids, _ = block.search(vectors[0], 0, 5)
    assert list(ids) == list(
        1 + np.argsort(-vectors[1:] @ vectors[0], kind="stable")[:5]
    )
    assert block.products < vectors.size / 5


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_dataframe(
        spark,
        "embedding array<float>",
        [([0.5, -0.001, math.nan, -math.inf, None, 3e38],)],
    )
    assert df.selectExpr(quantise_vector("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]
