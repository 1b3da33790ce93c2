"""Test distributed quantiles, ranks, top-k selection and joins against their pandas equivalents."""

from __future__ import annotations

import math
import random
import sys
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from dutylens.operators.graphs import with_connected_component
from dutylens.operators.histograms import with_bucket_index
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_running_totals
from dutylens.operators.quantiles import (
    compute_group_quantiles,
    compute_medians,
    compute_quantiles,
)
from dutylens.operators.ranks import (
    with_minmax_scale,
    with_percentile_ranks,
    with_ranks,
)
from dutylens.operators.sampling import exact_sample
from dutylens.operators.selection import flag_top_fraction, top_count, top_count_expr
from dutylens.workspace import measure
from tests.support import assert_close, collect_column, create_dataframe

MAX_FLOAT = sys.float_info.max
VALUES = st.lists(
    st.none()
    | st.sampled_from([0.0, -0.0, 1.0, 1 + 2e-16, 5e-324])
    | st.floats(-1e12, 1e12),
    min_size=30,
)
TIGHTLY_CLUSTERED_VALUES = (
    [1 + step * 2.3e-16 for step in range(40)] * 2 + [1.001] * 30 + [7.0, None]
)


def create_indexed_df(spark, values):
    return create_dataframe(spark, "row_id long, value double", enumerate(values))


@given(VALUES)
@example(TIGHTLY_CLUSTERED_VALUES)
def test_global_quantiles_match_pandas_interpolation(cramped, values):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = compute_quantiles(
        create_indexed_df(cramped, [*values, 2.0]), ["value"], probabilities
    )["value"]
    assert actual == pytest.approx(
        list(pd.Series([*values, 2.0], dtype=float).quantile(probabilities)), 1e-15
    )


def test_median_of_extreme_values_does_not_overflow(spark):
    assert compute_medians(
        create_indexed_df(spark, [-MAX_FLOAT, MAX_FLOAT]), ["value"]
    ) == {"value": 0}
    assert compute_medians(create_indexed_df(spark, [None]), ["value"]) == {}


@given(VALUES)
@example(TIGHTLY_CLUSTERED_VALUES)
def test_group_quantiles_are_exact_for_skewed_small_and_all_null_groups(
    cramped, values
):
    rows = (
        [(None, value) for value in values]
        + [("small", v) for v in (1, 2, 4, 8)]
        + [("none", None)]
    )
    df = create_dataframe(cramped, "key string, value double", rows)
    result_df = compute_group_quantiles(
        df, ["key"], "value", {"a": 0.25, "b": 0.5, "c": 0.75}, size="count(*)"
    )
    by_key = {row.key: row[1:] for row in result_df.collect()}
    assert by_key["small"] == (4, 1.75, 3, 5)
    assert by_key["none"] == (1, None, None, None)
    expected = pd.Series(values, dtype=float).quantile([0.25, 0.5, 0.75])
    np.testing.assert_allclose(
        np.array(by_key[None][1:], float), expected, 1e-15, 1e-320
    )


@given(VALUES)
@example(TIGHTLY_CLUSTERED_VALUES)
@example([0, 0, 0, 5, None, math.inf, math.nan, -MAX_FLOAT, MAX_FLOAT])
@example([0.0] * 200 + [step / 7 for step in range(60)])
def test_percentile_ranks_average_ties(cramped, values):
    expected = (
        pd.Series(values, dtype=float)
        .replace(math.inf, math.nan)
        .rank(pct=True)
        .fillna(0)
    )
    assert collect_column(
        with_percentile_ranks(create_indexed_df(cramped, values), {"norm": "value"}),
        "norm",
    ) == list(expected)


def test_ranks_are_computed_per_group(cramped):
    rows = pd.DataFrame(
        {
            "row_id": range(90),
            "key": [0, 0, 1] * 30,
            "value": np.arange(90) ** 2 % 101 / 2,
        }
    )
    rows.loc[::2, "value"] = 0.5
    ranked_df, _ = with_ranks(cramped.createDataFrame(rows), ["value"], by=["key"])
    assert collect_column(ranked_df, "value_rank") == list(
        rows.groupby("key").value.rank()
    )


@pytest.mark.parametrize(
    ("values", "scaled"),
    [
        ([2, 4, None], [0.5, 1, 0]),
        ([1e6, 1e6 + 1], [0, 0]),
        ([-MAX_FLOAT, math.inf, MAX_FLOAT], [0, 0.5, 1]),
    ],
)
def test_minmax_scale(spark, values, scaled):
    assert (
        collect_column(
            with_minmax_scale(create_indexed_df(spark, values), "value", "scaled"),
            "scaled",
        )
        == scaled
    )


@given(VALUES, st.floats(0, 1))
@example([1, 3, 3, 3, 2], 0.4)
@example([1, 3, 3, 3, 2], 0)
@example([None] * 30 + [math.nan, -math.inf, math.inf], 0.5)
def test_flags_exact_top_fraction(cramped, values, fraction):
    order = (
        pd.Series(values, dtype=float).sort_values(ascending=False, kind="stable").index
    )
    flags = collect_column(
        flag_top_fraction(
            create_indexed_df(cramped, values), "value", fraction, ["row_id"]
        ),
        "flag",
    )
    assert list(np.flatnonzero(flags)) == sorted(
        order[: max(1, math.ceil(len(values) * fraction))]
    )


def test_ties_are_broken_by_ascending_composite_key(cramped):
    df = create_dataframe(
        cramped,
        "file string, line int, score double",
        [(f, n, 1) for f in "ba" for n in range(20)],
    )
    flagged = (
        flag_top_fraction(df, "score", 0.55, ["file", "line"]).where("flag").collect()
    )
    assert sorted(row[:2] for row in flagged) == [("a", n) for n in range(20)] + [
        ("b", 0),
        ("b", 1),
    ]


def test_top_count_is_exact_for_rational_fractions(spark):
    fraction = Fraction(7, 100)
    counts_df = spark.range(201).selectExpr(
        "id", f"{top_count_expr('id', fraction)} AS k"
    )
    assert collect_column(counts_df, "k", "id") == [
        top_count(row_count, fraction) for row_count in range(201)
    ]
    assert [top_count(row_count, fraction) for row_count in (100, 101, 200)] == [
        7,
        8,
        14,
    ]


def test_top_count():
    assert [top_count(row_count, 0.05) for row_count in (0, 1, 20, 21, 10**12)] == [
        0,
        1,
        1,
        2,
        5 * 10**10,
    ]


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    def sample_ids(df, size, seed=42):
        return {row.id for row in exact_sample(df, size, ["id"], seed).collect()}

    ids_df = spark.range(1000)
    assert len(sample_ids(ids_df, 137)) == 137
    assert (
        sample_ids(ids_df, 137)
        == sample_ids(ids_df.repartition(5), 137)
        != sample_ids(ids_df, 137, seed=1)
    )
    assert [len(sample_ids(ids_df, size)) for size in (None, 0, -1, 1000, 5000)] == [
        1000
    ] * 5


def test_running_totals_carry_across_partitions(cramped):
    rows = pd.DataFrame(
        {
            "row_id": range(200),
            "key": ["a", None, None, None, "z"] * 40,
            "amount": range(200),
        }
    )
    df = create_dataframe(
        cramped, "row_id long, key string, amount long", rows.itertuples(index=False)
    )
    totals_df = with_running_totals(df, ["key"], ["row_id"], total="amount")
    assert collect_column(totals_df, "total") == list(
        rows.groupby("key", dropna=False).amount.cumsum()
    )


@pytest.mark.parametrize("edge_count", [0, 1, 7, 400])
def test_bucket_index_matches_searchsorted(spark, edge_count):
    edges = np.arange(edge_count) - 3.0
    values = [-9, -3, -0.0, 0.5, 396, 1e9]
    actual = collect_column(
        with_bucket_index(
            create_indexed_df(spark, [*values, None]), "value", edges, "at"
        ),
        "at",
    )
    assert actual == [*np.searchsorted(edges, values, side="right"), None]


@pytest.mark.parametrize(
    ("how", "rows"), [("left", 300), ("inner", 210), ("semi", 210), ("anti", 90)]
)
def test_lookup_above_broadcast_threshold_does_not_drop_or_duplicate_rows(
    cramped, how, rows
):
    facts_df = cramped.range(0, 300, 1, 6).selectExpr("IF(id % 3 = 0, id, NULL) AS key")
    lookup_table = measure(
        cramped.range(-1, 30).selectExpr("nullif(id, -1) AS key", "id AS payload")
    )
    assert lookup(facts_df, lookup_table, ["key"], how).count() == rows


def test_lookup_spreads_hot_key_across_partitions(cramped):
    facts_df = cramped.range(0, 3000, 1, 6).selectExpr("id * 0 AS key")
    joined_df = lookup(facts_df, measure(cramped.range(5).toDF("key")), ["key"])
    assert joined_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_connected_components_of_long_chain_star_and_isolated_vertex(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges_df = create_dataframe(
        spark,
        "a long, b long",
        [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(1, 99))],
    )
    components = collect_column(
        with_connected_component(spark.range(400), "id", edges_df, "root"), "root", "id"
    )
    assert_close(components, [0] + [1] * 99 + [100] * 300)
