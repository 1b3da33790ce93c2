"""Tests for the grouping keys used to collect values for quantile computation."""

from __future__ import annotations

import pytest

from dutylens.operators import quantiles
from tests.support import create_dataframe


def medians(df):
    return {
        (a, b): m
        for a, b, m in quantiles.compute_group_quantiles(
            df, ["a", "b"], "value", {"median": 0.5}
        ).collect()
    }


@pytest.mark.parametrize(
    ("collide", "expected_keys"), [(False, ["_digest"]), (True, ["a", "b"])]
)
def test_groups_by_key_hash_unless_hashes_collide(
    cramped, monkeypatch, collide, expected_keys
):
    group_sizes = {("x", None): 3, (None, "x"): 6, (None, None): 1, ("x", "x"): 40}
    rows = [
        (*group, float(value))
        for group, size in group_sizes.items()
        for value in range(size)
    ]
    used_keys, original_gather = [], quantiles._gather
    monkeypatch.setattr(
        quantiles,
        "_gather",
        lambda df, keys: used_keys.extend(keys) or original_gather(df, keys),
    )
    if collide:
        monkeypatch.setattr(quantiles, "_digest", lambda *_: "xxhash64(a)")
    actual = medians(
        create_dataframe(cramped, "a string, b string, value double", rows)
    )
    assert actual == {group: (size - 1) / 2 for group, size in group_sizes.items()}
    assert used_keys == expected_keys


def test_grouping_respects_key_collation(spark):
    df = spark.range(4).selectExpr(
        "collate(IF(id < 1, 'x', 'X'), 'UTF8_LCASE') AS a", "1 AS b", "id + 0D AS value"
    )
    assert list(medians(df).values()) == [1.5]
