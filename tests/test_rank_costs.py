"""Tests for the sort and shuffle cost of ranking."""

from __future__ import annotations

import re

import numpy as np

from dutylens.operators.ranks import with_ranks


def test_window_input_is_sorted_by_value_only(cramped):
    df = cramped.range(0, 600, 1, 3).selectExpr(
        "nullif(IF(id % 4 = 0, 7, id * 37 % 211 - 50), 3) + 0D AS value"
    )
    ranked_df, _ = with_ranks(df, ["value"])
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"Sort \[value#\d+ ASC NULLS FIRST\]", plan)
        and plan.count("Exchange") == 1
    )
    actual = ranked_df.toArrow().to_pandas()
    np.testing.assert_array_equal(actual.value_rank, actual.value.rank())
