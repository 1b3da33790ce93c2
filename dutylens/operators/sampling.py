"""Seeded random sampling with an exact sample size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dutylens.functions.draws import uniform
from dutylens.functions.sql import with_columns
from dutylens.operators.selection import build_top_k_conditions


def exact_sample(
    df: DataFrame, size: int | None, ids: Sequence[str], seed: int = 42
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    An unset or non-positive size keeps every row. The sample depends only on the seed and the
    ``ids`` columns that identify a row, so it is reproducible under any row order or partitioning.
    """
    if size is None or size <= 0:
        return df
    randomized_df = with_columns(df, _draw=uniform(ids, seed, "sample"))
    (is_sampled,) = build_top_k_conditions(
        randomized_df, ["_draw"], lambda _: [size], ids
    )["_draw"]
    return randomized_df.filter(is_sampled).drop("_draw")
