"""Decomposition of price levels into multiplicative product and origin factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, double, text
from dutylens.models.encoding import fit_encoding
from dutylens.models.least_squares import solve_weighted_least_squares
from dutylens.workspace import snapshot

FACTORS = {"product_code": "product", "origin": "origin"}


def fit_price_factors(priced_df: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return a price factor per product and per origin: the exponential of its effect on log unit price.

    The effects are fitted by ridge regression around the overall mean with L2 weight ``penalty``, so
    the factor of a code with few rows stays near 1. Rows of a product-origin pair have identical
    features, so regressing on pair means weighted by row count gives the same optimum. The penalty
    is applied by adding one weighted pseudo-observation per code with a target of 0.
    """
    pair_stats = snapshot(
        aggregate(priced_df, FACTORS, rows="count(*)", mean="avg(log_price_per_kg)"),
        overall="sum(rows * mean) / sum(rows)",
        varied="max(mean) - min(mean) > 1e-12",
    )
    encoding = fit_encoding(pair_stats.df, [], list(FACTORS), weight="rows")
    effects = np.zeros(encoding.size)
    if pair_stats.metrics["varied"]:
        observed_df = pair_stats.df.selectExpr(
            *FACTORS, "rows", f"mean - {double(pair_stats.metrics['overall'])} AS gap"
        )
        label_exprs = (f"IF(category = {text(key)}, label, NULL)" for key in FACTORS)
        penalty_df = encoding.slots().selectExpr(*label_exprs, double(penalty), "0D")
        effects = solve_weighted_least_squares(
            observed_df.union(penalty_df), encoding, "gap", "rows", tolerance=0.0
        )
    factor_expr = f"map({', '.join(text(name) for pair in FACTORS.items() for name in pair)})[category]"
    return encoding.labelled(effects).df.selectExpr(
        f"{factor_expr} AS factor",
        "label AS code",
        "size AS row_count",
        "exp(coefficient) AS price_factor",
    )
