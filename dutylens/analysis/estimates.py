"""Sketch-based approximations with bounded error that need few passes over the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutylens.analysis.reports import ALL, subtotal_labels
from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.signals import iqr_fences
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    double_array_literal,
    alias_exprs,
    quoted,
    records,
    text,
)
from dutylens.operators.cleaning import NUMERIC_COLUMNS
from dutylens.operators.features import with_month
from dutylens.operators.histograms import with_bucket_index

# Accuracy for ``percentile_approx``; the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 2000
# Number of quantiles used to approximate a signal's distribution.
_RANK_GRID_SIZE = 500
# A KLL sketch of this size has a rank error of about 0.15%.
_KLL_SIZE = 2048
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_BITS = 14


def compute_approx_quartiles(
    priced_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's exact row count and its approximate quartiles and IQR fences."""
    stats_df = aggregate(
        priced_df,
        settings.peer_keys,
        peer_count="count(*)",
        _quartiles=f"percentile_approx(price_per_kg, array(0.25, 0.5, 0.75), {_RANK_ACCURACY})",
    )
    quartile_cols = ("peer_q1_price", "peer_median_price", "peer_q3_price")
    quartiles_df = with_columns(
        stats_df,
        **{name: f"_quartiles[{index}]" for index, name in enumerate(quartile_cols)},
    )
    lower, upper = iqr_fences(settings.fence_factor)
    return with_columns(quartiles_df, lower_fence=lower, upper_fence=upper).drop(
        "_quartiles"
    )


def monthly_summaries(parsed_df: DataFrame) -> DataFrame:
    """Return exact counts and a mergeable KLL quantile sketch for each measure and month."""
    unpivoted_df = with_month(parsed_df).selectExpr(
        "decl_month AS period",
        records({"measure": text(name), "value": name} for name in NUMERIC_COLUMNS),
    )
    return aggregate(
        unpivoted_df,
        ["measure", "period"],
        value_count="count(value)",
        missing_count="count_if(value IS NULL)",
        sketch=f"kll_sketch_agg_double(value, {_KLL_SIZE})",
    )


def estimate_medians_from_sketches(summaries_df: DataFrame) -> DataFrame:
    """Estimate each measure's monthly medians, and its overall median by merging the monthly sketches."""
    overall_df = aggregate(
        with_columns(summaries_df, period=text(ALL)),
        ["measure", "period"],
        value_count="sum(value_count)",
        missing_count="sum(missing_count)",
        sketch=f"kll_merge_agg_double(sketch, {_KLL_SIZE})",
    )
    median_expr = (
        "IF(value_count > 0, kll_sketch_get_quantile_double(sketch, 0.5D), 0D)"
    )
    return with_columns(
        summaries_df.unionByName(overall_df), median_value=median_expr
    ).drop("sketch")


def distinct_counts_by_office(
    cleaned_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count rows and estimate distinct peer groups and importers by office and month.

    Distinct counts for subtotals are computed by merging HyperLogLog sketches.
    """
    dimensions = ("office_id", "decl_month")
    sketches_df = aggregate(
        with_month(cleaned_df),
        dimensions,
        rows="count(*)",
        groups=f"hll_sketch_agg(xxhash64({', '.join(map(quoted, settings.peer_keys))}), {_HLL_BITS})",
        traders=f"hll_sketch_agg(importer_id, {_HLL_BITS})",
    )
    agg_exprs = {
        "report_level": "array('office_month', 'office', 'month', 'total')[int(grouping_id())]",
        **subtotal_labels(*dimensions),
        "row_count": "sum(rows)",
        "peer_groups": "hll_sketch_estimate(hll_union_agg(groups))",
        "importers": "hll_sketch_estimate(hll_union_agg(traders))",
    }
    cube_df = sketches_df.cube(*dimensions).agg(*map(F.expr, alias_exprs(agg_exprs)))
    return cube_df.selectExpr(*(f"{name} AS {name.lstrip('_')}" for name in agg_exprs))


def add_approx_risk(
    signals_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add normalized signals, risk score and flag from approximate quantiles, without shuffling rows.

    Each value is normalized to the fraction of quantile grid points below it. Equal points count as
    half, which stays accurate when many values tie. Rows with equal risk always get the same flag.
    """
    weights = {
        name: weight for name, weight in settings.weights.by_signal().items() if weight
    }
    probabilities = double_array_literal(
        (np.arange(_RANK_GRID_SIZE) + 0.5) / _RANK_GRID_SIZE
    )
    quantile_exprs = (
        f"percentile_approx({name}, {probabilities}, {_RANK_ACCURACY})"
        for name in weights
    )
    for name, grid in zip(weights, signals_df.selectExpr(*quantile_exprs).first()):
        quantiles = np.array(grid or [0.0])
        edges = np.unique([quantiles, np.nextafter(quantiles, np.inf)])
        doubled_ranks = np.searchsorted(quantiles, edges, "left") + np.searchsorted(
            quantiles, edges, "right"
        )
        normalized_ranks = double_array_literal(
            [0, *doubled_ranks / (2 * len(quantiles))]
        )
        bucketed_df = with_bucket_index(signals_df, name, edges, "_interval")
        signals_df = with_columns(
            bucketed_df, **{f"{name}_norm": f"get({normalized_ranks}, _interval)"}
        ).drop("_interval")
    risk_expr = " + ".join(
        f"{double(weight)} * {name}_norm" for name, weight in weights.items()
    )
    scored_df = with_columns(signals_df, risk_score=risk_expr)
    threshold_expr = f"-percentile_approx(-risk_score, {double(settings.flagged_share)}, {_RANK_ACCURACY})"
    return with_columns(
        scored_df,
        flag=f"risk_score >= {double(scored_df.selectExpr(threshold_expr).first()[0])}",
    )
