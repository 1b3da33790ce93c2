"""Risk score tuning: weight grid search, signal correlation and bootstrap error estimates."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutylens.config import DEFAULT_SETTINGS, MODEL_FREE_SETTINGS, RiskWeights, Settings
from dutylens.functions.draws import uniform, poisson_from_uniform
from dutylens.functions.numbers import safe_ratio, settled
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    alias_exprs,
    quoted,
    records,
    text,
)
from dutylens.limits import task_count
from dutylens.operators.injection import draw_anomalies
from dutylens.operators.joins import lookup
from dutylens.operators.metrics import compute_precision_recall_at_k
from dutylens.operators.ordering import with_row_number
from dutylens.operators.ranks import rank_column
from dutylens.operators.risk import weighted_rank_expr, with_signal_ranks
from dutylens.operators.selection import (
    flag_top_fraction,
    build_top_k_conditions,
    top_count,
    top_count_expr,
)
from dutylens.operators.signals import SIGNALS
from dutylens.scoring import run_trial
from dutylens.workspace import run_concurrently, snapshot


def sweep_weights(
    labelled_df: DataFrame, step: int = 20, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute precision and recall over a grid of residual, IQR and rarity weights in ``step`` percent steps.

    ``labelled_df`` must contain each signal's global rank and a ``label`` column.
    """
    percents = range(0, 101, step)
    grid = [
        combo for combo in itertools.product(percents, repeat=3) if sum(combo) == 100
    ]
    score_exprs = {
        f"{residual}_{iqr}_{rarity}": weighted_rank_expr(
            RiskWeights(residual, 0, iqr, rarity), "1"
        )
        for residual, iqr, rarity in grid
    }
    metrics_df = compute_precision_recall_at_k(
        with_columns(labelled_df, **score_exprs),
        list(score_exprs),
        "label",
        [settings.evaluated_share],
        settings.id_columns,
    )
    weight_exprs = {
        f"{signal}_percent": f"int(split_part(score, '_', {index}))"
        for index, signal in enumerate(("residual", "iqr", "rarity"), start=1)
    }
    summary_df = metrics_df.selectExpr(
        "max(hits) AS most", "collect_list(struct(*)) AS blends"
    )
    return summary_df.selectExpr("most", "inline(blends)").selectExpr(
        *alias_exprs(weight_exprs),
        "hits",
        "precision_at_k",
        "recall_at_k",
        "hits = most AS is_best",
    )


def compare_signals(
    signals_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rank correlation and top-k overlap for each pair of signals."""
    snapshot_df = snapshot(
        signals_df.selectExpr(*map(quoted, settings.id_columns), *SIGNALS)
    ).df
    top_k_conditions = build_top_k_conditions(
        snapshot_df,
        SIGNALS,
        lambda row_count: [top_count(row_count, settings.flagged_share)],
        settings.id_columns,
    )
    ranked_df, _ = with_signal_ranks(snapshot_df)
    ranked_df = ranked_df.withColumns(
        {
            f"{signal}_top": condition
            for signal, (condition,) in top_k_conditions.items()
        }
    )
    pair_exprs = []
    for signal_a, signal_b in itertools.combinations(sorted(SIGNALS), 2):
        rank_a = rank_column(signal_a)
        rank_b = rank_column(signal_b)
        has_variance = (
            f"min({rank_a}) < max({rank_a}) AND min({rank_b}) < max({rank_b})"
        )
        correlation = f"covar_pop({rank_a}, {rank_b}) / sqrt(var_pop({rank_a}) * var_pop({rank_b}))"
        pair_exprs.append(
            {
                "signal_a": text(signal_a),
                "signal_b": text(signal_b),
                "rank_correlation": f"IF({has_variance}, {settled(correlation)}, NULL)",
                "shared_top": f"count_if({signal_a}_top AND {signal_b}_top)",
            }
        )
    return ranked_df.selectExpr(records(pair_exprs))


def bootstrap_precision(
    labelled_df: DataFrame,
    num_resamples: int = 200,
    seed: int = 42,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row with precision at k by risk score, its standard error and a 95% confidence interval.

    Uses the Poisson bootstrap. Rows are sorted by risk once and split into about sqrt(n) blocks.
    The top k of a resample consists of whole blocks, aggregated map-side, plus part of one boundary
    block, so a full resample is never shuffled or sorted.
    """
    sort_order = [F.desc("risk_score"), *map(quoted, settings.id_columns)]
    sorted_snapshot = snapshot(
        with_row_number(labelled_df, [], sort_order).select("position", "label")
    )
    rows_df = with_columns(
        sorted_snapshot.df, block=f"position DIV {math.isqrt(sorted_snapshot.rows) + 1}"
    )
    k = top_count(sorted_snapshot.rows, settings.evaluated_share)
    hits = rows_df.filter(f"position <= {k} AND label = 1").count()

    def with_poisson_weights(df: DataFrame) -> DataFrame:
        uniform_df = with_columns(
            df, draw=uniform(["position", "resample"], seed, "bootstrap")
        )
        return with_columns(uniform_df, copies=poisson_from_uniform("draw"))

    repartitioned_df = rows_df.repartition(
        task_count(rows_df, sorted_snapshot.rows * num_resamples), "block"
    )
    resampled_df = with_poisson_weights(
        with_columns(
            repartitioned_df, resample=f"explode(sequence(1, {int(num_resamples)}))"
        )
    )
    blocks_df = aggregate(
        resampled_df,
        ["resample", "block"],
        size="sum(copies)",
        hits="sum(copies * label)",
    )
    cumulative_window = "OVER (PARTITION BY resample ORDER BY block)"
    blocks_df = with_columns(
        blocks_df,
        k=top_count_expr(
            "sum(size) OVER (PARTITION BY resample)", settings.evaluated_share
        ),
        size_before=f"sum(size) {cumulative_window} - size",
        hits_before=f"sum(hits) {cumulative_window} - hits",
    )
    boundary_blocks = snapshot(
        blocks_df.filter("size_before < k AND k <= size_before + size")
    )
    boundary_rows_df = with_poisson_weights(
        lookup(rows_df, boundary_blocks, ["block"], "inner")
    )
    remaining_slots = "k - size_before - (sum(copies) OVER (PARTITION BY resample ORDER BY position) - copies)"
    precision_df = aggregate(
        with_columns(
            boundary_rows_df, taken=f"greatest(0, least(copies, {remaining_slots}))"
        ),
        ["resample", "k", "hits_before"],
        precision="(hits_before + sum(taken * label)) / k",
    )
    return precision_df.selectExpr(
        f"{k}L AS k",
        f"{double(hits / max(1, k))} AS precision_at_k",
        "stddev_samp(precision) AS standard_error",
        "percentile(precision, 0.025) AS interval_low",
        "percentile(precision, 0.975) AS interval_high",
    )


def compute_recall_by_kind(
    scored_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the top-k rows and the flagged rows for each kind of injected anomaly."""
    with_top_flag_df = flag_top_fraction(
        scored_df, "risk_score", settings.evaluated_share, settings.id_columns, "top"
    )
    return aggregate(
        with_top_flag_df,
        ["kind"],
        row_count="count(*)",
        top_count="count_if(top)",
        flagged_count="count_if(flag)",
        top_share=safe_ratio("count_if(top)", "count(*)"),
    )


def sweep_injection(
    cleaned_df: DataFrame,
    percents: Sequence[int] = (4, 12),
    factor_tenths: Sequence[int] = (6, 12, 24),
    settings: Settings = MODEL_FREE_SETTINGS,
) -> DataFrame:
    """Compute precision and recall for each combination of anomaly rate and borderline factor.

    Trials with the same anomaly rate share their random draws and baselines, so these are computed once per rate.
    """
    settings_by_percent = {
        p: replace(
            settings, injection=replace(settings.injection, share=Fraction(p, 100))
        )
        for p in percents
    }
    draw_tasks = (
        partial(draw_anomalies, cleaned_df, trial_settings)
        for trial_settings in settings_by_percent.values()
    )
    draws_by_percent = dict(
        zip(settings_by_percent, run_concurrently(cleaned_df.sparkSession, *draw_tasks))
    )

    def evaluate_trial(percent: int, tenths: int) -> DataFrame:
        injection = replace(
            settings_by_percent[percent].injection, borderline_factor=tenths / 10
        )
        metrics_df = run_trial(
            cleaned_df,
            replace(settings, injection=injection),
            [],
            draws_by_percent[percent],
        ).metrics
        return metrics_df.selectExpr(
            f"{percent} AS anomaly_percent", f"{tenths} AS factor_tenths", "*"
        )

    trial_tasks = (
        partial(evaluate_trial, *params)
        for params in itertools.product(percents, factor_tenths)
    )
    return reduce(
        DataFrame.union, run_concurrently(cleaned_df.sparkSession, *trial_tasks)
    ).drop("rows_scored")
