"""Out-of-sample evaluation of price models: cross-validation, backtesting and prediction intervals."""

from __future__ import annotations

import datetime
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from dutylens.config import Settings
from dutylens.functions.dates import parse_date
from dutylens.functions.draws import uniform
from dutylens.functions.sql import with_columns, double, alias_exprs, records, text
from dutylens.models.price_model import (
    EXPECTED,
    UNFITTED,
    fit_imputation,
    fit_price_model,
)
from dutylens.models.pricer import COMPACT_SETTINGS, PricingPipeline
from dutylens.operators.cleaning import CleaningResult
from dutylens.operators.joins import lookup
from dutylens.operators.peers import join_peer_stats
from dutylens.operators.quantiles import compute_group_quantiles, compute_quantiles
from dutylens.operators.selection import flag_top_fraction
from dutylens.operators.signals import with_residual
from dutylens.scoring import prepare_peer_features, with_features
from dutylens.workspace import run_concurrently, snapshot

# Rows with fewer peers than the last threshold are stratified by peer count, the rest by peer standard deviation.
_BAND_GROUP_SIZES = (1, 3, 10)
_BAND_SPREADS = (0.1, 0.2, 0.3, 0.45, 0.7)


def split_by_day(
    df: DataFrame, first_test_day: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split into train (before ``first_test_day``) and test (on or after) sets, dropping undated rows."""
    is_test = f"{parse_date()} >= DATE'{first_test_day.isoformat()}'"
    return df.filter(f"NOT {is_test}"), df.filter(is_test)


def _predict_held_out(pipeline: PricingPipeline, df: DataFrame) -> DataFrame:
    """Predict prices without target leakage, falling back to the training median if the model is unfitted."""
    predictions_df = pipeline.price(df)
    if pipeline.model.algorithm == UNFITTED:
        return with_residual(
            with_columns(
                predictions_df, **{EXPECTED: double(pipeline.model.typical_target)}
            )
        )
    return predictions_df


def cross_validate(
    cleaned: CleaningResult, num_folds: int = 5, settings: Settings = COMPACT_SETTINGS
) -> DataFrame:
    """Return out-of-fold predictions, using a model, peer statistics and medians from the other folds only.

    Folds are grouped by declaration, so resubmitted duplicates cannot leak between training and test data.
    """
    seed = settings.model.seed
    declaration_rand_expr = uniform(["declaration_id"], seed, "fold")
    row_rand_expr = uniform(settings.id_columns, seed, "fold of a lone row")
    rand_expr = f"IF(declaration_id IS NULL, {row_rand_expr}, {declaration_rand_expr})"
    folds_df = with_columns(cleaned.rows, fold=f"int({rand_expr} * {int(num_folds)})")

    def predict_fold(fold: int) -> DataFrame:
        pipeline = PricingPipeline.fit(
            replace(cleaned, rows=folds_df.filter(f"fold != {fold}")), settings
        )
        return pipeline.price(folds_df.filter(f"fold = {fold}"))

    fold_predictions = run_concurrently(
        folds_df.sparkSession,
        *(partial(predict_fold, fold) for fold in range(num_folds)),
    )
    return with_columns(
        reduce(DataFrame.unionByName, fold_predictions),
        other_count="coalesce(peer_count, 0)",
    )


def backtest(
    cleaned_df: DataFrame,
    first_test_day: datetime.date,
    settings: Settings = COMPACT_SETTINGS,
) -> DataFrame:
    """Return the test RMSE and MAE of each baseline and candidate model on a time-based train/test split."""
    train_df, test_df = split_by_day(cleaned_df, first_test_day)
    train_features_df, peer_stats = prepare_peer_features(
        train_df, settings, reread=True
    )
    train_count, train_mean = train_features_df.selectExpr(
        "count(*)", "avg(log_price_per_kg)"
    ).first()
    candidates = {
        "linear": replace(settings.model, algorithm="linear"),
        "boosted_depth_3": replace(settings.model, depth=3),
        "boosted_depth_6": replace(settings.model, depth=6),
    }
    imputation = fit_imputation(train_features_df, settings)
    fit_tasks = (
        partial(
            fit_price_model, train_features_df, replace(settings, model=m), imputation
        )
        for m in candidates.values()
    )
    predictions_df = with_columns(
        join_peer_stats(with_features(test_df, settings), peer_stats, settings),
        global_mean=double(train_mean),
        peer_mean=f"coalesce(peer_mean_log_price, {double(train_mean)})",
    )
    for name, model in zip(
        candidates, run_concurrently(cleaned_df.sparkSession, *fit_tasks)
    ):
        predictions_df = with_columns(
            model.with_residuals(predictions_df),
            **{name: EXPECTED if train_count else double(None)},
        )
        if model.algorithm == "boosted" and name != list(candidates)[-1]:
            # Materialize here: a task applying several boosted models would hold one Python worker per model.
            predictions_df = snapshot(predictions_df).df

    model_names = ["global_mean", "peer_mean", *candidates]
    metrics_df = predictions_df.selectExpr(
        "count(*) AS test_rows",
        *alias_exprs(
            {
                f"{name}_rmse": f"sqrt(avg(pow(log_price_per_kg - {name}, 2)))"
                for name in model_names
            }
        ),
        *alias_exprs(
            {
                f"{name}_mae": f"avg(abs(log_price_per_kg - {name}))"
                for name in model_names
            }
        ),
    )
    rmse_array_expr = f"array({', '.join(f'{name}_rmse' for name in model_names)})"
    return metrics_df.selectExpr(
        records(
            {
                "model": text(name),
                "train_rows": f"{train_count}L",
                "test_rows": "test_rows",
                "rmse": f"{name}_rmse",
                "mae": f"{name}_mae",
                "is_best": f"array_position({rmse_array_expr}, array_min({rmse_array_expr})) <=> {position}",
            }
            for position, name in enumerate(model_names, start=1)
        )
    )


def _with_stratum(predictions_df: DataFrame) -> DataFrame:
    size_bucket = " + ".join(
        f"int(coalesce(peer_count, 0) >= {threshold})"
        for threshold in _BAND_GROUP_SIZES
    )
    std_bucket = " + ".join(
        f"int(peer_std_log_price >= {double(threshold)})" for threshold in _BAND_SPREADS
    )
    return with_columns(
        predictions_df,
        _stratum=f"{size_bucket} + IF(peer_count >= {_BAND_GROUP_SIZES[-1]}, {std_bucket}, 0)",
    )


def compute_prediction_intervals(
    cleaned: CleaningResult,
    first_test_day: datetime.date,
    tail_probability: float = 0.05,
    settings: Settings = COMPACT_SETTINGS,
    calibration_fraction: float = 0.25,
    prior_weight: float = 20,
) -> DataFrame:
    """Compute a log-price prediction interval for each test row, excluding ``tail_probability`` on each side.

    Intervals are placed around the predictions of a model fitted on all training rows. Their width is
    calibrated on the residuals of a second model that holds out the latest ``calibration_fraction`` of
    the training rows, so temporal drift widens the intervals. Residual quantiles are stratified by peer
    count and peer standard deviation, then shrunk towards the global quantiles, which are weighted as
    ``prior_weight`` rows.
    """
    train_df, test_df = split_by_day(cleaned.rows, first_test_day)
    dated_df = with_columns(train_df, _day=f"unix_date({parse_date()})")
    flagged_df = flag_top_fraction(
        dated_df, "_day", calibration_fraction, settings.id_columns, "_newest"
    )
    train_sets = (
        replace(cleaned, rows=df) for df in (train_df, flagged_df.filter("NOT _newest"))
    )
    pipeline, calibration_pipeline = run_concurrently(
        test_df.sparkSession,
        *(
            partial(PricingPipeline.fit, train_set, settings)
            for train_set in train_sets
        ),
    )
    calibration_df = _with_stratum(
        _predict_held_out(calibration_pipeline, flagged_df.filter("_newest"))
    )
    residuals_df = snapshot(calibration_df.select("_stratum", "residual")).df

    quantile_levels = {"_low": tail_probability, "_high": 1 - tail_probability}
    global_quantiles = compute_quantiles(
        residuals_df, ["residual"], list(quantile_levels.values())
    ).get("residual", (0, 0))
    stratum_quantiles = snapshot(
        compute_group_quantiles(
            residuals_df, ["_stratum"], "residual", quantile_levels, _rows="count(*)"
        )
    )
    lower_expr, upper_expr = (
        f"{EXPECTED} + {global_quantile} + coalesce(({quantile_col} - {global_quantile}) * _rows / (_rows + {double(prior_weight)}), 0)"
        for quantile_col, global_quantile in zip(
            quantile_levels, map(double, global_quantiles)
        )
    )
    predictions_df = lookup(
        _with_stratum(_predict_held_out(pipeline, test_df)),
        stratum_quantiles,
        ["_stratum"],
    )
    intervals_df = with_columns(
        predictions_df,
        low_log_price=lower_expr,
        high_log_price=f"greatest({lower_expr}, {upper_expr})",
    )
    side_expr = """CASE WHEN log_price_per_kg < low_log_price THEN 'below'
        WHEN log_price_per_kg > high_log_price THEN 'above' ELSE 'inside' END"""
    return with_columns(intervals_df, side=side_expr).drop(
        "_stratum", "_rows", *quantile_levels
    )
