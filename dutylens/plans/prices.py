"""Jobs that train, apply and validate the expected-price model."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from dutylens.analysis.drift import compute_feature_drift
from dutylens.config import DEFAULT_SETTINGS, ModelSettings, Settings
from dutylens.functions.sql import double, alias_exprs
from dutylens.models import validation
from dutylens.models.contributions import compute_feature_contributions
from dutylens.models.encoding import fit_encoding, slot_column
from dutylens.models.imputation import NUMERIC_FEATURES, filled
from dutylens.models.novelty import NOVELTY_INPUTS, add_novelty_score
from dutylens.models.price_model import EXPECTED, PriceModel, fit_imputation
from dutylens.models.pricer import load_or_fit_pipeline
from dutylens.operators.cleaning import clean, impute
from dutylens.operators.features import DATE_PARTS, with_price_features
from dutylens.operators.peers import join_peer_stats, compute_peer_shape_stats
from dutylens.operators.ranks import with_percentile_ranks
from dutylens.operators.risk import filter_flagged
from dutylens.plans.inputs import (
    FIRST_TEST_DAY,
    load_cleaned_feed,
    load_cleaned_history,
    declarations,
    load_priced_history,
)
from dutylens.scoring import (
    prepare_peer_features,
    fit_with_peer_features,
    prepare_for_model,
    score,
    with_features,
)
from dutylens.sources.tables import read_table
from dutylens.sources.uploads import select_valid_records, parse_uploads
from dutylens.workspace import job, resolve_output_folder, snapshot

_RESIDUAL_COLUMNS = ("log_price_per_kg", EXPECTED, "residual", "residual_score")


def _fit_history(
    spark: SparkSession, data_dir: str, model_settings: ModelSettings
) -> tuple[DataFrame, PriceModel]:
    """Fit a model on the cleaned history and return the rows with residuals, along with the model.

    The algorithm name is recorded in the metadata of ``expected_log_price``.
    """
    settings = Settings(model=model_settings)
    cleaned = prepare_for_model(declarations(spark, data_dir), settings)
    features_df, _, model = fit_with_peer_features(cleaned.rows, settings)
    return (
        model.with_residuals(features_df).withMetadata(
            EXPECTED, {"price_model": model.algorithm}
        ),
        model,
    )


@job
def boosted_expected_price(
    spark: SparkSession, data_dir: str, model: ModelSettings = DEFAULT_SETTINGS.model
) -> DataFrame:
    """Predict each cleaned row's log unit price with boosted trees and compute its residual.

    The algorithm actually used is logged and recorded in the metadata of ``expected_log_price``.
    """
    return _fit_history(spark, data_dir, model)[0].select("row_id", *_RESIDUAL_COLUMNS)


@job
def linear_expected_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected log unit prices and residuals with least squares, the fallback when boosting fails."""
    return _fit_history(spark, data_dir, ModelSettings("linear"))[0].select(
        "row_id", *_RESIDUAL_COLUMNS
    )


@job
def dated_expected_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with boosted trees and date features, so seasonality and inflation do not look anomalous."""
    residuals_df, model = _fit_history(spark, data_dir, ModelSettings(use_dates=True))
    medians = model.imputation.medians
    date_exprs = {
        part: f"coalesce({part}, {double(medians.get(part))})" for part in DATE_PARTS
    }
    return residuals_df.selectExpr(
        "row_id", *alias_exprs(date_exprs), *_RESIDUAL_COLUMNS
    )


@job
def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price model's training table: the imputed features and target of every cleaned row.

    An all-NULL feature is excluded from the model and stays NULL.
    """
    features_df, _ = prepare_peer_features(
        load_cleaned_history(spark, data_dir, "tax_rate").rows, reread=True
    )
    imputation, _, _ = fit_imputation(features_df)
    feature_exprs = dict.fromkeys(NUMERIC_FEATURES, double(None)) | {
        name: filled(name) for name in imputation.features
    }
    return imputation.apply(features_df).selectExpr(
        "row_id", *alias_exprs(feature_exprs), "log_price_per_kg"
    )


@job
def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed's filings as model inputs, with imputation values and one-hot indices fitted on the history."""
    history = load_cleaned_history(spark, data_dir, "tax_rate")
    features_df, peer_stats = prepare_peer_features(history.rows, reread=True)
    encoding = fit_encoding(
        peer_stats.df, NUMERIC_FEATURES, DEFAULT_SETTINGS.peer_keys, weight="peer_count"
    )
    filings_df = join_peer_stats(
        with_price_features(load_cleaned_feed(spark, data_dir, history)), peer_stats
    )
    medians = (
        dict.fromkeys(NUMERIC_FEATURES, 0.0) | fit_imputation(features_df)[0].medians
    )
    return encoding.with_slots(impute(filings_df, medians)).selectExpr(
        "message_id",
        *NUMERIC_FEATURES,
        f"{slot_column('product_code')} AS product_slot",
        slot_column("origin"),
        f"{encoding.size} AS vector_size",
    )


@job
def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the history and the feed, to help decide when to retrain."""
    history = load_cleaned_history(spark, data_dir, "tax_rate")
    peer_stats = snapshot(compute_peer_shape_stats(with_price_features(history.rows)))
    history_df = join_peer_stats(
        with_price_features(history.rows), peer_stats, own=True
    )
    feed_df = join_peer_stats(
        with_price_features(load_cleaned_feed(spark, data_dir, history)), peer_stats
    )
    numeric_columns = [
        "log_price_per_kg",
        *(name for name in NUMERIC_FEATURES if name != "log_mass"),
    ]
    return compute_feature_drift(
        history_df, feed_df, numeric_columns, DEFAULT_SETTINGS.peer_keys
    )


@job
def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict prices for uploaded records with a model that is trained once on the history, saved and reloaded."""
    pipeline = load_or_fit_pipeline(
        declarations(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    records_df = select_valid_records(
        parse_uploads(read_table(spark, data_dir, "declaration_files"))
    )
    return pipeline.price(
        clean(records_df, pipeline.settings, pipeline.medians)
    ).select(
        "file_id",
        "record_no",
        "peer_count",
        "log_price_per_kg",
        EXPECTED,
        "residual_score",
    )


@job
def out_of_fold_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold residuals, so an isolated outlier cannot leak into its own prediction."""
    cleaned = load_cleaned_history(spark, data_dir, "declaration_id", "tax_rate")
    return validation.cross_validate(cleaned).select(
        "row_id", "fold", "other_count", "log_price_per_kg", EXPECTED, "residual_score"
    )


@job
def price_model_backtest(
    spark: SparkSession, data_dir: str, first_test_day: datetime.date = FIRST_TEST_DAY
) -> DataFrame:
    """Train five price models on older declarations and compare them on later ones."""
    cleaned = load_cleaned_history(spark, data_dir, "decl_date", "tax_rate")
    return validation.backtest(cleaned.rows, first_test_day)


@job
def expected_price_band(
    spark: SparkSession, data_dir: str, first_test_day: datetime.date = FIRST_TEST_DAY
) -> DataFrame:
    """Compute a prediction interval for each test-period declaration and where its price falls relative to it."""
    cleaned = load_cleaned_history(spark, data_dir, "decl_date", "tax_rate")
    return validation.compute_prediction_intervals(cleaned, first_test_day).select(
        "row_id", "log_price_per_kg", "low_log_price", "high_log_price", "side"
    )


@job
def price_feature_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each feature's contribution to the expected log price of every flagged row."""
    cleaned = prepare_for_model(declarations(spark, data_dir), settings)
    required_columns = [*cleaned.rows.columns, *NUMERIC_FEATURES, "flag"]
    scores = score(cleaned.rows, settings, list(dict.fromkeys(required_columns)))
    flagged_df = with_features(filter_flagged(scores.rows), settings)
    return compute_feature_contributions(flagged_df, scores.model).select(
        "row_id",
        "feature",
        "feature_value",
        "contribution",
        EXPECTED,
        "log_price_per_kg",
    )


@job
def multivariate_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row's combination of mass, price, tax, route and procedure, and report the top contributor."""
    scored_df = add_novelty_score(load_priced_history(spark, data_dir, *NOVELTY_INPUTS))
    materialized_df = snapshot(
        scored_df.select("row_id", "main_aspect", "anomaly_score")
    ).df
    return with_percentile_ranks(
        materialized_df, {"anomaly_score_norm": "anomaly_score"}
    )
