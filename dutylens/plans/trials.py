"""Jobs that evaluate the detector on injected, labelled anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.analysis import tuning
from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.operators import injection
from dutylens.plans.inputs import load_cleaned_history, declarations
from dutylens.scoring import prepare_for_model, run_trial, score
from dutylens.workspace import job


@job
def inject_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inject undervalued, noisy, rare or borderline anomalies into an exact fraction of the cleaned rows."""
    goods_columns = ("product_code", "origin", "net_mass")
    cleaned = load_cleaned_history(spark, data_dir, *goods_columns, settings=settings)
    return injection.inject_anomalies(cleaned.rows, settings).select(
        "row_id", *goods_columns, "original_price", "item_price", "kind", "ground_truth"
    )


@job
def evaluate_detector(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refit the full detector on an anomaly-injected copy and return its precision and recall as a single row."""
    cleaned = prepare_for_model(declarations(spark, data_dir), settings)
    return run_trial(cleaned.rows, settings, columns=[]).metrics


@job
def recall_by_anomaly_kind(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the full detector's recall for each kind of injected anomaly."""
    cleaned = prepare_for_model(declarations(spark, data_dir), settings)
    labelled_df = injection.inject_anomalies(cleaned.rows, settings)
    scores = score(
        labelled_df, settings, [*settings.id_columns, "kind", "risk_score", "flag"]
    )
    return tuning.compute_recall_by_kind(scores.rows, settings)


@job
def injection_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate model-free detection across a range of anomaly rates and magnitudes."""
    return tuning.sweep_injection(load_cleaned_history(spark, data_dir).rows)
