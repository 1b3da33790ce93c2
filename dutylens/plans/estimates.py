"""Approximate jobs that trade a bounded error for fewer passes and no row-level shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.analysis import estimates
from dutylens.operators.cleaning import coerce_numeric, drop_missing_keys
from dutylens.plans.inputs import (
    load_cleaned_history,
    declarations,
    load_priced_history,
)
from dutylens.scoring import prepare_peer_features, with_signals
from dutylens.workspace import job, resolve_output_folder, snapshot


@job
def approx_peer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences per peer group in one aggregation, with bounded rank error."""
    return estimates.compute_approx_quartiles(load_priced_history(spark, data_dir))


def approx_fill_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a quantile sketch per measure and month, then estimate all medians from the sketches."""
    sketch_path = f"{resolve_output_folder(spark, output_dir)}/monthly_summaries"
    parsed_df = coerce_numeric(drop_missing_keys(declarations(spark, data_dir)))
    estimates.monthly_summaries(parsed_df).write.mode("overwrite").parquet(sketch_path)
    return estimates.estimate_medians_from_sketches(spark.read.parquet(sketch_path))


@job
def approx_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model-free risk scores and flags from approximate ranks when exact ranking is too expensive."""
    signal_columns = ("residual_score", "iqr_score", "rarity_score")
    features_df, _ = prepare_peer_features(load_cleaned_history(spark, data_dir).rows)
    signals_df = with_signals(features_df, gate=False).select("row_id", *signal_columns)
    return estimates.add_approx_risk(snapshot(signals_df).df).drop(*signal_columns)


@job
def approx_peer_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct peer group and importer counts for each office, per month and overall."""
    history = load_cleaned_history(
        spark, data_dir, "office_id", "decl_date", "importer_id"
    )
    return estimates.distinct_counts_by_office(history.rows)
