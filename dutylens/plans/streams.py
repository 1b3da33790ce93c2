"""Streaming jobs. Each processes all available input and returns the current state of its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.models.pricer import load_or_fit_pipeline
from dutylens.operators.cleaning import REQUIRED_COLUMNS
from dutylens.plans.inputs import declarations
from dutylens.sources.tables import stream_table
from dutylens.streaming import alerts, ingest, monitors, outcomes, price_breaks
from dutylens.workspace import resolve_output_folder


def _inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame, str]:
    """Return the feed stream, the historical declarations and the job's output directory."""
    feed_stream = stream_table(spark, data_dir, "declaration_feed", REQUIRED_COLUMNS)
    return (
        feed_stream,
        declarations(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and store each incoming filing exactly once, and quarantine invalid ones."""
    goods_columns = (
        "product_code",
        "origin",
        "net_mass",
        "item_price",
        "tax_rate",
        "price_per_kg",
    )
    messages_df = ingest.store_clean_messages(*_inputs(spark, data_dir, output_dir))
    return messages_df.select(
        "message_id",
        "declaration_id",
        "change_type",
        "office_id",
        *goods_columns,
        "imputed",
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV upload exactly once, and keep an audit log of what was loaded and rejected."""
    upload_stream = stream_table(spark, data_dir, "declaration_files")
    audit_log_df = ingest.ingest_uploads(
        upload_stream, resolve_output_folder(spark, output_dir)
    )
    return audit_log_df.drop("upload", "loaded_file_id")


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and explain filings using fixed statistics, ranks and a threshold computed from the history."""
    return alerts.raise_risk_alerts(*_inputs(spark, data_dir, output_dir))


def stream_model_residuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the saved price model to incoming filings. A restart loads the model instead of refitting it."""
    feed_stream, history_df, job_dir = _inputs(spark, data_dir, output_dir)
    return alerts.predict_message_prices(
        feed_stream, load_or_fit_pipeline(history_df, job_dir), job_dir
    )


def stream_peer_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each peer group's count, mean, standard deviation, skewness and Gaussian flag."""
    stat_columns = (
        "peer_mean_log_price",
        "peer_std_log_price",
        "peer_skewness",
        "peer_gaussian_ok",
    )
    peer_stats_df = monitors.update_peer_moments(*_inputs(spark, data_dir, output_dir))
    return peer_stats_df.select(
        "product_code", "origin", "peer_count", *stat_columns, "rarity_score"
    )


def stream_running_z(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each filing's z-score against the previous 20 in its peer group, to detect sudden price changes."""
    return price_breaks.monitor_rolling_z_scores(*_inputs(spark, data_dir, output_dir))


def stream_office_daily_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of filings and price outliers per office, counting late filings separately."""
    return monitors.aggregate_daily_office_counts(*_inputs(spark, data_dir, output_dir))


def stream_new_peer_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect (product, origin) pairs that appear in the feed but not in the history."""
    return monitors.detect_new_peer_groups(*_inputs(spark, data_dir, output_dir))


def stream_alert_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update price alerts as declarations are amended or cancelled, handling out-of-order messages."""
    return monitors.track_alerts(*_inputs(spark, data_dir, output_dir))


def stream_inspection_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join new filings to inspections in the following two weeks, for a live view of confirmed anomalies."""
    feed_stream, history_df, job_dir = _inputs(spark, data_dir, output_dir)
    return outcomes.match_inspections(
        feed_stream, stream_table(spark, data_dir, "inspections"), history_df, job_dir
    )
