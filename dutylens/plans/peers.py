"""Jobs that compute peer group statistics and compare declarations against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.operators import peers
from dutylens.operators.features import with_price_features
from dutylens.operators.sampling import exact_sample
from dutylens.operators.signals import with_statistical_signals, with_z_score
from dutylens.plans.inputs import (
    load_cleaned_feed,
    load_cleaned_history,
    load_priced_history,
    load_uncleaned_prices,
)
from dutylens.scoring import prepare_peer_features
from dutylens.workspace import job, measure, resolve_output_folder, snapshot

_PEER_KEYS = DEFAULT_SETTINGS.peer_keys
_STATISTICAL_SIGNALS = ("z_score", "iqr_score", "rarity_score")


@job
def peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price mean and standard deviation and exact unit price quartiles per product and origin."""
    stats_df = peers.peer_statistics(load_priced_history(spark, data_dir))
    return stats_df.select(*_PEER_KEYS, *peers.PEER_STATISTICS)


@job
def peer_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log price skewness per product and origin, and whether each group is approximately Gaussian."""
    return peers.compute_peer_shape_stats(load_priced_history(spark, data_dir)).select(
        *_PEER_KEYS, *peers.SHAPE_COLUMNS
    )


@job
def gaussian_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row indicating whether enough peer groups are approximately Gaussian to enable z-scores."""
    return peers.evaluate_gaussian_gate(peer_skewness(spark, data_dir))


@job
def sample_peer_groups(
    spark: SparkSession, data_dir: str, size: int | None = 200, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` peer groups with their skewness, for manual review."""
    return exact_sample(
        snapshot(peer_skewness(spark, data_dir)).df, size, _PEER_KEYS, seed
    )


@job
def statistical_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three model-free signals (z-score, IQR score and rarity) for every cleaned row."""
    features_df, peer_table = prepare_peer_features(
        load_cleaned_history(spark, data_dir).rows
    )
    signals_df = with_statistical_signals(
        features_df, peer_table.metrics["gaussian_valid"]
    )
    return signals_df.select("row_id", "price_per_kg", *_STATISTICAL_SIGNALS)


@job
def z_score_open_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores in approximately Gaussian peer groups, bypassing the table-wide Gaussian gate."""
    priced_df = load_priced_history(spark, data_dir)
    joined_df = peers.join_peer_stats(
        priced_df, snapshot(peers.compute_peer_shape_stats(priced_df))
    )
    return with_z_score(joined_df, gate=True).select(
        "row_id", "peer_gaussian_ok", "z_score"
    )


@job
def custom_key_signals(
    spark: SparkSession,
    data_dir: str,
    peer_keys: Sequence[str] = ("product_code", "origin", "transport_mode"),
) -> DataFrame:
    """Compute signals for every uncleaned row, grouped by ``peer_keys``; NULL is a valid key value."""
    settings = Settings(peer_keys=tuple(peer_keys))
    parsed_df = load_uncleaned_prices(spark, data_dir).select(
        "row_id", *peer_keys, "net_mass", "item_price"
    )
    features_df, _ = prepare_peer_features(snapshot(parsed_df).df, settings)
    return with_statistical_signals(features_df, False, settings).select(
        "row_id",
        "peer_count",
        "peer_mean_log_price",
        "peer_median_price",
        "iqr_score",
        "rarity_score",
    )


@job
def attach_stored_peer_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write historical peer statistics to Parquet, then score the feed's filings against the stored table."""
    history = load_cleaned_history(spark, data_dir)
    stats_path = f"{resolve_output_folder(spark, output_dir)}/peer_statistics"
    peers.peer_statistics(with_price_features(history.rows)).write.mode(
        "overwrite"
    ).parquet(stats_path)
    filings_df = with_price_features(load_cleaned_feed(spark, data_dir, history))
    joined_df = peers.join_peer_stats(
        filings_df, measure(spark.read.parquet(stats_path))
    )
    return with_statistical_signals(joined_df, gate=True).select(
        "message_id",
        *_PEER_KEYS,
        *peers.PEER_STATISTICS,
        "peer_gaussian_ok",
        *_STATISTICAL_SIGNALS,
    )


@job
def baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each filing's peer baseline and borderline low price, falling back to the global baseline."""
    history = load_cleaned_history(spark, data_dir)
    priced_df = with_price_features(history.rows)
    baselines = snapshot(peers.robust_baselines(priced_df, _PEER_KEYS))
    filings_df = peers.join_baselines(
        load_cleaned_feed(spark, data_dir, history), baselines, _PEER_KEYS, priced_df
    )
    borderline_expr = peers.borderline_price(
        DEFAULT_SETTINGS.injection.borderline_factor
    )
    baseline_columns = ("baseline_source", "baseline_median", "baseline_iqr")
    return filings_df.selectExpr(
        "message_id", *baseline_columns, f"{borderline_expr} AS borderline_price"
    )
