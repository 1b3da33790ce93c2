"""Jobs that compare declarations with broader, historical or more robust baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.analysis import baselines, robust
from dutylens.models.effects import fit_price_factors
from dutylens.plans.inputs import load_priced_history
from dutylens.workspace import job


@job
def small_group_fallback(
    spark: SparkSession, data_dir: str, min_rows: int = 3
) -> DataFrame:
    """Compute IQR scores, falling back to a higher level of the product hierarchy for small peer groups."""
    scored_df = baselines.score_with_group_fallback(
        load_priced_history(spark, data_dir), min_rows
    )
    return scored_df.select(
        "row_id", "peer_level", "peer_count", "peer_median_price", "iqr_score"
    )


@job
def leave_one_out_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out z-scores within each group, so an outlier cannot skew its own baseline."""
    scored_df = baselines.add_leave_one_out_z_score(
        load_priced_history(spark, data_dir)
    )
    return scored_df.select("row_id", "other_count", "other_mean_log_price", "z_score")


@job
def trailing_peer_signals(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Compute point-in-time signals using only the months before each row."""
    scored_df = baselines.score_against_prior_months(
        load_priced_history(spark, data_dir, "decl_date"), months
    )
    return scored_df.select(
        "row_id",
        "decl_month",
        "baseline_count",
        "baseline_median",
        "iqr_score",
        "rarity_score",
    )


@job
def peer_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each group's median price, to identify market movements."""
    return baselines.compute_monthly_medians(
        load_priced_history(spark, data_dir, "decl_date")
    )


@job
def peer_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare group sizes, normality check results and outlier counts across five candidate sets of peer keys."""
    return baselines.compare_groupings(
        load_priced_history(spark, data_dir, "transport_mode")
    )


@job
def iterative_fence_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's quartiles after iteratively removing outliers, including masked ones."""
    return robust.trim_outliers(load_priced_history(spark, data_dir))


@job
def robust_peer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's typical unit price with the Huber estimator, which limits the influence of outliers."""
    return robust.estimate_huber_locations(load_priced_history(spark, data_dir))


@job
def peer_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each sufficiently large group into low and high price tiers, to find codes that mix different goods."""
    return robust.cluster_price_tiers(load_priced_history(spark, data_dir))


@job
def product_origin_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price factor per product and per origin, so that even unseen pairs get a price estimate."""
    return fit_price_factors(load_priced_history(spark, data_dir))
