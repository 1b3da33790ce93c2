"""Jobs that rank signals, combine them into risk scores, and flag and explain high-risk rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.operators.ranks import with_minmax_scale, with_percentile_ranks
from dutylens.operators.risk import NORMALIZED_SIGNALS
from dutylens.operators.selection import flag_top_fraction
from dutylens.plans.inputs import load_scored_history, load_uncleaned_prices
from dutylens.plans.peers import statistical_signals
from dutylens.scoring import SCORE_COLUMNS
from dutylens.workspace import job, snapshot


@job
def score_declarations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every cleaned row with its peer statistics, four signals, ranks, risk score, flag and explanation.

    The Gaussian gate result and the price model used are logged and recorded in the
    metadata of ``risk_score``.
    """
    base_columns = (
        "row_id",
        "declaration_id",
        "product_code",
        "origin",
        "net_mass",
        "item_price",
    )
    return load_scored_history(
        spark, data_dir, *base_columns, *SCORE_COLUMNS, settings=settings
    )


@job
def model_free_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores and flags without a model, using the peer mean as the expected price."""
    return load_scored_history(
        spark,
        data_dir,
        "row_id",
        "residual_score",
        *NORMALIZED_SIGNALS,
        "risk_score",
        "flag",
    )


@job
def explain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-free flags, each with a plain-language explanation based on its high-ranking signals."""
    return load_scored_history(spark, data_dir, "row_id", "flag", "explanation")


@job
def flag_top_iqr(
    spark: SparkSession,
    data_dir: str,
    score: str = "iqr_score",
    share: float = DEFAULT_SETTINGS.flagged_share,
) -> DataFrame:
    """Flag exactly the top ``share`` of rows by ``score``, by default the IQR outlier score of their price."""
    scores_df = snapshot(
        statistical_signals(spark, data_dir).select("row_id", score)
    ).df
    return flag_top_fraction(scores_df, score, share, DEFAULT_SETTINGS.id_columns)


@job
def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentile ranks of unit prices (mostly distinct) and tax rates (heavily tied)."""
    prices = snapshot(
        load_uncleaned_prices(spark, data_dir).select(
            "row_id", "price_per_kg", "tax_rate"
        )
    )
    ranked_df = with_percentile_ranks(
        prices.df, {"price_norm": "price_per_kg", "tax_rate_norm": "tax_rate"}
    )
    return ranked_df.select(
        "row_id", "price_per_kg", "price_norm", "tax_rate", "tax_rate_norm"
    )


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale unit prices to [0, 1] using the global minimum and maximum."""
    prices_df = load_uncleaned_prices(spark, data_dir).select("row_id", "price_per_kg")
    return with_minmax_scale(prices_df, "price_per_kg", "price_scaled")
