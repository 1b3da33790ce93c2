"""Add the four anomaly signal columns to rows already joined with their peer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.numbers import finite_or_zero, settled
from dutylens.functions.signals import iqr_score, rarity_score, z_score
from dutylens.functions.sql import with_columns

SIGNALS = ("residual_score", "z_score", "iqr_score", "rarity_score")


def with_z_score(df: DataFrame, gate: bool | str) -> DataFrame:
    """Add ``z_score``. It is 0 unless ``gate`` is true and the row's peer group is approximately Gaussian.

    ``gate`` is the result of the table-wide normality check, or the name of a column that holds it.
    """
    conditions = [str(gate), *({"peer_gaussian_ok"} & set(df.columns))]
    scored_df = with_columns(
        df, z_score=f"IF({' AND '.join(conditions)}, {z_score()}, 0D)"
    )
    return with_columns(scored_df, z_score=settled("z_score"))


def with_iqr_score(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``iqr_score``, the distance of the unit price beyond its peer group's IQR fences."""
    scored_df = with_columns(df, iqr_score=iqr_score(settings.fence_factor))
    return with_columns(scored_df, iqr_score=settled("iqr_score"))


def with_statistical_signals(
    df: DataFrame, gate: bool | str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the three model-free signals: ``z_score``, ``iqr_score`` and ``rarity_score``."""
    return with_columns(
        with_iqr_score(with_z_score(df, gate), settings), rarity_score=rarity_score()
    )


def with_residual(df: DataFrame, actual_column: str = "log_price_per_kg") -> DataFrame:
    """Add the signed ``residual`` from ``expected_log_price`` and its absolute value, ``residual_score`` (0 if unknown)."""
    residual_df = with_columns(
        df, residual=settled(f"{actual_column} - expected_log_price")
    )
    return with_columns(residual_df, residual_score=finite_or_zero("abs(residual)"))
