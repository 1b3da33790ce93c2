"""Combine the four signals into a risk score, a flag and an explanation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, RiskWeights, Settings
from dutylens.functions.reasons import build_reason_expr
from dutylens.functions.sql import with_columns, double
from dutylens.operators.ranks import rank_column, with_ranks
from dutylens.operators.signals import SIGNALS

NORMALIZED_SIGNALS = tuple(f"{signal}_norm" for signal in SIGNALS)


def with_signal_ranks(df: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Add the average rank of each signal, table-wide or within ``by``, and also return the row count.

    Rarity has low cardinality: it depends only on group size, and n rows allow fewer than sqrt(2n) distinct sizes.
    """
    ranked_df, totals = with_ranks(df, SIGNALS, few_values=["rarity_score"], by=by)
    return ranked_df, totals["rarity_score"]


def weighted_rank_expr(weights: RiskWeights, row_count: str) -> str:
    """Return SQL for the weighted sum of the signal ranks, divided by ``row_count``.

    Ranks are multiples of 0.5 and the weights are scaled to integers, so the sum is exact and is
    divided only once. Mathematically equal scores are therefore equal as doubles, and ties are
    broken by id rather than by floating-point error.
    """
    exact_weights = {
        signal: Fraction(str(weight)) for signal, weight in weights.by_signal().items()
    }
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    terms = [
        f"{double(weight * scale)} * {rank_column(signal)}"
        for signal, weight in exact_weights.items()
        if weight
    ]
    return (
        f"({' + '.join(terms) or '0D'}) / ({double(scale)} * greatest({row_count}, 1))"
    )


def with_risk_score(
    ranked_df: DataFrame, row_count: int | str, weights: RiskWeights
) -> DataFrame:
    """Add ``rank_score``, the four normalised signals and ``risk_score`` from ranks over ``row_count`` rows."""
    norm_exprs = {
        name: f"{rank_column(signal)} / greatest({row_count}, 1)"
        for name, signal in zip(NORMALIZED_SIGNALS, SIGNALS)
    }
    return with_columns(
        ranked_df,
        rank_score=norm_exprs["residual_score_norm"],
        **norm_exprs,
        risk_score=weighted_rank_expr(weights, str(row_count)),
    )


def with_explanation(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS, flag_column: str = "flag"
) -> DataFrame:
    """Add ``explanation``: the reasons a row was flagged, or an empty string for unflagged rows."""
    reason_expr = build_reason_expr(df.columns, settings.reason_threshold)
    return with_columns(df, explanation=f"IF({flag_column}, {reason_expr}, '')")


def filter_flagged(df: DataFrame) -> DataFrame:
    """Return only the flagged rows."""
    return df.filter("flag")
