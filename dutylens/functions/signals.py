"""Anomaly signals that compare one row with the statistics of its peer group."""

from __future__ import annotations

from dutylens.functions.numbers import safe_ratio
from dutylens.functions.sql import double

# Keeps the IQR score finite in groups whose IQR is zero.
IQR_EPSILON = 1e-9

# Below this standard deviation of log price, a small peer group varies too little to be a usable baseline.
MIN_STDDEV = 0.001


def z_score(
    value: str = "log_price_per_kg",
    mean: str = "peer_mean_log_price",
    deviation: str = "peer_std_log_price",
) -> str:
    """Return the absolute z-score, or 0 if the standard deviation is zero or the statistics are NULL."""
    return safe_ratio(f"abs({value} - {mean})", deviation)


def iqr_fences(
    factor: float, q1: str = "peer_q1_price", q3: str = "peer_q3_price"
) -> tuple[str, str]:
    """Return the lower and upper Tukey fences, ``factor`` interquartile ranges beyond the quartiles."""
    margin = f"{double(factor)} * ({q3} - {q1})"
    return f"({q1} - {margin})", f"({q3} + {margin})"


def iqr_score(
    factor: float,
    value: str = "price_per_kg",
    q1: str = "peer_q1_price",
    q3: str = "peer_q3_price",
) -> str:
    """Return the distance beyond the nearest fence in IQRs, or 0 if within the fences or an input is NULL."""
    lower, upper = iqr_fences(factor, q1, q3)
    distance = f"greatest(0D, {lower} - {value}, {value} - {upper})"
    return safe_ratio(distance, f"{q3} - {q1} + {double(IQR_EPSILON)}")


def rarity_score(count: str = "peer_count") -> str:
    """Return 1 / (count + 1), which is 1 for an unseen group and approaches 0 as the group grows."""
    return f"1D / (coalesce({count}, 0) + 1D)"
