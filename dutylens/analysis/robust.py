"""Peer baselines that are robust to outliers and groups of mixed goods."""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.signals import IQR_EPSILON
from dutylens.operators.group_solver import Distribution, estimate_per_group

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard Huber estimator constants, which give 95% efficiency on normally distributed data.
_MAD_TO_STDDEV = 1.4826
_HUBER_CLIP = 1.345

_MIN_TIER_GAP = 1e-9


def trim_outliers(
    priced_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Iteratively remove each group's outliers and recompute its IQR fences until no outliers remain."""
    schema = """rounds int, kept_count bigint, removed_count bigint,
        peer_q1_price double, peer_median_price double, peer_q3_price double"""
    estimator = partial(_trim_group, settings.fence_factor)
    return estimate_per_group(
        priced_df, settings.peer_keys, "price_per_kg", estimator, schema
    )


def estimate_huber_locations(
    priced_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's MAD-based log price scale and the unit price at its Huber location estimate."""
    schema = "peer_count bigint, robust_scale double, robust_price double"
    return estimate_per_group(
        priced_df, settings.peer_keys, "log_price_per_kg", _fit_huber, schema
    )


def cluster_price_tiers(
    priced_df: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_rows: int = 10
) -> DataFrame:
    """Split each group with at least ``min_rows`` rows and a non-zero IQR into two price tiers by k-means."""
    schema = "low_count bigint, high_count bigint, low_log_price double, high_log_price double"
    estimator = partial(_fit_two_means, min_rows)
    return estimate_per_group(
        priced_df, settings.peer_keys, "log_price_per_kg", estimator, schema
    )


def _find_inlier_range(
    prices: Distribution, q1: float, q3: float, factor: float
) -> tuple[int, int]:
    """Return the index range of the prices whose IQR score rounds to 0 at nine decimal places."""
    lower = q1 - factor * (q3 - q1)
    upper = q3 + factor * (q3 - q1)

    def is_outlier(distance: float) -> bool:
        return distance / (q3 - q1 + IQR_EPSILON) * 1e9 > 0.5

    start, _ = prices.up_to(lambda price: not is_outlier(lower - price))
    end, _ = prices.up_to(lambda price: is_outlier(price - upper))
    return start, end


def _trim_group(factor: float, prices: Distribution) -> tuple:
    start, end, iterations = 0, prices.size, 0
    while True:
        q1 = prices.quantile(0.25, start, end)
        q3 = prices.quantile(0.75, start, end)
        inlier_start, inlier_end = _find_inlier_range(prices, q1, q3, factor)
        if inlier_start <= start and inlier_end >= end:
            inlier_count = end - start
            return (
                iterations,
                inlier_count,
                prices.size - inlier_count,
                q1,
                prices.quantile(0.5, start, end),
                q3,
            )
        start = max(start, inlier_start)
        end = min(end, inlier_end)
        iterations = iterations + 1


def _kth_absolute_deviation(logs: Distribution, centre: float, k: int) -> float:
    """Return the ``k``-th smallest (zero-based) absolute deviation from ``centre``.

    The nearest values form a contiguous window in sorted order, so its start is found by binary search.
    """
    window_starts = range(logs.size - k)
    crossover_index = bisect_left(
        window_starts,
        True,
        key=lambda index: centre - logs.guess_at(index)
        <= logs.guess_at(index + k) - centre,
    )
    return min(
        max(centre - logs.value_at(start), logs.value_at(start + k) - centre)
        for start in (crossover_index - 1, crossover_index)
        if start in window_starts
    )


def _fit_huber(logs: Distribution) -> tuple:
    location = logs.quantile(0.5)
    middle_deviations = [
        _kth_absolute_deviation(logs, location, k)
        for k in ((logs.size - 1) // 2, logs.size // 2)
    ]
    scale = _MAD_TO_STDDEV * sum(middle_deviations) / 2
    if round(scale, 9):
        location = _solve_huber_location(logs, location, _HUBER_CLIP * scale)
    return logs.size, round(scale, 9), round(math.expm1(location), 9)


def _solve_huber_location(logs: Distribution, location: float, clip: float) -> float:
    """Find the root of the piecewise linear sum of clipped residuals by Newton's method with bisection fallback."""
    low, high = location - clip, location + clip
    while True:
        count_to_lower, sum_to_lower = logs.up_to(
            lambda value: value - (location - clip)
        )
        count_to_upper, sum_to_upper = logs.up_to(
            lambda value: value - (location + clip)
        )
        unclipped_count = count_to_upper - count_to_lower
        residual_sum = (
            sum_to_upper
            - sum_to_lower
            - unclipped_count * location
            + clip * (logs.size - count_to_upper - count_to_lower)
        )
        step = residual_sum / max(1, unclipped_count)
        low, high = (location, high) if residual_sum > 0 else (low, location)
        if min(abs(step), high - low) < 1e-14 * max(1, abs(location)):
            return location
        location = location + step if low < location + step < high else (low + high) / 2


def _fit_two_means(min_rows: int, logs: Distribution) -> tuple | None:
    low_centroid, high_centroid = logs.quantile(0.25), logs.quantile(0.75)
    if logs.size < min_rows or high_centroid - low_centroid <= _MIN_TIER_GAP:
        return None
    seen_splits = set()
    while True:
        low_count, low_sum = logs.up_to(
            lambda value: (value - low_centroid) - (high_centroid - value)
        )
        if low_count in seen_splits:
            return low_count, logs.size - low_count, low_centroid, high_centroid
        seen_splits.add(low_count)
        low_centroid, high_centroid = low_sum / max(1, low_count), (
            logs.total - low_sum
        ) / max(1, logs.size - low_count)
