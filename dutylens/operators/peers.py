"""Statistics of peer groups: the declarations that share a product and an origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, GaussianRule, Settings
from dutylens.functions.numbers import safe_ratio, settled
from dutylens.functions.sql import aggregate, with_columns, double, alias_exprs, quoted
from dutylens.operators.joins import lookup
from dutylens.operators.quantiles import compute_group_quantiles, compute_quantiles
from dutylens.workspace import MaterializedTable, snapshot

QUARTILES = {"peer_median_price": 0.5, "peer_q1_price": 0.25, "peer_q3_price": 0.75}
PEER_STATISTICS = (
    "peer_mean_log_price",
    "peer_std_log_price",
    *QUARTILES,
    "peer_count",
)
SHAPE_COLUMNS = ("peer_skewness", "peer_count", "peer_gaussian_ok")

# Mergeable summary of a group's log prices; m2 and m3 sum the squared and cubed deviations.
MOMENTS = {
    "n": "count(log_price_per_kg)",
    "mean": "avg(log_price_per_kg)",
    "m2": "var_pop(log_price_per_kg) * count(log_price_per_kg)",
    "m3": """coalesce(skewness(log_price_per_kg), 0D)
        * pow(var_pop(log_price_per_kg), 1.5D) * count(log_price_per_kg)""",
    "lowest": "min(log_price_per_kg)",
    "highest": "max(log_price_per_kg)",
}

# Below this sum of squared deviations, a group's skewness is only floating-point noise.
_ZERO_VARIANCE_M2 = 1e-14


def with_moment_statistics(moments: DataFrame, rule: GaussianRule) -> DataFrame:
    """Add the mean, standard deviation, bias-adjusted skewness and Gaussian flag from :data:`MOMENTS`."""
    skewness = "n * sqrt(n - 1) / (n - 2) * m3 / pow(m2, 1.5D)"
    stats = with_columns(
        moments,
        peer_mean_log_price="IF(lowest = highest, lowest, mean)",
        peer_std_log_price="IF(lowest < highest, sqrt(m2 / (n - 1)), 0D)",
        peer_skewness=f"IF(n > 2 AND m2 >= {double(_ZERO_VARIANCE_M2)}, {settled(skewness)}, 0D)",
    )
    is_gaussian = f"n >= {rule.min_group_size} AND abs(peer_skewness) <= {double(rule.max_skewness)}"
    return with_columns(stats, peer_gaussian_ok=is_gaussian)


def merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a few rows of partial :data:`MOMENTS` per group into the group's overall moments."""
    over_group = f"OVER (PARTITION BY {', '.join(map(quoted, keys))})"
    with_pooled_mean = with_columns(
        partial_moments, _mean=f"sum(n * mean) {over_group} / sum(n) {over_group}"
    )
    return aggregate(
        with_columns(with_pooled_mean, _shift="mean - _mean"),
        keys,
        n="sum(n)",
        mean="first(_mean)",
        m2="sum(m2 + n * _shift * _shift)",
        m3="sum(m3 + 3 * _shift * m2 + n * _shift * _shift * _shift)",
        lowest="min(lowest)",
        highest="max(highest)",
    )


def compute_peer_shape_stats(
    priced: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each group's count, mean, standard deviation, skewness and Gaussian flag, without quantiles."""
    moments = aggregate(priced, settings.peer_keys, **MOMENTS)
    return with_columns(
        with_moment_statistics(moments, settings.gaussian), peer_count="n"
    ).drop(*MOMENTS)


def peer_statistics(
    priced: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each group's :data:`PEER_STATISTICS`, skewness and Gaussian flag."""
    keys = settings.peer_keys
    group_stats = compute_group_quantiles(
        priced,
        keys,
        "price_per_kg",
        QUARTILES,
        peer_count="count(price_per_kg)",
        **MOMENTS,
    )
    return with_moment_statistics(group_stats, settings.gaussian).selectExpr(
        *map(quoted, keys), *PEER_STATISTICS, "peer_skewness", "peer_gaussian_ok"
    )


def gaussian_gate_aggregates(rule: GaussianRule) -> dict[str, str]:
    """Return the SQL aggregates that decide whether z-scores are used. Peer groups are weighted equally."""
    ok_ratio = safe_ratio("count_if(peer_gaussian_ok)", "count(*)")
    return {
        "group_count": "count(*)",
        "ok_groups": "count_if(peer_gaussian_ok)",
        "ok_ratio": ok_ratio,
        "gaussian_valid": f"count(*) > 0 AND {ok_ratio} >= {double(rule.min_ok_share)}",
    }


def evaluate_gaussian_gate(
    shape_stats: DataFrame, rule: GaussianRule = DEFAULT_SETTINGS.gaussian
) -> DataFrame:
    """Return a single row indicating whether enough peer groups are approximately Gaussian."""
    return shape_stats.selectExpr(*alias_exprs(gaussian_gate_aggregates(rule)))


def materialize_peer_stats(
    priced: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> MaterializedTable:
    """Materialize :func:`peer_statistics`, recording the Gaussian gate aggregates as its metrics."""
    return snapshot(
        peer_statistics(priced, settings), **gaussian_gate_aggregates(settings.gaussian)
    )


def join_peer_stats(
    df: DataFrame,
    peer_stats: MaterializedTable,
    settings: Settings = DEFAULT_SETTINGS,
    own: bool = False,
) -> DataFrame:
    """Join peer statistics to each row. Unmatched rows get NULL statistics and a false Gaussian flag.

    Set ``own`` if the statistics were computed from ``df``, so their counts identify the hot keys. Otherwise
    ``df`` is sampled for hot keys, which streams do not support, so streaming jobs join per micro-batch.
    """
    lookup_table = peer_stats.narrowed(peer_stats.df.drop("peer_skewness"))
    joined = lookup(
        df,
        lookup_table,
        settings.peer_keys,
        weight="peer_count" if own or df.isStreaming else None,
    )
    return with_columns(joined, peer_gaussian_ok="coalesce(peer_gaussian_ok, false)")


def robust_baselines(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median and interquartile range of the unit price per group."""
    quartiles = compute_group_quantiles(priced, keys, "price_per_kg", QUARTILES)
    return quartiles.selectExpr(
        *map(quoted, keys),
        "peer_median_price AS baseline_median",
        "peer_q3_price - peer_q1_price AS baseline_iqr",
    )


def compute_global_baseline(priced: DataFrame) -> tuple[float | None, float | None]:
    """Return the median and interquartile range of all unit prices, or ``(None, None)`` if there are none."""
    quartiles = compute_quantiles(priced, ["price_per_kg"], [0.25, 0.5, 0.75])
    if not quartiles:
        return None, None
    q1, median, q3 = quartiles["price_per_kg"]
    return median, q3 - q1


def join_baselines(
    df: DataFrame,
    baselines: MaterializedTable,
    keys: Sequence[str],
    fallback: DataFrame | None,
) -> DataFrame:
    """Join :func:`robust_baselines` to each row, defaulting to the global baseline of ``fallback``."""
    median, iqr = (
        (None, None) if fallback is None else compute_global_baseline(fallback)
    )
    return with_columns(
        lookup(df, baselines, keys),
        baseline_source="IF(baseline_median IS NULL, 'global', 'peer')",
        baseline_median=f"coalesce(baseline_median, {double(median)})",
        baseline_iqr=f"coalesce(baseline_iqr, {double(iqr)})",
    )


def borderline_price(factor: float) -> str:
    """Return SQL for the item price at a unit price ``factor`` IQRs below the baseline median, floored at 0."""
    unit_price = f"baseline_median - {double(factor)} * baseline_iqr"
    return f"net_mass * IF({unit_price} < 0, 0D, {unit_price})"
