"""Alternative peer baselines: hierarchical fallback, trailing windows and leave-one-out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.dates import parse_date, format_month, month_index
from dutylens.functions.numbers import settled
from dutylens.functions.signals import MIN_STDDEV, rarity_score, z_score
from dutylens.functions.sql import (
    aggregate,
    add_pushdown_barrier,
    with_columns,
    double,
    quoted,
    records,
    text,
)
from dutylens.operators.joins import lookup
from dutylens.operators.peers import (
    MOMENTS,
    QUARTILES,
    join_peer_stats,
    gaussian_gate_aggregates,
    materialize_peer_stats,
)
from dutylens.operators.quantiles import compute_group_quantiles
from dutylens.operators.signals import with_iqr_score
from dutylens.workspace import snapshot

Groupings = Mapping[str, Sequence[str]]

# Grouping levels of the product nomenclature, from finest to coarsest.
PEER_HIERARCHY: Groupings = {
    "peer": ("product_code", "origin"),
    "product": ("product_code",),
    "heading": ("left(product_code, 4)",),
    "chapter": ("left(product_code, 2)",),
    "all": (),
}
CANDIDATE_KEYS: Groupings = {
    "product_origin_transport": ("product_code", "origin", "transport_mode"),
    "product_origin": PEER_HIERARCHY["peer"],
    "product": PEER_HIERARCHY["product"],
    "heading": PEER_HIERARCHY["heading"],
    "chapter": PEER_HIERARCHY["chapter"],
}


def _explode_groupings(
    df: DataFrame, groupings: Groupings
) -> tuple[DataFrame, list[str]]:
    """Explode each row into one row per grouping, and return the result with its group key columns."""
    key_cols = [f"_part_{index}" for index in range(max(map(len, groupings.values())))]
    explode_expr = records(
        {
            "_grouping": str(index),
            **dict.fromkeys(key_cols, "''"),
            **dict(zip(key_cols, key_exprs)),
        }
        for index, key_exprs in enumerate(groupings.values())
    )
    return df.selectExpr("*", explode_expr), ["_grouping", *key_cols]


def _grouping_name_expr(groupings: Groupings) -> str:
    return f"array({', '.join(map(text, groupings))})[_grouping]"


def score_with_group_fallback(
    priced_df: DataFrame, min_rows: int = 3, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each row at the finest level of :data:`PEER_HIERARCHY` with at least ``min_rows`` peers.

    Levels are selected by group size alone, so quartiles are computed only for the selected groups.
    """
    keys = list(PEER_HIERARCHY["peer"])
    key_counts_df = snapshot(aggregate(priced_df, keys, _rows="count(*)")).df
    memberships_df, group_cols = _explode_groupings(key_counts_df, PEER_HIERARCHY)
    group_sizes = snapshot(
        aggregate(
            memberships_df, group_cols, _members="count(*)", peer_count="sum(_rows)"
        )
    )
    eligible_df = lookup(
        memberships_df, group_sizes, group_cols, weight="_members"
    ).filter(f"peer_count >= {int(min_rows)} OR _grouping = {len(PEER_HIERARCHY) - 1}")
    finest_level_expr = f"min(struct({', '.join(group_cols)}, peer_count))"
    assignments_df = aggregate(eligible_df, [*keys, "_rows"], _choice=finest_level_expr)
    assignments_df = snapshot(assignments_df.select(*keys, "_rows", "_choice.*")).df

    selected_groups = snapshot(
        assignments_df.select(*group_cols, "peer_count").distinct()
    )
    members_df = lookup(
        _explode_groupings(priced_df, PEER_HIERARCHY)[0],
        selected_groups,
        group_cols,
        "semi",
        "peer_count",
    )
    quartiles = snapshot(
        compute_group_quantiles(members_df, group_cols, "price_per_kg", QUARTILES)
    )
    baselines_df = with_columns(
        lookup(assignments_df, quartiles, group_cols),
        peer_level=_grouping_name_expr(PEER_HIERARCHY),
    )
    joined_df = lookup(
        priced_df, snapshot(baselines_df.drop(*group_cols)), keys, weight="_rows"
    )
    return with_iqr_score(joined_df.drop("_rows"), settings)


def add_leave_one_out_z_score(
    priced_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add a leave-one-out z-score by subtracting each row's contribution from its group's moments."""
    keys = settings.peer_keys
    moments_df = aggregate(
        priced_df, keys, **{f"_{name}": MOMENTS[name] for name in ("n", "mean", "m2")}
    )
    df = lookup(priced_df, snapshot(moments_df), keys, weight="_n")
    df = with_columns(df, other_count="_n - 1", _own="log_price_per_kg - _mean")
    remaining_m2 = "greatest(0D, _m2 - _own * _own * _n / other_count)"
    df = with_columns(
        df,
        _mean="_mean - try_divide(_own, other_count)",
        _deviation=f"IF(other_count > 1, sqrt({remaining_m2} / (other_count - 1)), 0D)",
    )
    z_score_expr = z_score(mean="_mean", deviation="_deviation")
    return with_columns(
        df,
        other_mean_log_price=settled("_mean"),
        z_score=f"IF(_deviation < {double(MIN_STDDEV)}, 0D, {settled(z_score_expr)})",
    ).drop("_n", "_mean", "_m2", "_own", "_deviation")


def score_against_prior_months(
    priced_df: DataFrame,
    lookback_months: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each row against its peers from the preceding ``lookback_months`` calendar months."""
    keys = [*settings.peer_keys, "_month"]
    dated_df = add_pushdown_barrier(
        with_columns(priced_df, _day=parse_date()), ["_day"]
    )
    dated_df = with_columns(
        dated_df, _month=month_index("_day"), decl_month=format_month("_day")
    )
    windowed_df = with_columns(
        dated_df.filter("_day IS NOT NULL"),
        _month=f"explode(sequence(_month + 1, _month + {int(lookback_months)}))",
    )
    baselines_df = compute_group_quantiles(
        windowed_df, keys, "price_per_kg", QUARTILES, peer_count="count(*)"
    )
    return with_columns(
        with_iqr_score(lookup(dated_df, snapshot(baselines_df), keys), settings),
        baseline_count="coalesce(peer_count, 0)",
        baseline_median="peer_median_price",
        rarity_score=rarity_score(),
    ).drop("_day", "_month", "peer_count", *QUARTILES)


def compute_monthly_medians(
    priced_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the median unit price and its month-over-month ratio for each group and month."""
    keys = [*settings.peer_keys, "_month"]
    dated_df = add_pushdown_barrier(
        with_columns(priced_df, _month=f"trunc({parse_date()}, 'month')"), ["_month"]
    ).dropna(subset="_month")
    medians_df = compute_group_quantiles(
        dated_df, keys, "price_per_kg", {"median_price": 0.5}, row_count="count(*)"
    )
    window = f"OVER (PARTITION BY {', '.join(map(quoted, settings.peer_keys))} ORDER BY _month)"
    is_consecutive = f"add_months(lag(_month) {window}, 1) = _month"
    lagged_df = with_columns(
        medians_df,
        previous_median=f"IF({is_consecutive}, lag(median_price) {window}, NULL)",
    )
    return lagged_df.selectExpr(
        *map(quoted, settings.peer_keys),
        f"{format_month('_month')} AS decl_month",
        "row_count",
        "median_price",
        "previous_median",
        "try_divide(median_price, previous_median) AS price_ratio",
    )


def compare_groupings(
    priced_df: DataFrame,
    groupings: Groupings = CANDIDATE_KEYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return group, single-row group and outlier counts and the normality check result per grouping."""
    exploded_df, group_cols = _explode_groupings(priced_df, groupings)
    grouping_settings = replace(settings, peer_keys=tuple(group_cols))
    peer_stats = materialize_peer_stats(exploded_df, grouping_settings)
    group_stats_df = aggregate(
        peer_stats.df,
        ["_grouping"],
        single_row_groups="count_if(peer_count = 1)",
        **gaussian_gate_aggregates(settings.gaussian),
    )
    scored_df = with_iqr_score(
        join_peer_stats(exploded_df, peer_stats, grouping_settings), settings
    )
    outlier_counts_df = aggregate(
        scored_df, ["_grouping"], outlier_rows="count_if(iqr_score > 0)"
    )
    grouping_ids_df = priced_df.sparkSession.range(0, len(groupings), 1, 1).selectExpr(
        "int(id) AS _grouping"
    )
    metrics_df = grouping_ids_df.join(group_stats_df, "_grouping", "left").join(
        outlier_counts_df, "_grouping", "left"
    )
    return (
        metrics_df.fillna(0)
        .fillna(False)
        .selectExpr(
            f"{_grouping_name_expr(groupings)} AS peer_keys",
            "group_count",
            "single_row_groups",
            "ok_ratio",
            "gaussian_valid",
            "outlier_rows",
        )
    )
