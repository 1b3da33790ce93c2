"""Exact, linearly interpolated quantiles, for a whole table and for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task. This module does so only for groups
whose count is within the group limit. For larger groups, histograms first narrow each target
position to a small value range (a bracket), and only the values in that range are collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from dutylens.functions.sql import aggregate, with_columns, double, alias_exprs, quoted
from dutylens.limits import get_group_limit
from dutylens.operators.histograms import (
    Histogram,
    log_bin_expr,
    grid_histograms,
    linear_bin_expr,
    compute_order_statistics,
)
from dutylens.operators.joins import ONE_ROW_PER_KEY, lookup
from dutylens.workspace import MaterializedTable, measure, snapshot

_BRACKET_PARTS = 1024


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    histograms: Mapping[str, Histogram] | None = None,
    weight: str | None = None,
) -> dict[str, list[float]]:
    """Return each column's quantiles, using ``weight`` as a frequency weight. Columns with no values are omitted."""
    histograms = histograms or grid_histograms(df, columns, weight=weight)
    fractional_positions = {
        name: [
            probability * (histograms[name].total - 1) for probability in probabilities
        ]
        for name in columns
        if histograms[name].total
    }
    positions = {
        name: {
            round_fn(position)
            for position in targets
            for round_fn in (math.floor, math.ceil)
        }
        for name, targets in fractional_positions.items()
    }
    order_stats = compute_order_statistics(df, histograms, positions, weight)

    def interpolate(name: str, position: float) -> float:
        lower = order_stats[name, math.floor(position)].value
        upper = order_stats[name, math.ceil(position)].value
        fraction = position % 1
        if math.isinf(upper - lower):
            return lower * (1 - fraction) + upper * fraction
        return lower + (upper - lower) * fraction

    return {
        name: [interpolate(name, position) for position in fractional_positions[name]]
        for name in fractional_positions
    }


def compute_medians(
    df: DataFrame,
    columns: Sequence[str],
    histograms: Mapping[str, Histogram] | None = None,
    weight: str | None = None,
) -> dict[str, float]:
    """Return each column's median. Columns with no values are omitted."""
    quantiles = compute_quantiles(df, columns, [0.5], histograms, weight)
    return {name: median for name, (median,) in quantiles.items()}


def compute_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    **aggregates: str,
) -> DataFrame:
    """Return one row per group with the extra SQL ``aggregates``, followed by the named quantiles of ``value``.

    NULL keys form groups. NULL values are ignored, and a group without values has NULL quantiles.
    """
    column = quoted(value)
    fractional_positions = {
        name: f"({double(p)} * (_size - 1))" for name, p in probabilities.items()
    }
    positions = {
        f"_{fn}_{name}": f"{fn}({pos})"
        for name, pos in fractional_positions.items()
        for fn in ("floor", "ceil")
    }
    value_exprs = {
        slot: f"get(_sorted, int({position}))" for slot, position in positions.items()
    }

    # Compute the other aggregates separately from collect_list, which would slow them down.
    key_hash = _digest(rows, keys)
    output_columns = map(quoted, [*keys, *aggregates])
    stats_df = with_columns(
        aggregate(rows, keys, **aggregates, _size=f"count({column})"), _digest=key_hash
    )
    summary = snapshot(
        stats_df, largest="max(_size)", digests="count(DISTINCT _digest)"
    )
    # collect_list sorts rows by group. Use the hash if it has no collisions, as Spark radix-sorts a single numeric key.
    if summary.metrics["digests"] == summary.rows:
        rows = with_columns(rows, _digest=key_hash)
        keys = ["_digest"]
    values = rows.selectExpr(*map(quoted, keys), f"{column} AS _value")
    limit = get_group_limit(rows)
    if (summary.metrics["largest"] or 0) <= limit:
        grouped_df = _gather(values, keys)
    else:
        large_groups = measure(
            summary.df.filter(f"_size > {limit}").selectExpr(
                *map(quoted, keys), "_size"
            )
        )
        brackets = _narrow_brackets(values, keys, positions, large_groups)
        unresolved_conditions = (
            f"({_in_bracket_expr(slot)} AND {slot}.low < {slot}.high)"
            for slot in positions
        )
        candidates_df = lookup(values, brackets, keys, weight="_size").filter(
            " OR ".join(["_size IS NULL", *unresolved_conditions])
        )
        # Add a NULL-valued row per large group so that groups whose brackets are all resolved are not dropped.
        collected_df = _gather(
            candidates_df.unionByName(large_groups.df, allowMissingColumns=True), keys
        )
        grouped_df = lookup(collected_df, brackets, keys, weight=ONE_ROW_PER_KEY).drop(
            "_size"
        )
        value_exprs = {
            slot: f"""CASE WHEN {slot} IS NULL THEN {value_expr}
                WHEN {slot}.low = {slot}.high THEN {slot}.low
                ELSE get(_sorted, int(array_position(_sorted, {slot}.low) - 1 + {slot}.skip)) END"""
            for slot, value_expr in value_exprs.items()
        }

    grouped_df = lookup(grouped_df, summary, keys, "inner", weight=ONE_ROW_PER_KEY)
    quantile_exprs = {
        name: f"_floor_{name} + (_ceil_{name} - _floor_{name}) * ({position} % 1)"
        for name, position in fractional_positions.items()
    }
    return with_columns(grouped_df, **value_exprs).selectExpr(
        *output_columns, *alias_exprs(quantile_exprs)
    )


def _digest(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the group keys. It is NULL for types whose equal values may differ in their bytes."""
    key_types = [field.dataType for field in rows.select(*map(quoted, keys)).schema]
    if not all(
        isinstance(dtype, IntegralType) or dtype == StringType() for dtype in key_types
    ):
        return "bigint(NULL)"
    return (
        f"xxhash64({', '.join(f'{key}, isnull({key})' for key in map(quoted, keys))})"
    )


def _gather(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(values, keys, _sorted="sort_array(collect_list(_value))")


def _in_bracket_expr(slot: str) -> str:
    return f"_value >= {slot}.low AND _value <= {slot}.high"


def _narrow_brackets(
    values: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, str],
    large_groups: MaterializedTable,
) -> MaterializedTable:
    """Narrow the bracket of each large group and position until it holds one distinct value or fits the group limit."""
    members = lookup(values, large_groups, keys, "inner", weight="_size")
    brackets = _locate_quantile_bins(
        with_columns(members, _zone="0", _cell=log_bin_expr("_value")), keys, positions
    )

    # Values outside all brackets only need counting, so each gap between brackets is a single bin.
    zone_expr = " + ".join(
        f"int(_value >= {s}.low) + int(_value > {s}.high)" for s in positions
    )
    bin_cases = " ".join(
        f"WHEN {_in_bracket_expr(slot)} "
        f"THEN {linear_bin_expr('_value', f'{slot}.low', f'{slot}.high', str(_BRACKET_PARTS))}"
        for slot in positions
    )
    while brackets.metrics["widest"] > get_group_limit(values):
        members = lookup(values, brackets, keys, "inner", weight="_size")
        brackets = _locate_quantile_bins(
            with_columns(members, _zone=zone_expr, _cell=f"CASE {bin_cases} END"),
            keys,
            positions,
        )
    return brackets


def _locate_quantile_bins(
    members: DataFrame, keys: Sequence[str], positions: Mapping[str, str]
) -> MaterializedTable:
    """Build a histogram per group and return the bin that contains each position."""
    bins_df = aggregate(
        members,
        [*keys, "_size", "_zone", "_cell"],
        _low="min(_value)",
        _high="max(_value)",
        _count="count(_value)",
    )
    window = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY _low"
    bins_df = with_columns(bins_df, _below=f"sum(_count) OVER ({window}) - _count")
    bracket_exprs = {
        slot: f"""max(struct(
                _low AS low, _high AS high, {position} - _below AS skip,
                IF(_low = _high, 0, _count) AS width))
            FILTER (WHERE {position} >= _below AND {position} < _below + _count)"""
        for slot, position in positions.items()
    }
    max_width_expr = (
        f"max(greatest({', '.join(f'{slot}.width' for slot in positions)}))"
    )
    return snapshot(
        aggregate(bins_df, [*keys, "_size"], **bracket_exprs), widest=max_width_expr
    )
