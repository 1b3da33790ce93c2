"""Exact top-k selection where k grows with the table.

``orderBy(...).limit(k)`` collects k rows in one task. Instead, the k-th score is found from
histograms, and top-k membership becomes a filter condition on a row's score and id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutylens.functions.numbers import finite_or_null
from dutylens.functions.sql import aggregate, with_columns, double, alias_exprs, quoted
from dutylens.limits import get_group_limit
from dutylens.operators.histograms import (
    OrderStatistic,
    clamp_to_finite,
    grid_histograms,
    compute_order_statistics,
)
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_row_number
from dutylens.operators.quantiles import compute_group_quantiles
from dutylens.workspace import snapshot


def top_count(row_count: int, fraction: float | Fraction) -> int:
    """Return the number of rows in the top ``fraction``, rounded up and at least one unless there are no rows.

    A float is multiplied in double precision, so 0.07 of 100 rows gives 8. A ``Fraction`` is exact.
    """
    return min(row_count, max(1, math.ceil(row_count * fraction)))


def top_count_expr(row_count: str, fraction: float | Fraction) -> str:
    """Return the SQL equivalent of :func:`top_count`."""
    if isinstance(fraction, Fraction):
        rounded_up = f"({row_count} * {fraction.numerator}L + {fraction.denominator - 1}) DIV {fraction.denominator}"
    else:
        rounded_up = f"ceil({row_count} * {double(fraction)})"
    return f"least({row_count}, greatest(1, {rounded_up}))"


def build_top_k_conditions(
    df: DataFrame,
    score_columns: Sequence[str],
    get_k_values: Callable[[int], Sequence[int]],
    ids: Sequence[str],
) -> dict[str, list[Column]]:
    """For each score column, return one condition per k that matches exactly its top k rows.

    ``get_k_values`` maps the row count to the requested values of k. Ties are broken by ascending
    id, and missing scores sort last. All cutoffs are computed in the same few passes.
    """
    score_exprs = {
        f"_score_{index}": clamp_to_finite(f"double({quoted(s)})")
        for index, s in enumerate(score_columns)
    }
    scores_df = df.selectExpr(*map(quoted, ids), *alias_exprs(score_exprs))
    histograms = grid_histograms(scores_df, list(score_exprs))
    row_count = histograms["_score_0"].total
    k_values = get_k_values(row_count)
    nontrivial_ks = {k for k in k_values if 0 < k < row_count}
    order_stats = compute_order_statistics(
        scores_df,
        histograms,
        {key: [row_count - k for k in nontrivial_ks] for key in score_exprs},
    )
    cutoffs = {
        (key, k): order_stats[key, row_count - k]
        for key in score_exprs
        for k in nontrivial_ks
    }
    tie_break_ids = _find_tie_break_ids(scores_df, ids, cutoffs, row_count)

    def build_condition(key: str, k: int) -> Column:
        if k not in nontrivial_ks:
            return F.lit(k > 0)
        threshold = double(cutoffs[key, k].value)
        if (key, k) not in tie_break_ids:
            return F.expr(f"{score_exprs[key]} >= {threshold}")
        is_selected_tie = F.expr(f"{score_exprs[key]} = {threshold}") & (
            _identity(ids) <= tie_break_ids[key, k]
        )
        return F.expr(f"{score_exprs[key]} > {threshold}") | is_selected_tie

    return {
        column: [build_condition(key, k) for k in k_values]
        for column, key in zip(score_columns, score_exprs)
    }


def _identity(ids: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(map(quoted, ids))})")


def _find_tie_break_ids(
    scores_df: DataFrame,
    ids: Sequence[str],
    cutoffs: dict[tuple[str, int], OrderStatistic],
    row_count: int,
) -> dict[tuple[str, int], Column]:
    """For each cutoff that splits tied scores, return the largest tied id still in the top k."""
    tied_cutoffs = [
        (key, k, cutoff)
        for (key, k), cutoff in cutoffs.items()
        if row_count - cutoff.below > k
    ]
    if not tied_cutoffs:
        return {}
    tie_limit_exprs = ", ".join(
        f"IF({key} = {double(cutoff.value)}, {k - (row_count - cutoff.below - cutoff.ties)}L, NULL)"
        for key, k, cutoff in tied_cutoffs
    )
    tied_df = scores_df.selectExpr(
        *map(quoted, ids), f"posexplode(array({tie_limit_exprs})) AS (_cut, _admitted)"
    )
    tied_df = tied_df.filter("_admitted IS NOT NULL")
    order_by = [quoted(name) for name in ids]
    if max(cutoff.ties for _, _, cutoff in tied_cutoffs) <= get_group_limit(scores_df):
        window = f"PARTITION BY _cut ORDER BY {', '.join(order_by)}"
        numbered_df = with_columns(tied_df, _position=f"row_number() OVER ({window})")
    else:
        numbered_df = with_row_number(tied_df, ["_cut"], order_by, "_position")
    id_types = {name: scores_df.schema[name].dataType for name in ids}
    return {
        tied_cutoffs[row["_cut"]][:2]: F.struct(
            *(
                F.lit(row[name]).cast(dtype).alias(name)
                for name, dtype in id_types.items()
            )
        )
        for row in numbered_df.filter("_position = _admitted").collect()
    }


def flag_top_fraction(
    df: DataFrame,
    score_column: str,
    fraction: float,
    ids: Sequence[str],
    name: str = "flag",
) -> DataFrame:
    """Add a boolean column that is true for exactly the top ``fraction`` of rows by ``score_column``."""
    conditions = build_top_k_conditions(
        df, [score_column], lambda row_count: [top_count(row_count, fraction)], ids
    )
    return df.withColumn(name, conditions[score_column][0])


def top_fraction_per_group(
    df: DataFrame,
    by: Sequence[str],
    score_column: str,
    fraction: float,
    ids: Sequence[str],
) -> DataFrame:
    """Return each group's top ``fraction`` of rows by ``score_column``, with a 1-based ``position`` column."""
    group_sizes = snapshot(aggregate(df, by, _size="count(*)"), largest="max(_size)")
    scores_df = with_columns(
        df, _score=clamp_to_finite(f"double({quoted(score_column)})")
    )
    if (group_sizes.metrics["largest"] or 0) <= get_group_limit(df):
        window = f"PARTITION BY {', '.join(map(quoted, by))} ORDER BY _score DESC, {', '.join(map(quoted, ids))}"
        numbered_df = with_columns(
            scores_df, position=f"bigint(row_number() OVER ({window}))"
        )
    else:
        # The (1 - 2 * fraction) quantile is a lower bound on the cutoff for any group size, so only
        # rows at or above it need sorting.
        lower_bounds_df = compute_group_quantiles(
            scores_df,
            by,
            "_score",
            {"_floor": max(0.0, 1 - 2 * fraction)},
            _rows="count(*)",
        )
        candidates_df = lookup(
            scores_df, snapshot(lower_bounds_df), by, weight="_rows"
        ).filter(f"coalesce(_score >= {finite_or_null('_floor')}, true)")
        numbered_df = with_row_number(
            candidates_df.drop("_floor", "_rows"),
            by,
            [F.desc("_score"), *map(quoted, ids)],
        )
    joined_df = lookup(numbered_df, group_sizes, by, "inner", weight="_size")
    return joined_df.filter(f"position <= {top_count_expr('_size', fraction)}").drop(
        "_size", "_score"
    )
