"""Exact average ranks and the normalisations built on them.

``rank() OVER (ORDER BY x)`` would move the table to a single partition. Instead, a histogram splits
each column into balanced value ranges and gives each range's offset, so ranges are ranked independently.
A heavily repeated value gets its own range, and its rank is derived from the counts alone.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from dutylens.functions.numbers import finite_or_null, finite_or_zero
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    double_array_literal,
    quoted,
    records,
    text,
)
from dutylens.limits import get_group_limit, get_shuffle_partitions
from dutylens.operators.histograms import (
    Histogram,
    grid_histograms,
    refine_histograms,
    with_bucket_index,
)
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_running_totals
from dutylens.workspace import MaterializedTable, snapshot

# Use several ranges per task to reduce skew from hash partitioning.
_RANGES_PER_TASK = 8

# Min-max scaling treats a column as constant if its min and max are within these tolerances.
_ABSOLUTE_TOLERANCE = 1e-8
_RELATIVE_TOLERANCE = 1e-5


def rank_column(column: str) -> str:
    """Return the name of the column that holds the average rank of ``column``."""
    return f"{column}_rank"


def with_ranks(
    df: DataFrame,
    columns: Sequence[str],
    few_values: Collection[str] = (),
    by: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, int]]:
    """Add each column's 1-based rank with ties averaged, and also return its non-null count.

    Ranks are computed over the whole table, or within the groups of ``by``. The columns must be
    finite or NULL; NULL gets no rank. Columns in ``few_values`` are known to have low cardinality
    and are ranked without a shuffle.
    """
    ranges = _build_balanced_ranges(df, columns, few_values)
    offsets = _compute_range_offsets(df, ranges, by) if by else None
    # Tied rows can bypass a shuffle through a separate scan, which is cheap only before the first shuffle.
    ordered_columns = sorted(
        columns,
        key=lambda name: (ranges[name].tied.all(), -_tied_fraction(ranges[name])),
    )
    ranked_df = df
    for step, name in enumerate(ordered_columns):
        ranked_df = _with_range_offset(ranked_df, name, ranges[name], by, offsets)
        if not ranges[name].tied.all():
            skip_ties = step == 0 and _tied_fraction(ranges[name]) > 0.5
            ranked_df = _rank_within_ranges(
                ranked_df, name, ranges[name], by, skip_ties
            )
        ranked_df = ranked_df.drop("_range")
    totals = {name: histogram.total for name, histogram in ranges.items()}
    return (
        ranked_df.selectExpr(*map(quoted, [*df.columns, *map(rank_column, columns)])),
        totals,
    )


def _build_balanced_ranges(
    df: DataFrame, columns: Sequence[str], few_values: Collection[str]
) -> dict[str, Histogram]:
    """Split each column into ranges that hold either one distinct value or a fraction of a task's rows."""
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df)
    limit = get_group_limit(df)
    histograms = refine_histograms(
        df,
        grid_histograms(df, columns, few_values),
        lambda _, histogram: histogram.count > max(limit, histogram.total / num_ranges),
    )
    return {
        name: (
            hist
            if hist.tied.all()
            else hist.coarsened(max(limit / _RANGES_PER_TASK, hist.total / num_ranges))
        )
        for name, hist in histograms.items()
    }


def _tied_fraction(histogram: Histogram) -> float:
    return histogram.count[histogram.tied].sum() / max(1, histogram.total)


def _is_tied(ranges: Histogram, index_column: str) -> str:
    return f"coalesce(get({double_array_literal(ranges.tied)}, {index_column}), 1) = 1"


def _compute_range_offsets(
    df: DataFrame, ranges: Mapping[str, Histogram], by: Sequence[str]
) -> MaterializedTable:
    """Compute an offset per group, column and range: the final rank if tied, else the number of preceding rows."""
    index_columns = {name: f"_range_{index}" for index, name in enumerate(ranges)}
    for name, index_column in index_columns.items():
        df = with_bucket_index(df, quoted(name), ranges[name].low[1:], index_column)
    unpivot_expr = records(
        {
            "_column": text(name),
            "_range": index_column,
            "_tied": _is_tied(ranges[name], index_column),
        }
        for name, index_column in index_columns.items()
    )
    sizes_df = aggregate(
        df.selectExpr("*", unpivot_expr),
        [*by, "_column", "_range", "_tied"],
        _size="count(_range)",
    )
    preceding_count = f"sum(_size) OVER (PARTITION BY {', '.join(map(quoted, by))}, _column ORDER BY _range) - _size"
    return snapshot(
        with_columns(
            sizes_df.filter("_size > 0"),
            _start=f"{preceding_count} + IF(_tied, (_size + 1) / 2D, 0D)",
        )
    )


def _with_range_offset(
    df: DataFrame,
    name: str,
    ranges: Histogram,
    by: Sequence[str],
    offsets: MaterializedTable | None,
) -> DataFrame:
    """Add each row's range index and initial rank: the final rank if tied, else the number of rows in earlier ranges."""
    bucketed_df = with_bucket_index(df, quoted(name), ranges.low[1:], "_range")
    rank_col = rank_column(name)
    if offsets is None:
        global_offsets = ranges.below + np.where(ranges.tied, (ranges.count + 1) / 2, 0)
        return with_columns(
            bucketed_df,
            **{rank_col: f"get({double_array_literal(global_offsets)}, _range)"},
        )
    column_offsets_df = (
        offsets.df.filter(f"_column = {text(name)}")
        .drop("_column", "_tied")
        .withColumnRenamed("_start", rank_col)
    )
    return lookup(
        bucketed_df,
        offsets.narrowed(column_offsets_df),
        [*by, "_range"],
        weight="_size",
    ).drop("_size")


def _rank_within_ranges(
    df: DataFrame, name: str, ranges: Histogram, by: Sequence[str], skip_ties: bool
) -> DataFrame:
    is_tied = _is_tied(ranges, "_range")
    rank_col = rank_column(name)
    if skip_ties:
        salted_df = with_columns(df.filter(f"NOT {is_tied}"), _piece="0")
    else:
        salted_df = with_columns(df, _piece=f"IF({is_tied}, spark_partition_id(), 0)")
    if not by:
        # The window's sort compares whole rows. Radix-sort by value first so that its input is already ordered.
        salted_df = salted_df.repartition("_range", "_piece").sortWithinPartitions(
            quoted(name)
        )
    window = f"OVER (PARTITION BY {', '.join([*map(quoted, by), '_range', '_piece'])} ORDER BY {quoted(name)})"
    local_rank = f"IF({is_tied}, 0D, (rank() {window} + count(*) {window}) / 2D)"
    ranked_df = with_columns(
        salted_df, **{rank_col: f"{quoted(rank_col)} + {local_rank}"}
    ).drop("_piece")
    return ranked_df.union(df.filter(is_tied)) if skip_ties else ranked_df


def build_rank_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``signal`` and distinct ``value``, with its count (``ties``) and cumulative count (``up_to``)."""
    values_df = df.selectExpr(
        records(
            {"signal": text(name), "value": f"{quoted(name)} + 0D"} for name in columns
        )
    )
    counts_df = aggregate(
        values_df.filter("value IS NOT NULL"), ["signal", "value"], ties="count(*)"
    )
    return with_running_totals(counts_df, ["signal"], ["value"], up_to="ties")


def with_percentile_ranks(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Add percentile ranks (average rank / value count). ``outputs`` maps output names to source columns.

    Results lie in (0, 1]. NULL, NaN and infinite values are not counted and get 0.
    """
    source_exprs = {
        name: finite_or_null(f"double({quoted(source)})")
        for name, source in outputs.items()
    }
    ranked_df, totals = with_ranks(with_columns(df, **source_exprs), list(outputs))
    percentiles = {
        name: f"coalesce(try_divide({quoted(rank_column(name))}, {totals[name]}D), 0D)"
        for name in outputs
    }
    return with_columns(ranked_df, **percentiles).drop(*map(rank_column, outputs))


def with_minmax_scale(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``column`` scaled to [0, 1]. Missing values count as 0; a constant column gives 0."""
    value = finite_or_zero(f"double({quoted(column)})")
    low, high = df.selectExpr(f"min({value})", f"max({value})").first()
    if low is None or high - low <= _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * abs(
        low
    ):
        return with_columns(df, **{name: "0D"})
    scale_factor = 0.5 if math.isinf(high - low) else 1.0
    low = low * scale_factor
    high = high * scale_factor
    scaled_expr = (
        f"({value} * {double(scale_factor)} - {double(low)}) / {double(high - low)}"
    )
    return with_columns(df, **{name: scaled_expr})
