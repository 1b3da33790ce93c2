"""Exact table-wide histograms and the order statistics derived from them.

Each bin stores the count, min and max of its values. One map-side aggregation builds a histogram
on a logarithmic grid, and bins that are too large for the caller's purpose are subdivided in
further passes. No input rows are shuffled or sorted, so a heavily skewed value, even one that
makes up a third of the table, costs no more than any other.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    double_array_literal,
    quoted,
    records,
)
from dutylens.limits import get_group_limit

# Bins per factor of e. The log magnitude of every nonzero finite double exceeds -_LOG_OFFSET, so the
# grid has fewer than 200,000 bins, of which real data fills about a thousand.
_GRID_RESOLUTION = 64
_LOG_OFFSET = 750

# Budget of new bins per column and pass, and the minimum number of sub-bins per subdivided bin.
_NEW_BIN_BUDGET = 4096
_MIN_SUB_BINS = 8

# Up to this many edges, the binary search is inlined as nested IFs, which is quicker to set up than a Bucketizer.
_MAX_INLINE_EDGES = 128


@dataclass(frozen=True)
class Histogram:
    """Disjoint, ascending, non-empty bins of one column's non-null values."""

    low: np.ndarray
    high: np.ndarray
    count: np.ndarray

    @property
    def total(self) -> int:
        """Total number of values."""
        return int(self.count.sum())

    @property
    def below(self) -> np.ndarray:
        """Cumulative count of values before each bin."""
        return np.cumsum(self.count) - self.count

    @property
    def tied(self) -> np.ndarray:
        """Whether each bin holds a single distinct value."""
        return self.low == self.high

    def cell_at(self, position: int) -> int:
        """Return the index of the bin containing a zero-based position of the sorted column."""
        return int(np.searchsorted(self.below, position, side="right")) - 1

    def select(self, indexer: np.ndarray) -> Histogram:
        """Return the bins selected by a boolean mask or by ascending indexes."""
        return Histogram(self.low[indexer], self.high[indexer], self.count[indexer])

    def union(self, other: Histogram) -> Histogram:
        """Combine these bins with those of ``other``, which must not overlap them."""
        combined = Histogram(*map(np.append, astuple(self), astuple(other)))
        return combined.select(np.argsort(combined.low))

    def coarsened(self, target_size: float) -> Histogram:
        """Merge adjacent bins into bins of about ``target_size`` values. Larger bins are not merged."""
        if not self.total:
            return self
        is_large = self.count >= target_size
        starts = np.flatnonzero(
            is_large | (np.diff(self.below // target_size, prepend=-1) > 0)
        )
        high = np.maximum.reduceat(self.high, starts)
        return Histogram(self.low[starts], high, np.add.reduceat(self.count, starts))


class OrderStatistic(NamedTuple):
    """A column value, with the counts of smaller and of equal values."""

    value: float
    below: int
    ties: int


def log_bin_expr(value: str, resolution: int = _GRID_RESOLUTION) -> str:
    """Return SQL for a value's bin on the logarithmic grid, which is non-decreasing in the value."""
    level = f"rint((ln(abs({value})) + {_LOG_OFFSET}) * {resolution})"
    return f"IF({value} = 0, 0D, signum({value}) * {level})"


def linear_bin_expr(value: str, low: str, high: str, num_bins: str) -> str:
    """Return SQL for a value's equal-width sub-bin. ``high`` gets its own, so a split always shrinks the bin."""
    return f"floor(try_divide({value} - {low}, {high} - {low}) * {num_bins})"


def with_bucket_index(
    df: DataFrame, value: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of ``edges`` (ascending and finite) that are at most ``value``."""

    def build_search_expr(first: int, last: int) -> str:
        if first == last:
            return str(first)
        middle = (first + last) // 2
        branches = (
            f"{build_search_expr(first, middle)}, {build_search_expr(middle + 1, last)}"
        )
        return f"IF({value} < {double(edges[middle])}, {branches})"

    if len(edges) <= _MAX_INLINE_EDGES:
        return with_columns(
            df,
            **{
                output_col: f"IF({value} IS NULL, NULL, {build_search_expr(0, len(edges))})"
            },
        )
    bucketizer = Bucketizer(
        splits=[-np.inf, *(float(edge) + 0.0 for edge in edges), np.inf],
        inputCol="_searched",
        outputCol="_found",
        handleInvalid="keep",
    )
    bucketed = bucketizer.transform(with_columns(df, _searched=f"{value} + 0D"))
    return with_columns(bucketed, **{output_col: "int(_found)"}).drop(
        "_searched", "_found"
    )


def grid_histograms(
    df: DataFrame,
    columns: Sequence[str],
    few_values: Collection[str] = (),
    resolution: int = _GRID_RESOLUTION,
    weight: str | None = None,
) -> dict[str, Histogram]:
    """Build histograms in one pass for columns whose values are finite or null.

    ``few_values`` lists low-cardinality columns, which get one bin per distinct value.
    ``weight`` is an optional integer SQL expression for how many times each row counts.
    """
    bin_exprs = {
        name: (
            quoted(name)
            if name in few_values
            else log_bin_expr(quoted(name), resolution)
        )
        for name in columns
    }
    return _build_histograms(df, bin_exprs, weight)


def refine_histograms(
    df: DataFrame,
    histograms: Mapping[str, Histogram],
    should_split: Callable[[str, Histogram], np.ndarray],
    weight: str | None = None,
) -> dict[str, Histogram]:
    """Subdivide the bins flagged by ``should_split`` until each is unflagged or holds one distinct value."""
    histograms = dict(histograms)
    while True:
        binned, bin_cols = df, {}
        for name, histogram in histograms.items():
            split_mask = should_split(name, histogram) & ~histogram.tied
            if split_mask.any():
                bin_cols[name] = f"_cell_{len(bin_cols)}"
                binned = _with_sub_bin(
                    binned, quoted(name), histogram.select(split_mask), bin_cols[name]
                )
                histograms[name] = histogram.select(~split_mask)
        if not bin_cols:
            return histograms
        for name, sub_bins in _build_histograms(binned, bin_cols, weight).items():
            histograms[name] = histograms[name].union(sub_bins)


def compute_order_statistics(
    df: DataFrame,
    histograms: Mapping[str, Histogram],
    positions: Mapping[str, Collection[int]],
    weight: str | None = None,
) -> dict[tuple[str, int], OrderStatistic]:
    """Return the exact values at zero-based ``positions`` of sorted columns, keyed by column and position.

    With a ``weight``, values are never collected: the bins are subdivided down to a single distinct value.
    """
    max_bin_size = 0 if weight else get_group_limit(df)

    def should_split(name: str, histogram: Histogram) -> np.ndarray:
        target_bins = [histogram.cell_at(position) for position in positions[name]]
        return np.isin(np.arange(len(histogram.count)), target_bins) & (
            histogram.count > max_bin_size
        )

    histograms = refine_histograms(
        df, {name: histograms[name] for name in positions}, should_split, weight
    )
    results, pending_exprs = {}, {}
    for name, histogram in histograms.items():
        for position in positions[name]:
            bin_index = histogram.cell_at(position)
            if histogram.tied[bin_index]:
                results[name, position] = OrderStatistic(
                    float(histogram.low[bin_index]),
                    int(histogram.below[bin_index]),
                    int(histogram.count[bin_index]),
                )
            else:
                pending_exprs[name, position] = _order_statistic_expr(
                    quoted(name), histogram, bin_index, position
                )
    if pending_exprs:
        row = df.selectExpr(*pending_exprs.values()).first()
        results.update(
            {key: OrderStatistic(*fields) for key, fields in zip(pending_exprs, row)}
        )
    return results


def clamp_to_finite(value: str) -> str:
    """Return SQL for a finite sort key that orders like the value, with NULL and NaN sorting lowest."""
    max_double = sys.float_info.max
    clamped = f"least(greatest({value}, {double(np.nextafter(-max_double, 0))}), {double(max_double)})"
    return f"IF({value} < double('nan'), {clamped}, {double(-max_double)})"


def _order_statistic_expr(
    column: str, histogram: Histogram, bin_index: int, position: int
) -> str:
    """Return a SQL aggregate that sorts one bin, known to be within the group limit, and selects ``position``."""
    in_bin = f"{column} BETWEEN {double(histogram.low[bin_index])} AND {double(histogram.high[bin_index])}"
    below = int(histogram.below[bin_index])
    value = f"sorted[{position - below}]"
    return f"""transform(
        array(sort_array(collect_list(double({column})) FILTER (WHERE {in_bin}))),
        sorted -> struct(
            {value},
            {below}L + size(filter(sorted, other -> other < {value})),
            size(filter(sorted, other -> other = {value}))))[0]"""


def _with_sub_bin(
    df: DataFrame, value: str, bins: Histogram, output_col: str
) -> DataFrame:
    """Add the index of the value's equal-width sub-bin of ``bins``, or NULL if it is outside them."""
    num_sub_bins = max(_MIN_SUB_BINS, _NEW_BIN_BUDGET // len(bins.count))
    low, high = (
        f"get({double_array_literal(bounds)}, {output_col})"
        for bounds in (bins.low, bins.high)
    )
    sub_bin_expr = f"{output_col} * {num_sub_bins + 1}L + {linear_bin_expr(value, low, high, str(num_sub_bins))}"
    bucketed = with_bucket_index(df, value, bins.low[1:], output_col)
    return with_columns(
        bucketed,
        **{
            output_col: f"IF({value} >= {low} AND {value} <= {high}, {sub_bin_expr}, NULL)"
        },
    )


def _build_histograms(
    df: DataFrame, bin_exprs: Mapping[str, str], weight: str | None
) -> dict[str, Histogram]:
    unpivoted = df.selectExpr(
        f"{weight or 1} AS weight",
        records(
            {
                "source": str(index),
                "cell": f"double({bin_expr})",
                "value": f"{quoted(name)} + 0D",
            }
            for index, (name, bin_expr) in enumerate(bin_exprs.items())
        ),
    )
    bin_stats = aggregate(
        unpivoted.filter("cell IS NOT NULL"),
        ["source", "cell"],
        low="min(value)",
        high="max(value)",
        size="sum(weight)" if weight else "count(*)",
    )
    source, _, *stat_arrays = (
        column.to_numpy() for column in bin_stats.toArrow().sort_by("low")
    )
    return {
        name: Histogram(*stat_arrays).select(source == index)
        for index, name in enumerate(bin_exprs)
    }
