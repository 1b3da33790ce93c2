"""Iterative per-group estimators that are exact for groups of any size.

An estimator is a small function of a :class:`Distribution`: a group's values as sorted bins. A group
within the group limit has one bin per distinct value and is solved in one pass. A larger group starts
from a coarse histogram. Whenever the estimator needs a value inside a bin, it interpolates and
flags the bin; Spark then subdivides the flagged bins and reruns the estimator, until a run needs
no interpolation. A hot group therefore costs a few aggregations rather than one per iteration.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dutylens.functions.sql import aggregate, with_columns, quoted
from dutylens.limits import get_group_limit, task_count
from dutylens.operators.histograms import log_bin_expr, linear_bin_expr
from dutylens.operators.joins import lookup
from dutylens.workspace import snapshot

# Pickle this module by value so that executors need Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BIN_AGGREGATES = {
    "low": "min(_value)",
    "high": "max(_value)",
    "size": "count(_value)",
    "total": "sum(_value)",
}
_MIN_SUB_BINS = 16


class Distribution:
    """One group's values as ascending bins, each with its min, max, count and sum."""

    def __init__(
        self,
        low: Sequence[float],
        high: Sequence[float],
        size: Sequence[int],
        total: Sequence[float],
    ) -> None:
        self._low, self._high = low, high
        self._before = [0, *accumulate(size)]
        self._sum_before = [0.0, *accumulate(total)]
        self.size, self.total = self._before[-1], self._sum_before[-1]
        self.interpolated: set[int] = set()

    def guess_at(self, position: int) -> float:
        """Approximate the value at a zero-based position, for searches whose result is verified afterwards."""
        bin_index = bisect_right(self._before, position) - 1
        steps = max(1, self._before[bin_index + 1] - self._before[bin_index] - 1)
        fraction = (position - self._before[bin_index]) / steps
        return min(
            self._low[bin_index]
            + (self._high[bin_index] - self._low[bin_index]) * fraction,
            self._high[bin_index],
        )

    def value_at(self, position: int) -> float:
        """Return the value at a zero-based position, flagging its bin if interpolation is needed."""
        bin_index = bisect_right(self._before, position) - 1
        if self._low[bin_index] < self._high[bin_index]:
            self.interpolated.add(bin_index)
        return self.guess_at(position)

    def quantile(
        self, probability: float, start: int = 0, end: int | None = None
    ) -> float:
        """Return the interpolated quantile of the values from position ``start`` to ``end`` (exclusive)."""
        offset, fraction = divmod(probability * ((end or self.size) - start - 1), 1)
        lower = self.value_at(start + int(offset))
        upper = self.value_at(start + int(offset) + 1) if fraction else lower
        return lower + (upper - lower) * fraction

    def up_to(self, key_fn: Callable[[float], float]) -> tuple[int, float]:
        """Return the count and sum of the values for which ``key_fn``, an increasing function, is at most 0."""
        bin_index = bisect_right(self._high, 0, key=key_fn)
        count = self._before[bin_index]
        total = self._sum_before[bin_index]
        if bin_index < len(self._low) and key_fn(self._low[bin_index]) <= 0:
            self.interpolated.add(bin_index)
            positions = range(count, self._before[bin_index + 1])
            partial_count = bisect_right(
                positions, 0, key=lambda position: key_fn(self.guess_at(position))
            )
            total += (
                partial_count
                * (self._low[bin_index] + self.guess_at(count + partial_count - 1))
                / 2
            )
            count += partial_count
        return count, total


def estimate_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    estimator: Callable[[Distribution], tuple | None],
    schema: str,
) -> DataFrame:
    """Return one row per group with the fields of ``schema``, omitting groups where ``estimator`` returns None."""
    group_cols = [quoted(key) for key in keys]
    values = df.selectExpr(*group_cols, f"{quoted(value_col)} + 0D AS _value")
    group_sizes = snapshot(
        aggregate(values, keys, _size="count(_value)"), values="sum(_size)"
    )
    initial_bin_expr = (
        f"IF(_size > {get_group_limit(df)}, {log_bin_expr('_value')}, _value)"
    )
    binned = with_columns(
        lookup(values, group_sizes, keys, weight="_size"), _cell=initial_bin_expr
    )
    bins = (
        aggregate(binned, [*keys, "_cell"], **_BIN_AGGREGATES)
        .where("size > 0")
        .drop("_cell")
    )

    solver_udf = _make_solver_udf(estimator, schema)
    num_partitions = task_count(df, group_sizes.metrics["values"] or 0)
    results = []
    while True:
        # This stage is compute-heavy for its data size, so partitions must not be coalesced by size.
        repartitioned = bins.repartition(num_partitions, *group_cols)
        sorted_bins_expr = (
            f"sort_array(collect_list(struct({', '.join(_BIN_AGGREGATES)})))"
        )
        solved = aggregate(repartitioned, keys, _cells=sorted_bins_expr).withColumn(
            "_outcome", solver_udf("_cells")
        )
        pending_bins_expr = (
            "IF(size(_outcome.interpolated) > 0, _cells, NULL) AS _cells"
        )
        state = snapshot(
            solved.selectExpr(*group_cols, "_outcome.*", pending_bins_expr),
            unsettled="count(_cells)",
        )
        converged = state.df.where("_cells IS NULL AND answer IS NOT NULL")
        results.append(converged.selectExpr(*group_cols, "answer.*"))
        if not state.metrics["unsettled"]:
            return reduce(DataFrame.union, results)
        bins = _subdivide_bins(values, keys, state.df.where("_cells IS NOT NULL"))


def _subdivide_bins(
    values: DataFrame, keys: Sequence[str], state: DataFrame
) -> DataFrame:
    """Return the bins of unconverged groups, splitting flagged bins into about the group limit of sub-bins per group."""
    group_cols = [quoted(key) for key in keys]
    num_sub_bins_expr = f"greatest({_MIN_SUB_BINS}, {get_group_limit(values)} DIV size(interpolated)) AS parts"
    flagged_bins = state.selectExpr(
        *group_cols,
        num_sub_bins_expr,
        "inline(transform(interpolated, at -> _cells[at]))",
    )
    flagged_bins = snapshot(with_columns(flagged_bins, _grid=log_bin_expr("low")))
    candidates = lookup(
        with_columns(values, _grid=log_bin_expr("_value")),
        flagged_bins,
        [*keys, "_grid"],
        "inner",
        "size",
    )
    sub_bin_expr = f"IF(size <= parts, _value, {linear_bin_expr('_value', 'low', 'high', 'parts')})"
    rebinned = candidates.where("_value BETWEEN low AND high").selectExpr(
        *group_cols, "_value", "low AS _cell", f"{sub_bin_expr} AS _part"
    )
    unflagged_bins_expr = (
        "inline(filter(_cells, (cell, at) -> NOT array_contains(interpolated, at)))"
    )
    sub_bins = aggregate(rebinned, [*keys, "_cell", "_part"], **_BIN_AGGREGATES).drop(
        "_cell", "_part"
    )
    return state.selectExpr(*group_cols, unflagged_bins_expr).unionByName(sub_bins)


def _iter_distributions(bins: pa.ListArray) -> Iterator[Distribution]:
    fields = bins.values.flatten()
    offsets = bins.offsets.to_pylist()
    arrays = [field.to_numpy() for field in fields]
    for start, end in zip(offsets, offsets[1:]):
        yield Distribution(*(array[start:end].tolist() for array in arrays))


def _make_solver_udf(
    estimator: Callable[[Distribution], tuple | None], schema: str
) -> Callable[[str], Column]:
    return_type = StructType.fromDDL(
        f"answer struct<{schema}>, interpolated array<int>"
    )
    arrow_type = to_arrow_type(return_type)

    def solve(bins: pa.Array) -> pa.Array:
        results = [
            (estimator(distribution), sorted(distribution.interpolated))
            for distribution in _iter_distributions(bins)
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(solve, return_type)
