"""Running totals and row numbers within groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutylens.functions.sql import aggregate, with_columns, alias_exprs, quoted
from dutylens.workspace import snapshot


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], **amounts: str
) -> DataFrame:
    """Add running totals of integer ``amounts`` within each group, including the current row.

    ``order`` must have no ties within a group. Rows are evenly range-partitioned, so a hot group
    spans many partitions, and each partition is summed independently. Only a partition's first group
    can continue from an earlier partition, so there is at most one row of offsets per partition.
    """
    group_cols = [quoted(key) for key in keys]
    partitioned = with_columns(
        df.repartitionByRange(*group_cols, *order), _slice="spark_partition_id()"
    )
    running_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.expr(f"sum({amount})").over(running_window)
        for name, amount in amounts.items()
    }
    local_totals = snapshot(partitioned.withColumns(running_sums)).df

    group_key = f"struct({', '.join(['0', *group_cols])})"
    partition_totals = aggregate(
        local_totals,
        ["_slice", *keys],
        **{name: f"sum({amount})" for name, amount in amounts.items()},
    )
    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_exprs = {
        f"_carried_{name}": f"sum({name}) OVER ({preceding_window})" for name in amounts
    }
    offsets = (
        with_columns(partition_totals, _group=group_key)
        .selectExpr("_slice AS _continued", "_group", *alias_exprs(offset_exprs))
        .dropna(subset=list(offset_exprs))
    )
    joined = local_totals.join(
        F.broadcast(offsets),
        F.expr(f"_slice = _continued AND {group_key} = _group"),
        "left",
    )
    total_exprs = {name: f"{name} + coalesce(_carried_{name}, 0)" for name in amounts}
    return with_columns(joined, **total_exprs).drop(
        "_slice", "_continued", "_group", *offset_exprs
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``."""
    return with_running_totals(df, keys, order, **{output_col: "1"})


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows of each group by the SQL ``order`` clause, numbered from 1.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot group is never shuffled in full.
    """
    window = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order}"
    return with_columns(df, **{output_col: f"row_number() OVER ({window})"}).filter(
        f"{output_col} <= {int(n)}"
    )
