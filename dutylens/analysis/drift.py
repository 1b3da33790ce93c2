"""Feature drift between historical and incoming declarations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dutylens.functions.numbers import settled
from dutylens.functions.sql import aggregate, with_columns, quoted, records, text
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_running_totals
from dutylens.workspace import snapshot


def compute_feature_drift(
    history_df: DataFrame,
    feed_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return one row per feature with an exact ``distance`` in [0, 1], or NULL if either side has no values.

    Numeric features use the Kolmogorov-Smirnov distance and categorical features the total variation
    distance. ``unknown_count`` counts feed rows with a NULL value or a category not seen in the history.
    """
    unpivot_expr = records(
        [
            {
                "feature": text(name),
                "number": settled(f"double({quoted(name)})"),
                "label": "string(NULL)",
            }
            for name in numeric_cols
        ]
        + [
            {"feature": text(name), "number": "double(NULL)", "label": quoted(name)}
            for name in categorical_cols
        ]
    )
    combined_df = history_df.selectExpr(unpivot_expr, "true AS old").union(
        feed_df.selectExpr(unpivot_expr, "false AS old")
    )
    counts_df = aggregate(
        combined_df,
        ["feature", "number", "label"],
        olds="count_if(old)",
        news="count_if(NOT old)",
    )
    feature_names_expr = (
        f"explode(array({', '.join(map(text, [*numeric_cols, *categorical_cols]))}))"
    )
    counts_df = counts_df.union(
        history_df.sparkSession.sql(f"SELECT {feature_names_expr}, NULL, NULL, 0, 0")
    )
    counts_df = snapshot(
        with_columns(counts_df, known="number IS NOT NULL OR label IS NOT NULL")
    ).df

    totals = aggregate(
        counts_df,
        ["feature"],
        history_count="sum(IF(known, olds, 0))",
        feed_count="sum(IF(known, news, 0))",
        unknown_count="sum(IF(NOT known OR (label IS NOT NULL AND olds = 0), news, 0))",
    )
    totals = snapshot(totals)
    cumulative_df = with_running_totals(
        counts_df.filter("number IS NOT NULL"),
        ["feature"],
        ["number"],
        old="olds",
        new="news",
    )
    categorical_df = with_columns(
        counts_df.filter("label IS NOT NULL"), old="olds", new="news"
    )
    joined_df = lookup(cumulative_df.unionByName(categorical_df), totals, ["feature"])
    diffs_df = with_columns(
        joined_df,
        gap="abs(try_divide(old, history_count) - try_divide(new, feed_count))",
    )
    distances_df = aggregate(
        diffs_df, ["feature"], distance="IF(count(label) > 0, sum(gap) / 2, max(gap))"
    )
    return with_columns(
        totals.df.join(distances_df, "feature", "left"),
        distance="IF(distance > 1, 1D, distance)",
    )
