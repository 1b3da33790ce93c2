"""Connected components by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, with_columns
from dutylens.operators.joins import lookup
from dutylens.workspace import MaterializedTable, snapshot


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add a component ID: the smallest node connected to ``node_col`` by ``edges`` (columns a and b).

    Each iteration hooks every node onto its smallest neighbour and contracts the trees to their roots.
    Two iterations at least halve the remaining nodes, so a long chain converges in logarithmic time.
    High-degree nodes only pass through aggregations and salted joins, which tolerate skew.
    """
    df = with_columns(df, **{output_col: node_col})
    active_edges = _distinct_edges(edges)
    while active_edges.rows:
        parents = aggregate(active_edges.df, ["a"], parent="min(b)").withColumnRenamed(
            "a", "node"
        )
        roots = _compress_paths(snapshot(parents))
        df = _replace_with_parents(df, output_col, roots)
        active_edges = _distinct_edges(
            _replace_with_parents(
                _replace_with_parents(active_edges.df, "a", roots), "b", roots
            )
        )
    return df


def _distinct_edges(edges: DataFrame) -> MaterializedTable:
    canonical_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return snapshot(canonical_edges.distinct())


def _replace_with_parents(
    df: DataFrame, column: str, parents: MaterializedTable
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.narrowed(
        parents.df.selectExpr(f"node AS {column}", "parent AS _next")
    )
    return with_columns(
        lookup(df, parent_lookup, [column]), **{column: f"coalesce(_next, {column})"}
    ).drop("_next")


def _compress_paths(parents: MaterializedTable) -> MaterializedTable:
    while True:
        grandparents = _replace_with_parents(
            with_columns(parents.df, previous="parent"), "parent", parents
        )
        parents = snapshot(grandparents, moved="count_if(parent != previous)")
        if not parents.metrics["moved"]:
            return parents
