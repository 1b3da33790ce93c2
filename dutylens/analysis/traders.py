"""Risk analysis on the bipartite graph of importers and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, double
from dutylens.operators.graphs import with_connected_component
from dutylens.operators.joins import lookup
from dutylens.workspace import MaterializedTable, snapshot

# Fraction of a trader's network risk that comes from its trading partners.
_PARTNER_WEIGHT = 0.5


def _build_trader_edges(scored_df: DataFrame) -> DataFrame:
    """Materialize one edge per importer-seller pair, with its row and flag counts."""
    trades_df = scored_df.filter("importer_id IS NOT NULL AND seller_id IS NOT NULL")
    edges_df = aggregate(
        trades_df, ["importer_id", "seller_id"], rows="count(*)", flags="count_if(flag)"
    )
    return snapshot(edges_df).df


def find_flagged_networks(scored_df: DataFrame) -> DataFrame:
    """Return each importer's connected component in the graph of flagged trades, with the component's size."""
    edges_df = _build_trader_edges(scored_df.filter("flag"))
    # Represent each seller by its smallest importer id, reducing the graph to importer vertices only.
    sellers = snapshot(
        aggregate(edges_df, ["seller_id"], anchor="min(importer_id)", degree="count(*)")
    )
    joined_df = lookup(edges_df, sellers, ["seller_id"], weight="degree")
    importers_df = aggregate(
        joined_df,
        ["importer_id"],
        sellers="count_if(importer_id = anchor)",
        flags="sum(flags)",
    )
    importer_edges_df = joined_df.selectExpr("importer_id AS a", "anchor AS b")
    members_df = snapshot(
        with_connected_component(
            importers_df, "importer_id", importer_edges_df, "network_importer_id"
        )
    ).df
    size_exprs = {
        "importer_count": "count(*)",
        "seller_count": "sum(sellers)",
        "flagged_count": "sum(flags)",
    }
    component_sizes = snapshot(
        aggregate(members_df, ["network_importer_id"], **size_exprs)
    )
    result_df = lookup(
        members_df, component_sizes, ["network_importer_id"], weight="importer_count"
    )
    return result_df.select("importer_id", "network_importer_id", *size_exprs)


def propagate_risk(scored_df: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Compute each importer's network risk as an equal blend of its flag rate and its sellers' risk.

    Sellers likewise take half of their risk from their importers. Each iteration updates both sides
    and reduces the error by a factor of four, so the latest change bounds the remaining error.
    """
    edges_df = _build_trader_edges(scored_df)
    base_exprs = {"row_count": "sum(rows)", "own_risk": "sum(flags) / sum(rows)"}
    importers, sellers = (
        snapshot(
            aggregate(
                edges_df, [id_col], **base_exprs, network_risk=base_exprs["own_risk"]
            )
        )
        for id_col in ("importer_id", "seller_id")
    )

    def propagate(
        partners: MaterializedTable, source_col: str, target_col: str
    ) -> DataFrame:
        partner_risks = partners.narrowed(
            partners.df.selectExpr(source_col, "network_risk AS partner_risk")
        )
        weighted_risk_expr = f"{double(1 - _PARTNER_WEIGHT)} * flags + {double(_PARTNER_WEIGHT)} * rows * partner_risk"
        joined_df = lookup(edges_df, partner_risks, [source_col], "inner")
        return aggregate(
            joined_df,
            [target_col],
            **base_exprs,
            network_risk=f"sum({weighted_risk_expr}) / sum(rows)",
        )

    contraction_factor = _PARTNER_WEIGHT**2
    while True:
        sellers = sellers.narrowed(propagate(importers, "importer_id", "seller_id"))
        previous_df = importers.df.selectExpr("importer_id", "network_risk AS previous")
        updated_df = propagate(sellers, "seller_id", "importer_id").join(
            previous_df, "importer_id"
        )
        importers = snapshot(updated_df, change="max(abs(network_risk - previous))")
        if (importers.metrics["change"] or 0) * contraction_factor / (
            1 - contraction_factor
        ) < tolerance:
            return importers.df.drop("previous")
