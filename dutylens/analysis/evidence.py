"""Supporting evidence for flagged declarations: nearest unflagged peers and estimated duty shortfall."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.numbers import finite_or_null, settled
from dutylens.functions.sql import aggregate, with_columns
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import top_n_per_group, with_running_totals
from dutylens.workspace import MaterializedTable, measure, snapshot

_GAP_DECIMALS = 6
_FAN_OUT = 16
_MATCH_STRUCT = "struct(match_rank, other_row_id, mass_gap, other_price_per_kg)"


def find_nearest_unflagged_peers(
    scored_df: DataFrame, k: int = 5, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``k`` unflagged peers nearest in mass to each flagged row, breaking ties by smallest id.

    To avoid a pairwise self-join, each group's distinct unflagged masses are indexed in sorted order
    and each flagged mass is joined to a small window of adjacent positions. The search only widens,
    using pre-aggregated mass ranges, when a mass at the window boundary ties with the last match.
    """
    keys = list(settings.peer_keys)
    mass_keys = [*keys, "net_mass"]
    candidates_df = top_n_per_group(
        scored_df.filter("NOT flag"), mass_keys, "row_id", k
    ).drop("position")
    masses_df = aggregate(
        candidates_df.unionByName(scored_df.filter("flag")),
        mass_keys,
        asked="bool_or(flag)",
        members="""collect_list(struct(row_id AS other_row_id, price_per_kg AS other_price_per_kg))
            FILTER (WHERE NOT flag)""",
    )
    indexed_df = with_running_totals(
        masses_df, keys, ["net_mass"], place="int(size(members) > 0)"
    )
    mass_index = indexed_df.filter("size(members) > 0").withColumnRenamed(
        "net_mass", "other_mass"
    )
    mass_index = snapshot(mass_index.drop("asked"))

    probes_df = indexed_df.filter("asked").drop("asked", "members")
    matches = snapshot(
        _match_adjacent_masses(probes_df, mass_index, keys, k),
        unsure="count_if(unsure)",
    )
    if matches.metrics["unsure"]:
        resolved_df = _resolve_tied_matches(
            matches.df.filter("unsure"), mass_index, keys, k
        )
        matches = snapshot(
            matches.df.filter("NOT unsure").drop("unsure").unionByName(resolved_df)
        )
    return (
        lookup(scored_df.filter("flag"), matches, mass_keys, "inner")
        .selectExpr("row_id", "inline(best)")
        .select(
            "row_id", "match_rank", "other_row_id", "mass_gap", "other_price_per_kg"
        )
    )


def _mass_gap_expr(mass_expr: str) -> str:
    return settled(f"abs(net_mass - {mass_expr})", _GAP_DECIMALS)


def _match_adjacent_masses(
    probes_df: DataFrame, mass_index: MaterializedTable, keys: Sequence[str], k: int
) -> DataFrame:
    """Return each probe's ``best`` matches among adjacent masses, marked ``unsure`` if others could tie."""
    probe_keys, radius = [*keys, "net_mass"], k + 1
    offsets_df = with_columns(
        probes_df, step=f"explode(sequence({1 - radius}, {radius}))"
    )
    neighbours_df = lookup(
        with_columns(offsets_df, place="place + step"),
        mass_index,
        [*keys, "place"],
        "inner",
    )
    neighbours_df = with_columns(neighbours_df, mass_gap=_mass_gap_expr("other_mass"))
    candidates_df = neighbours_df.selectExpr("*", "inline(members)")
    ranked_df = top_n_per_group(
        candidates_df, probe_keys, "mass_gap, other_row_id", k, "match_rank"
    )
    boundary_df = neighbours_df.filter(f"step IN ({1 - radius}, {radius})")
    match_filter = "FILTER (WHERE match_rank IS NOT NULL)"
    boundary_gap_expr = "min(mass_gap) FILTER (WHERE match_rank IS NULL)"
    return aggregate(
        ranked_df.unionByName(boundary_df, allowMissingColumns=True),
        probe_keys,
        best=f"sort_array(collect_list({_MATCH_STRUCT}) {match_filter})",
        unsure=f"coalesce({boundary_gap_expr} <= max(mass_gap) {match_filter}, false)",
    )


def _resolve_tied_matches(
    tied_df: DataFrame, mass_index: MaterializedTable, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the ``best`` matches for probes whose last match may tie with any number of other masses.

    Adjacent masses are merged bottom-up into a tree of ranges, where each node keeps its ``k`` smallest
    ids. Each probe traverses the tree from the root, collecting nodes that lie entirely within the
    distance of its last match and expanding those that cross that boundary (at most two per level).
    """
    probe_keys = [*keys, "net_mass"]
    node_keys = [*keys, "place"]
    members_expr = "transform(members, m -> struct(m.other_row_id, m.other_price_per_kg, other_mass)) AS members"
    masses_df = lookup(
        mass_index.df, snapshot(tied_df.select(*keys).distinct()), keys, "semi"
    )
    levels = [
        snapshot(
            masses_df.selectExpr(
                *node_keys, "other_mass AS low", "other_mass AS high", members_expr
            ),
            last="max(place)",
        )
    ]
    while levels[-1].metrics["last"]:
        bucketed_df = with_columns(levels[-1].df, place=f"place DIV {_FAN_OUT}")
        smallest_ids_expr = f"slice(sort_array(flatten(collect_list(members))), 1, {k})"
        parents_df = aggregate(
            bucketed_df,
            node_keys,
            low="min(low)",
            high="max(high)",
            members=smallest_ids_expr,
        )
        levels.append(snapshot(parents_df, last="max(place)"))

    candidate_dfs = [tied_df.selectExpr(*probe_keys, "inline(best)").drop("match_rank")]
    frontier_df = tied_df.selectExpr(
        *probe_keys, "array_max(best.mass_gap) AS last_gap", "0L AS place"
    )
    is_contained = (
        f"greatest({_mass_gap_expr('low')}, {_mass_gap_expr('high')}) <= last_gap"
    )
    for level in reversed(levels):
        overlapping_df = lookup(frontier_df, level, node_keys, "inner").filter(
            f"{_mass_gap_expr('least(greatest(net_mass, low), high)')} <= last_gap"
        )
        overlapping_df = snapshot(overlapping_df).df
        contained_df = overlapping_df.filter(is_contained).selectExpr(
            *probe_keys, "inline(members)"
        )
        candidate_dfs.append(
            with_columns(contained_df, mass_gap=_mass_gap_expr("other_mass")).drop(
                "other_mass"
            )
        )
        children_expr = f"explode(sequence(place * {_FAN_OUT}, place * {_FAN_OUT} + {_FAN_OUT - 1})) AS place"
        frontier_df = overlapping_df.filter(f"NOT {is_contained}").selectExpr(
            *probe_keys, "last_gap", children_expr
        )
    deduplicated_df = reduce(DataFrame.unionByName, candidate_dfs).distinct()
    ranked_df = top_n_per_group(
        deduplicated_df, probe_keys, "mass_gap, other_row_id", k, "match_rank"
    )
    return aggregate(
        ranked_df, probe_keys, best=f"sort_array(collect_list({_MATCH_STRUCT}))"
    )


def estimate_duty_gaps(scored_df: DataFrame, tariff_df: DataFrame) -> DataFrame:
    """Estimate the undeclared value and duty for flagged rows priced below their peer median.

    Rows without a tax rate fall back to the product's general rate.
    """
    rates = measure(
        tariff_df.selectExpr(
            "product_code", f"{finite_or_null('general_rate')} AS general_rate"
        )
    )
    underpriced_df = lookup(
        scored_df.filter("flag AND price_per_kg < peer_median_price"),
        rates,
        ["product_code"],
    )
    gaps_df = with_columns(
        underpriced_df,
        value_gap="(peer_median_price - price_per_kg) * net_mass",
        applied_rate="coalesce(tax_rate, general_rate)",
    )
    return with_columns(gaps_df, duty_gap="value_gap * applied_rate / 100").drop(
        "general_rate"
    )
