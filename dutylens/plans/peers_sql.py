"""DuckDB reference queries for the peer group jobs."""

from dutylens.plans.inputs_sql import (
    MESSAGES_WITH_PEER_STATS,
    IQR_SCORE,
    PEER_KEYS,
    PEERS,
    RARITY_SCORE,
    SCORED,
    PEER_STAT_COLUMNS,
    UNCLEANED,
    Z_SCORE,
    peers,
    build_query,
)

PEER_STATS = build_query(PEERS, f"SELECT {PEER_KEYS}, {PEER_STAT_COLUMNS} FROM peers")

PEER_SKEWNESS = build_query(
    PEERS, f"SELECT {PEER_KEYS}, peer_skewness, peer_count, peer_gaussian_ok FROM peers"
)

GAUSSIAN_GATE = build_query(
    PEERS,
    """SELECT count(*) AS group_count, count(*) FILTER (peer_gaussian_ok) AS ok_groups,
        ok_groups / greatest(1, group_count) AS ok_ratio, ok_ratio >= 0.7 AS gaussian_valid
    FROM peers""",
)

STATISTICAL_SIGNALS = build_query(
    SCORED,
    "SELECT row_id, price_per_kg, z_score, iqr_score, rarity_score FROM scored_signals",
)

Z_SCORE_OPEN_GATE = build_query(
    SCORED,
    "SELECT row_id, peer_gaussian_ok, open_z_score AS z_score FROM scored_signals",
)

CUSTOM_KEY_SIGNALS = build_query(
    UNCLEANED,
    "keyed AS (SELECT *, to_json([product_code, origin, transport_mode])::TEXT AS key FROM uncleaned)",
    peers("peers", "keyed", "key"),
    f"""SELECT row_id, peer_count, peer_mean_log_price, peer_median_price,
        {IQR_SCORE} AS iqr_score, {RARITY_SCORE} AS rarity_score
    FROM keyed JOIN peers USING (key)""",
)

ATTACH_STORED_PEER_STATS = build_query(
    MESSAGES_WITH_PEER_STATS,
    f"""SELECT message_id, {PEER_KEYS}, {PEER_STAT_COLUMNS}, coalesce(peer_gaussian_ok, false) AS peer_gaussian_ok,
        {Z_SCORE} AS z_score, iqr_score, rarity_score
    FROM compared""",
)

BASELINE_LOOKUP = build_query(
    MESSAGES_WITH_PEER_STATS,
    "overall AS (SELECT quantile_cont(price_per_kg, [0.25, 0.5, 0.75]) AS q FROM cleaned)",
    """SELECT message_id, if(peer_count IS NULL, 'global', 'peer') AS baseline_source,
        coalesce(peer_median_price, q[2]) AS baseline_median,
        coalesce(peer_q3_price - peer_q1_price, q[3] - q[1]) AS baseline_iqr,
        if(baseline_median IS NULL, NULL, net_mass * greatest(0, baseline_median - 1.2 * baseline_iqr))
            AS borderline_price
    FROM compared, overall""",
)
