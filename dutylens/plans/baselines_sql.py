"""DuckDB reference queries for the baseline jobs."""

from dutylens.plans.inputs_sql import (
    CLEANED,
    IQR_SCORE,
    PEER_KEYS,
    RARITY_SCORE,
    peers,
    build_query,
)

SMALL_GROUP_FALLBACK = build_query(
    CLEANED,
    """members AS (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS level,
            unnest([to_json([product_code, origin])::TEXT, product_code, left(product_code, 4),
                left(product_code, 2), '']) AS key
        FROM cleaned)""",
    peers("peers", "members", "level, key"),
    f"""SELECT row_id, ['peer', 'product', 'heading', 'chapter', 'all'][level] AS peer_level,
        peer_count, peer_median_price, {IQR_SCORE} AS iqr_score
    FROM members JOIN peers USING (level, key) WHERE peer_count >= 3 OR level = 5
    QUALIFY level = min(level) OVER (PARTITION BY row_id)""",
)

LEAVE_ONE_OUT_Z = build_query(
    CLEANED,
    f"""compared AS (
        SELECT *, count(*) OVER w AS other_count, avg(log_price) OVER w AS mean,
            stddev_samp(log_price) OVER w AS deviation
        FROM cleaned WINDOW w AS (PARTITION BY {PEER_KEYS} ORDER BY row_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))""",
    """SELECT row_id, other_count, round(mean, 9) AS other_mean_log_price,
        if(deviation >= 0.001, round(abs(log_price - mean) / deviation, 9), 0) AS z_score
    FROM compared""",
)

TRAILING_PEER_SIGNALS = build_query(
    CLEANED,
    "dated AS (SELECT *, year(day) * 12 + month(day) AS period FROM cleaned)",
    "earlier AS (SELECT * REPLACE (period + lag AS period) FROM dated, range(1, 4) lags(lag))",
    peers("peers", "earlier", f"{PEER_KEYS}, period"),
    f"""SELECT row_id, strftime(day, '%Y-%m') AS decl_month, coalesce(peer_count, 0) AS baseline_count,
        peer_median_price AS baseline_median, {IQR_SCORE} AS iqr_score, {RARITY_SCORE} AS rarity_score
    FROM dated LEFT JOIN peers USING ({PEER_KEYS}, period)""",
)

PEER_PRICE_DRIFT = build_query(
    CLEANED,
    f"""months AS (
        SELECT {PEER_KEYS}, strftime(day, '%Y-%m') AS decl_month, year(day) * 12 + month(day) AS period,
            count(*) AS row_count, median(price_per_kg) AS median_price
        FROM cleaned WHERE day IS NOT NULL GROUP BY ALL)""",
    f"previous AS (SELECT {PEER_KEYS}, period + 1 AS period, median_price AS previous_median FROM months)",
    f"""SELECT {PEER_KEYS}, decl_month, row_count, median_price, previous_median,
        median_price / nullif(previous_median, 0) AS price_ratio
    FROM months LEFT JOIN previous USING ({PEER_KEYS}, period)""",
)

PEER_KEY_COMPARISON = build_query(
    CLEANED,
    """choices(peer_keys) AS (
        VALUES ('product_origin_transport'), ('product_origin'), ('product'), ('heading'), ('chapter'))""",
    """members AS (
        SELECT *, CASE peer_keys WHEN 'product_origin_transport' THEN [product_code, origin, transport_mode]
            WHEN 'product_origin' THEN [product_code, origin] WHEN 'product' THEN [product_code]
            WHEN 'heading' THEN [left(product_code, 4)] ELSE [left(product_code, 2)] END AS key
        FROM cleaned, choices)""",
    peers("peers", "members", "peer_keys, key"),
    f"outliers AS (SELECT peer_keys FROM members JOIN peers USING (peer_keys, key) WHERE {IQR_SCORE} > 0)",
    """SELECT peer_keys, count(key) AS group_count, count(*) FILTER (peer_count = 1) AS single_row_groups,
        coalesce(avg(peer_gaussian_ok::INT), 0) AS ok_ratio, ok_ratio >= 0.7 AS gaussian_valid,
        (SELECT count(*) FROM outliers WHERE outliers.peer_keys = choices.peer_keys) AS outlier_rows
    FROM choices LEFT JOIN peers USING (peer_keys) GROUP BY 1""",
)
