"""DuckDB reference queries for the price model's training table and feature drift."""

from dutylens.plans.inputs_sql import (
    MESSAGES_WITH_PEER_STATS,
    PEER_KEYS,
    PEERS,
    build_query,
)

MODEL_FRAME = build_query(
    PEERS,
    f"""SELECT row_id, net_mass, coalesce(tax_rate, median(tax_rate) OVER ()) AS tax_rate,
        ln(1 + net_mass) AS log_mass, peer_mean_log_price, peer_std_log_price,
        peer_count::DOUBLE AS peer_count, {PEER_KEYS}, log_price AS log_price_per_kg
    FROM cleaned JOIN peers USING ({PEER_KEYS})""",
)

_NUMERIC_FEATURES = (
    "net_mass",
    "tax_rate",
    "log_price_per_kg",
    "peer_mean_log_price",
    "peer_std_log_price",
    "peer_count",
)
_CATEGORICAL_FEATURES = ("product_code", "origin")
_FEATURE_VALUES = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS feature, round({name}, 9) AS number, NULL AS label, old FROM sides"
        for name in _NUMERIC_FEATURES
    ]
    + [
        f"SELECT '{name}', NULL, {name}, old FROM sides"
        for name in _CATEGORICAL_FEATURES
    ]
)

MODEL_INPUT_DRIFT = build_query(
    MESSAGES_WITH_PEER_STATS,
    f"""sides AS (
        SELECT *, log_price AS log_price_per_kg, message_id IS NULL AS old
        FROM (FROM cleaned JOIN peers USING ({PEER_KEYS}) UNION ALL BY NAME FROM compared))""",
    f"""counts AS (
        SELECT feature, number, label, number IS NOT NULL OR label IS NOT NULL AS known,
            count_if(old) AS olds, count_if(NOT old) AS news
        FROM ({_FEATURE_VALUES}) GROUP BY ALL)""",
    """shares AS (
        SELECT *, olds / nullif(sum(olds) OVER side, 0) - news / nullif(sum(news) OVER side, 0) AS gap
        FROM counts WINDOW side AS (PARTITION BY feature, known))""",
    "steps AS (SELECT *, sum(gap) OVER (PARTITION BY feature, known ORDER BY number) AS lead FROM shares)",
    f"""SELECT feature, coalesce(sum(olds) FILTER (known), 0)::BIGINT AS history_count,
        coalesce(sum(news) FILTER (known), 0)::BIGINT AS feed_count,
        coalesce(sum(news) FILTER (NOT known OR label IS NOT NULL AND olds = 0), 0)::BIGINT AS unknown_count,
        if(feature IN {_CATEGORICAL_FEATURES}, sum(abs(gap)) / 2, max(abs(lead)) FILTER (known)) AS distance
    FROM unnest({list(_NUMERIC_FEATURES + _CATEGORICAL_FEATURES)}) AS features(feature) LEFT JOIN steps USING (feature)
    GROUP BY feature""",
)
