"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from dutylens.plans.inputs_sql import (
    CLEANED,
    MESSAGES_WITH_PEER_STATS,
    EXPLANATION,
    MESSAGES,
    PEER_KEYS,
    RARITY_SCORE,
    WITH_NEW_FILINGS,
    peers,
    scoring_ctes,
    build_query,
)


def _reference_rank_expr(signal: str) -> str:
    return f"""(SELECT least(count(*), count(*) FILTER (h.{signal} < m.{signal})
        + (count(*) FILTER (h.{signal} = m.{signal}) + 1) / 2) FROM scored h)"""


STREAM_CLEAN_FEED = build_query(
    CLEANED,
    MESSAGES,
    f"""SELECT message_id, declaration_id, change_type, office_id, {PEER_KEYS}, net_mass, item_price, tax_rate,
        price_per_kg, imputed
    FROM messages""",
)

STREAM_RISK_ALERTS = build_query(
    MESSAGES_WITH_PEER_STATS,
    scoring_ctes("scored", "cleaned"),
    "frozen AS (SELECT greatest(1, count(*)) AS n, min(points) FILTER (flag) AS cutoff FROM scored)",
    """signals AS (
        SELECT message_id, declaration_id,
            coalesce(round(abs(log_price - peer_mean_log_price), 9), 0) AS residual_score,
            iqr_score, rarity_score
        FROM compared)""",
    f"""ranked AS (
        SELECT *, {_reference_rank_expr("residual_score")} AS a, {_reference_rank_expr("iqr_score")} AS b,
            {_reference_rank_expr("rarity_score")} AS c
        FROM signals m)""",
    """blended AS (
        SELECT *, a / n AS residual_score_norm, b / n AS iqr_score_norm, c / n AS rarity_score_norm,
            0 AS z_score_norm, 4 * a + 4 * b + 2 * c AS points, coalesce(points >= cutoff, false) AS flag
        FROM ranked, frozen)""",
    f"""SELECT message_id, declaration_id, residual_score, iqr_score, rarity_score,
        points / (10 * n) AS risk_score, flag AS alert, {EXPLANATION} AS explanation
    FROM blended""",
)

STREAM_PEER_MOMENTS = build_query(
    CLEANED,
    WITH_NEW_FILINGS,
    peers("peers", "together"),
    f"""SELECT {PEER_KEYS}, peer_count, peer_mean_log_price, peer_std_log_price, peer_skewness,
        peer_gaussian_ok, {RARITY_SCORE} AS rarity_score
    FROM peers""",
)

STREAM_RUNNING_Z = build_query(
    CLEANED,
    MESSAGES,
    f"""windowed AS (
        SELECT *, (count(*) OVER w)::INT AS prior_count, avg(log_price) OVER w AS mean,
            stddev_samp(log_price) OVER w AS deviation
        FROM messages WINDOW w AS (PARTITION BY {PEER_KEYS} ORDER BY received_at, message_id
            ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))""",
    """SELECT message_id, prior_count, round(mean, 9) AS prior_mean_log_price,
        if(prior_count >= 5 AND deviation >= 0.001, round(abs(log_price - mean) / deviation, 9), 0) AS z_score
    FROM windowed""",
)

STREAM_OFFICE_DAILY_OUTLIERS = build_query(
    MESSAGES_WITH_PEER_STATS,
    """timed AS (
        SELECT *, coalesce(received_at > filed_at + INTERVAL 72 HOUR, false) AS late FROM compared)""",
    """SELECT office_id, coalesce(filed_at, received_at)::DATE AS filed_day,
        count(*) FILTER (NOT late) AS message_count,
        count(*) FILTER (NOT late AND iqr_score > 0) AS outlier_count, count(*) FILTER (late) AS late_count,
        coalesce(sum(item_price) FILTER (NOT late AND iqr_score > 0), 0) AS outlier_value
    FROM timed GROUP BY 1, 2""",
)

STREAM_NEW_PEER_GROUPS = build_query(
    MESSAGES_WITH_PEER_STATS,
    f"""SELECT {PEER_KEYS}, first(message_id ORDER BY received_at, message_id) AS first_message_id,
        min(received_at) AS first_received_at, count(*) AS message_count
    FROM compared WHERE peer_count IS NULL GROUP BY ALL""",
)

STREAM_ALERT_STATUS = build_query(
    MESSAGES_WITH_PEER_STATS,
    """SELECT f.declaration_id,
        count(*) FILTER (iqr_score > 0) OVER (PARTITION BY f.declaration_id) AS outlier_messages,
        message_id AS latest_message_id, f.revision AS latest_revision,
        CASE WHEN f.change_type = 'cancel' THEN 'cancelled' WHEN iqr_score IS NULL THEN 'unscorable'
            WHEN iqr_score > 0 THEN 'open' ELSE 'cleared' END AS status
    FROM feed f LEFT JOIN compared USING (message_id)
    QUALIFY outlier_messages > 0 AND row_number() OVER (PARTITION BY f.declaration_id
        ORDER BY f.revision DESC, f.received_at DESC, message_id DESC) = 1""",
)

STREAM_INSPECTION_OUTCOMES = build_query(
    MESSAGES_WITH_PEER_STATS,
    """SELECT message_id, inspection_id, m.declaration_id, iqr_score > 0 AS outlier, ground_truth
    FROM compared m LEFT JOIN (SELECT DISTINCT * FROM inspections) i
        ON i.declaration_id = m.declaration_id
        AND inspected_at BETWEEN filed_at AND filed_at + INTERVAL 14 DAY
    WHERE change_type = 'new'""",
)
