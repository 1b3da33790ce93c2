"""CTEs and expressions shared by the jobs' DuckDB reference queries.

They use plain global windows and self-joins, which keeps them independent of the Spark implementation.
"""

from __future__ import annotations

PEER_KEYS = "product_code, origin"


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite DOUBLE, or NULL if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def top_count(row_count: str, percent: int | str) -> str:
    """Return SQL for the number of rows in the top ``percent`` percent, rounded up."""
    return f"least({row_count}, greatest(1, ({row_count} * {percent} + 99) // 100))"


def average_rank_expr(expr: str, scope: str = "true") -> str:
    """Return SQL for the 1-based rank of ``expr`` within each ``scope`` partition, averaging ties."""
    return f"""(rank() OVER (PARTITION BY {scope} ORDER BY {expr})
        + (count(*) OVER (PARTITION BY {scope}, {expr}) - 1) / 2)"""


def peers(name: str, source: str, keys: str = PEER_KEYS) -> str:
    """Return a CTE that computes peer statistics for ``source``, grouped by ``keys``."""
    return f"""{name} AS (
        SELECT {keys}, avg(log_price) AS peer_mean_log_price,
            if(min(log_price) < max(log_price), stddev_samp(log_price), 0) AS peer_std_log_price,
            quantile_cont(price_per_kg, 0.5) AS peer_median_price,
            quantile_cont(price_per_kg, 0.25) AS peer_q1_price,
            quantile_cont(price_per_kg, 0.75) AS peer_q3_price,
            count(price_per_kg) AS peer_count,
            CASE WHEN count(*) <= 2 OR sum(gap * gap) < 1e-14 THEN 0
                ELSE round(sqrt(count(*) * (count(*) - 1)) / (count(*) - 2)
                    * avg(gap * gap * gap) / pow(avg(gap * gap), 1.5), 9) END AS peer_skewness,
            count(*) >= 5 AND abs(peer_skewness) <= 1 AS peer_gaussian_ok
        FROM (SELECT *, log_price - avg(log_price) OVER (PARTITION BY {keys}) AS gap FROM {source})
        GROUP BY {keys})"""


def scoring_ctes(
    name: str, source: str, order: str = "row_id", scope: str = "0"
) -> str:
    """Return model-free scoring CTEs for each ``scope`` partition of ``source``; the final CTE is ``name``."""
    rank_exprs = ", ".join(
        f"{average_rank_expr(signal, 'scope')} AS {signal}_rank" for signal in SIGNALS
    )
    norm_exprs = ", ".join(f"{signal}_rank / n AS {signal}_norm" for signal in SIGNALS)
    return f"""
    {name}_rows AS (SELECT *, {scope} AS scope FROM {source}),
    {peers(f"{name}_peers", f"{name}_rows", f"scope, {PEER_KEYS}")},
    {name}_gates AS (SELECT scope, avg(peer_gaussian_ok::INT) >= 0.7 AS gate FROM {name}_peers GROUP BY 1),
    {name}_signals AS (
        SELECT *, round(abs(log_price - peer_mean_log_price), 9) AS residual_score,
            {Z_SCORE} AS open_z_score, if(gate, open_z_score, 0) AS z_score,
            {IQR_SCORE} AS iqr_score, {RARITY_SCORE} AS rarity_score
        FROM {name}_rows JOIN {name}_peers USING (scope, {PEER_KEYS}) JOIN {name}_gates USING (scope)),
    {name}_ranks AS (SELECT *, {rank_exprs}, count(*) OVER (PARTITION BY scope) AS n FROM {name}_signals),
    {name}_risks AS (
        SELECT *, {norm_exprs}, 4 * residual_score_rank + 4 * iqr_score_rank + 2 * rarity_score_rank AS points,
            points / (10 * n) AS risk_score
        FROM {name}_ranks),
    {name} AS (
        SELECT *, row_number() OVER (PARTITION BY scope ORDER BY points DESC, {order}) <= {top_count("n", 5)} AS flag
        FROM {name}_risks)"""


def _cleaning_sql(source: str) -> str:
    text_fill_exprs = ", ".join(
        f"coalesce({name}, 'UNKNOWN') AS {name}" for name in _TEXT_COLUMNS
    )
    return f"""
        SELECT *, item_price / net_mass AS price_per_kg, ln(1 + price_per_kg) AS log_price, {DAY} AS day
        FROM (
            SELECT s.* REPLACE ({text_fill_exprs}, coalesce(net_mass, mass_median) AS net_mass,
                    coalesce(item_price, price_median) AS item_price),
                s.net_mass IS NULL OR s.item_price IS NULL AS imputed
            FROM {source} s, medians WHERE product_code IS NOT NULL AND origin IS NOT NULL)
        WHERE net_mass > 0 AND item_price >= 0"""


_TEXT_COLUMNS = """decl_date office_id process_type import_type import_use payment_type transport_mode
    departure tax_type origin_indicator goods_description""".split()
_NUMERIC_CASTS = ", ".join(
    f"{number(name)} AS {name}" for name in ("net_mass", "item_price", "tax_rate")
)

SIGNALS = ("residual_score", "z_score", "iqr_score", "rarity_score")
PEER_STAT_COLUMNS = """peer_mean_log_price, peer_std_log_price, peer_median_price, peer_q1_price, peer_q3_price,
    peer_count"""

DAY = """CASE WHEN regexp_matches(decl_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND decl_date NOT LIKE '0000%'
    THEN try_cast(left(decl_date, 10) AS DATE) END"""
MONTH = "coalesce(strftime(day, '%Y-%m'), 'UNKNOWN')"

Z_SCORE = """CASE WHEN peer_gaussian_ok AND peer_std_log_price > 0
    THEN round(abs(log_price - peer_mean_log_price) / peer_std_log_price, 9) ELSE 0 END"""
IQR_SCORE = """coalesce(round(
    greatest(0, peer_q1_price - 1.5 * (peer_q3_price - peer_q1_price) - price_per_kg,
        price_per_kg - (peer_q3_price + 1.5 * (peer_q3_price - peer_q1_price)))
    / (peer_q3_price - peer_q1_price + 1e-9), 9), 0)"""
RARITY_SCORE = "1 / (coalesce(peer_count, 0) + 1)"
EXPLANATION = """if(NOT flag, '', coalesce(nullif(concat_ws('; ',
    if(z_score_norm >= 0.6, 'Unit price significantly deviates from peer average', NULL),
    if(iqr_score_norm >= 0.6, 'Unit price lies outside robust peer IQR range', NULL),
    if(residual_score_norm >= 0.6,
        'Value inconsistent with expected based on shipment characteristics', NULL),
    if(rarity_score_norm >= 0.6, 'Rare product-origin combination', NULL)), ''),
    'Combined signals indicate elevated anomaly risk'))"""

PARSED = f"""
    parsed AS (SELECT * REPLACE ({_NUMERIC_CASTS}) FROM declarations),
    medians AS (
        SELECT coalesce(median(net_mass), 0) AS mass_median, coalesce(median(item_price), 0) AS price_median
        FROM parsed WHERE product_code IS NOT NULL AND origin IS NOT NULL)"""
UNCLEANED = f"""{PARSED},
    uncleaned AS (
        SELECT *, if(net_mass > 0 AND isfinite(item_price / net_mass), item_price / net_mass, NULL)
                AS price_per_kg,
            ln(1 + greatest(0, price_per_kg)) AS log_price
        FROM parsed)"""
CLEANED = f"{PARSED}, cleaned AS ({_cleaning_sql('parsed')})"
PEERS = f"{CLEANED}, {peers('peers', 'cleaned')}"
SCORED = f"{CLEANED}, {scoring_ctes('scored', 'cleaned')}"

MESSAGES = f"""
    feed AS (SELECT DISTINCT * FROM declaration_feed),
    filings AS (SELECT * REPLACE ({_NUMERIC_CASTS}) FROM feed WHERE change_type != 'cancel'),
    messages AS ({_cleaning_sql("filings")})"""
MESSAGES_WITH_PEER_STATS = f"""{PEERS}, {MESSAGES},
    compared AS (
        SELECT *, {IQR_SCORE} AS iqr_score, {RARITY_SCORE} AS rarity_score
        FROM messages LEFT JOIN peers USING ({PEER_KEYS}))"""
WITH_NEW_FILINGS = f"""{MESSAGES},
    together AS (FROM cleaned UNION ALL BY NAME FROM messages WHERE change_type = 'new')"""
