"""DuckDB reference queries for the ranking and flagging jobs."""

from dutylens.plans.inputs_sql import (
    EXPLANATION,
    SCORED,
    UNCLEANED,
    average_rank_expr,
    build_query,
    top_count,
)


def _norm(column: str) -> str:
    return f"if({column} IS NULL, 0, {average_rank_expr(column)} / count({column}) OVER ())"


MODEL_FREE_RISK = build_query(
    SCORED,
    """SELECT row_id, residual_score, residual_score_norm, z_score_norm, iqr_score_norm,
        rarity_score_norm, risk_score, flag
    FROM scored""",
)

EXPLAIN_FLAGS = build_query(
    SCORED, f"SELECT row_id, flag, {EXPLANATION} AS explanation FROM scored"
)

FLAG_TOP_IQR = build_query(
    SCORED,
    f"""SELECT row_id, iqr_score, row_number() OVER (ORDER BY iqr_score DESC, row_id) <= {top_count("n", 5)} AS flag
    FROM scored_ranks""",
)

RANK_NORMALIZE = build_query(
    UNCLEANED,
    f"""SELECT row_id, price_per_kg, {_norm("price_per_kg")} AS price_norm,
        tax_rate, {_norm("tax_rate")} AS tax_rate_norm
    FROM uncleaned""",
)

MINMAX_NORMALIZE = build_query(
    UNCLEANED,
    "filled AS (SELECT *, coalesce(price_per_kg, 0) AS x FROM uncleaned)",
    "extremes AS (SELECT min(x) AS low, max(x) AS high FROM filled)",
    """SELECT row_id, price_per_kg,
        if(high - low <= 1e-8 + 1e-5 * abs(low), 0, (x - low) / (high - low)) AS price_scaled
    FROM filled, extremes""",
)
