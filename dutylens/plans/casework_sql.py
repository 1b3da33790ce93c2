"""DuckDB reference queries for the casework jobs."""

from dutylens.plans.inputs_sql import MONTH, PEER_KEYS, SCORED, build_query, top_count

COMPARABLE_DECLARATIONS = build_query(
    SCORED,
    f"""pairs AS (
        SELECT a.row_id, b.row_id AS other_row_id, round(abs(a.net_mass - b.net_mass), 6) AS mass_gap,
            b.price_per_kg AS other_price_per_kg
        FROM scored a JOIN scored b USING ({PEER_KEYS}) WHERE a.flag AND NOT b.flag)""",
    """SELECT row_id,
        (row_number() OVER (PARTITION BY row_id ORDER BY mass_gap, other_row_id))::INT AS match_rank,
        other_row_id, mass_gap, other_price_per_kg
    FROM pairs QUALIFY match_rank <= 5""",
)

DUTY_AT_RISK = build_query(
    SCORED,
    f"""SELECT row_id, {PEER_KEYS}, (peer_median_price - price_per_kg) * net_mass AS value_gap,
        coalesce(tax_rate, if(isfinite(general_rate), general_rate, NULL)) AS applied_rate,
        value_gap * applied_rate / 100 AS duty_gap
    FROM scored LEFT JOIN tariff_codes USING (product_code)
    WHERE flag AND price_per_kg < peer_median_price""",
)

OFFICE_INSPECTION_QUEUE = build_query(
    SCORED,
    "weekly AS (SELECT *, date_trunc('week', day)::DATE AS week_start FROM scored WHERE day IS NOT NULL)",
    f"""SELECT office_id, week_start,
        (row_number() OVER (PARTITION BY office_id, week_start ORDER BY points DESC, row_id))::INT
            AS queue_rank,
        row_id, risk_score, flag AS national_flag
    FROM weekly QUALIFY queue_rank <= {top_count("count(*) OVER (PARTITION BY office_id, week_start)", 5)}""",
)

FLAG_RATE_ROLLUP = build_query(
    SCORED,
    "levels(report_level, depth) AS (VALUES ('total', 0), ('district', 1), ('office', 2), ('chapter', 3))",
    """SELECT report_level, if(depth >= 1, coalesce(district, 'UNKNOWN'), 'ALL') AS district,
        if(depth >= 2, office_id, 'ALL') AS office_id,
        if(depth >= 3, left(product_code, 2), 'ALL') AS chapter,
        count(*) AS row_count, count(*) FILTER (flag) AS flagged_count, avg(flag::INT) AS flag_rate,
        sum(if(flag, item_price, 0)) AS flagged_value, avg(risk_score) AS mean_risk
    FROM scored LEFT JOIN customs_offices USING (office_id), levels GROUP BY 1, 2, 3, 4""",
)

MONTHLY_RISK_DRIFT = build_query(
    SCORED,
    f"binned AS (SELECT *, {MONTH} AS decl_month, ceil(points / n) AS own_bin FROM scored)",
    "spread AS (SELECT decl_month, bin, (own_bin = bin)::INT AS inside FROM binned, range(1, 11) bins(bin))",
    "overall AS (SELECT bin, greatest(0.0001, avg(inside)) AS b FROM spread GROUP BY ALL)",
    "monthly AS (SELECT decl_month, bin, greatest(0.0001, avg(inside)) AS a FROM spread GROUP BY ALL)",
    """indexes AS (
        SELECT decl_month, sum((a - b) * ln(a / b)) AS stability_index
        FROM monthly JOIN overall USING (bin) GROUP BY 1)""",
    """SELECT decl_month, count(*) AS row_count, avg(flag::INT) AS flag_rate, avg(risk_score) AS mean_risk,
        stability_index
    FROM binned JOIN indexes USING (decl_month) GROUP BY ALL""",
)

IMPORTER_RISK_PROFILE = build_query(
    SCORED,
    f"""SELECT importer_id, count(*) AS row_count, count(*) FILTER (flag) AS flagged_count,
        avg(risk_score) AS mean_risk, count(DISTINCT ({PEER_KEYS})) FILTER (flag) AS flagged_groups,
        count(DISTINCT date_trunc('month', day)) FILTER (flag) AS flagged_months,
        first(row_id ORDER BY points DESC, row_id) AS riskiest_row_id
    FROM scored WHERE importer_id IS NOT NULL GROUP BY 1""",
)

FLAGGED_TRADER_NETWORKS = build_query(
    SCORED,
    """links AS (
        SELECT importer_id, seller_id, count(*) AS flags
        FROM scored WHERE flag AND importer_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2)""",
    """neighbours AS (
        SELECT DISTINCT a.importer_id, b.importer_id AS other FROM links a JOIN links b USING (seller_id))""",
    """reached(importer_id, start) AS (
        SELECT importer_id, importer_id FROM neighbours GROUP BY 1 HAVING min(other) = importer_id
        UNION SELECT other, start FROM reached JOIN neighbours USING (importer_id))""",
    "members AS (SELECT importer_id, min(start) AS network_importer_id FROM reached GROUP BY 1)",
    """networks AS (
        SELECT network_importer_id, count(DISTINCT importer_id) AS importer_count,
            count(DISTINCT seller_id) AS seller_count, sum(flags)::BIGINT AS flagged_count
        FROM members JOIN links USING (importer_id) GROUP BY 1)""",
    "SELECT * FROM members JOIN networks USING (network_importer_id)",
)
