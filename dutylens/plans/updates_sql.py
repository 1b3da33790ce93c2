"""DuckDB reference queries for the contents of the stored tables after an update."""

from dutylens.plans.inputs_sql import (
    CLEANED,
    EXPLANATION,
    MONTH,
    PEER_KEYS,
    SCORED,
    PEER_STAT_COLUMNS,
    WITH_NEW_FILINGS,
    peers,
    scoring_ctes,
    build_query,
)

MERGE_FEED_CHANGES = build_query(
    """latest AS (
        FROM (FROM declarations WHERE declaration_id IS NOT NULL UNION ALL BY NAME FROM declaration_feed)
        QUALIFY row_number() OVER (PARTITION BY declaration_id ORDER BY
            revision DESC NULLS LAST, received_at DESC, message_id DESC, row_id DESC) = 1)""",
    f"""SELECT declaration_id, message_id, revision, decl_date, {PEER_KEYS}, net_mass, item_price
    FROM latest WHERE change_type IS DISTINCT FROM 'cancel'""",
)

REFRESH_PEER_STATS = build_query(
    CLEANED,
    WITH_NEW_FILINGS,
    peers("peers", "together"),
    f"sources AS (SELECT {PEER_KEYS}, count(message_id) AS added_rows, count(row_id) AS stored_rows "
    "FROM together GROUP BY ALL)",
    f"""SELECT {PEER_KEYS}, {PEER_STAT_COLUMNS}, added_rows,
        if(stored_rows = 0, 'inserted', if(added_rows > 0, 'updated', 'unchanged')) AS status
    FROM peers JOIN sources USING ({PEER_KEYS})""",
)

FLAG_CHANGES_AFTER_APPEND = build_query(
    SCORED,
    WITH_NEW_FILINGS,
    scoring_ctes("rescored", "together", order="row_id NULLS LAST, message_id"),
    """SELECT row_id, if(b.flag, 'raised', 'cleared') AS flag_change,
        a.risk_score AS risk_before, b.risk_score AS risk_after
    FROM scored a JOIN rescored b USING (row_id) WHERE a.flag != b.flag""",
)

MONTHLY_SCORING_BACKFILL = build_query(
    CLEANED,
    scoring_ctes("scored", "cleaned", scope=MONTH),
    f"""SELECT row_id, scope AS decl_month, peer_count, risk_score, {EXPLANATION} AS explanation
    FROM scored WHERE flag""",
)
