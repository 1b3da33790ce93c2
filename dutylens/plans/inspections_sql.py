"""DuckDB reference queries for the signal evaluation jobs."""

from dutylens.plans.inputs_sql import (
    EXPLANATION,
    SCORED,
    average_rank_expr,
    build_query,
    top_count,
)

_LABELLED = f"""{SCORED},
    labels AS (
        SELECT declaration_id, max(ground_truth) AS label
        FROM inspections WHERE ground_truth IN (0, 1) GROUP BY 1),
    labelled AS (FROM scored JOIN labels USING (declaration_id)),
    totals AS (SELECT count(*) AS total, count(*) FILTER (label = 1) AS positives FROM labelled)"""

_PRECISION_RECALL = "hits / greatest(1, k) AS precision_at_k, hits / greatest(1, positives) AS recall_at_k"

_SIGNAL_VALUE = """CASE signal WHEN 'residual_score' THEN residual_score WHEN 'z_score' THEN open_z_score
    WHEN 'iqr_score' THEN iqr_score WHEN 'rarity_score' THEN rarity_score ELSE points END"""
_SIGNAL_NAMES = "('residual_score'), ('z_score'), ('iqr_score'), ('rarity_score')"

EVALUATE_RANKING = build_query(
    _LABELLED,
    "ordered AS (SELECT label, row_number() OVER (ORDER BY points DESC, row_id) AS place FROM labelled)",
    f"""cuts AS (
        SELECT *, {top_count("total", "k_percent")} AS k
        FROM totals, (VALUES (1), (2), (5), (10), (20), (50)) budgets(k_percent))""",
    "counted AS (SELECT *, (SELECT count(*) FROM ordered WHERE place <= k AND label = 1) AS hits FROM cuts)",
    f"SELECT k_percent, k, hits, positives, {_PRECISION_RECALL} FROM counted",
)

SIGNAL_AUC = build_query(
    _LABELLED,
    f"signals(signal) AS (VALUES {_SIGNAL_NAMES}, ('risk_score'))",
    f"valued AS (SELECT signal, label, {_SIGNAL_VALUE} AS value FROM labelled, signals)",
    f"""ranked AS (
        SELECT *, {average_rank_expr("value", "signal")} AS place,
            avg(label) OVER (PARTITION BY signal ORDER BY value DESC) AS share
        FROM valued)""",
    """areas AS (
        SELECT signal, avg(share) AS average_precision,
            (sum(place) - positives * (positives + 1) / 2) / (positives * (total - positives)) AS roc_auc
        FROM ranked, totals WHERE label = 1 AND positives < total GROUP BY signal, positives, total)""",
    "SELECT signal, roc_auc, average_precision FROM signals LEFT JOIN areas USING (signal)",
)

WEIGHT_SWEEP = build_query(
    _LABELLED,
    f"""grid AS (
        SELECT a::INT AS residual_percent, b::INT AS iqr_percent, (100 - a - b)::INT AS rarity_percent,
            positives, {top_count("total", 10)} AS k
        FROM range(0, 101, 20) x(a), range(0, 101, 20) y(b), totals WHERE a + b <= 100)""",
    """chosen AS (
        SELECT residual_percent, iqr_percent, label FROM labelled, grid
        QUALIFY k >= row_number() OVER (PARTITION BY residual_percent, iqr_percent ORDER BY
            residual_percent * residual_score_rank + iqr_percent * iqr_score_rank
                + rarity_percent * rarity_score_rank DESC, row_id))""",
    """counted AS (
        SELECT grid.*, count(*) FILTER (label = 1) AS hits
        FROM grid LEFT JOIN chosen USING (residual_percent, iqr_percent) GROUP BY ALL)""",
    f"SELECT * EXCLUDE (positives, k), {_PRECISION_RECALL}, hits = max(hits) OVER () AS is_best FROM counted",
)

SIGNAL_AGREEMENT = build_query(
    SCORED,
    f"signals(signal) AS (VALUES {_SIGNAL_NAMES})",
    f"valued AS (SELECT signal, row_id, n, {_SIGNAL_VALUE} AS value FROM scored, signals)",
    f"""ranked AS (
        SELECT *, {average_rank_expr("value", "signal")} AS place,
            row_number() OVER (PARTITION BY signal ORDER BY value DESC, row_id) <= {top_count("n", 5)} AS in_top
        FROM valued)""",
    """SELECT x.signal AS signal_a, y.signal AS signal_b,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
            round(corr(a.place, b.place), 9), NULL) AS rank_correlation,
        count(*) FILTER (a.in_top AND b.in_top) AS shared_top
    FROM signals x JOIN signals y ON x.signal < y.signal
        LEFT JOIN ranked a ON a.signal = x.signal
        LEFT JOIN ranked b ON b.signal = y.signal AND b.row_id = a.row_id
    GROUP BY 1, 2""",
)

REASON_HIT_RATES = build_query(
    _LABELLED,
    f"""SELECT {EXPLANATION} AS explanation, count(*) AS flagged_count, count(label) AS labelled_count,
        count(*) FILTER (label = 1) AS confirmed_count, avg(label) AS hit_rate
    FROM scored LEFT JOIN labels USING (declaration_id) WHERE flag GROUP BY 1""",
)
