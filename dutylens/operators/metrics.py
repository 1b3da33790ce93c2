"""Ranking metrics for evaluating scores against binary labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dutylens.functions.numbers import safe_ratio
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    alias_exprs,
    quoted,
    records,
    text,
)
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_running_totals
from dutylens.operators.selection import (
    build_top_k_conditions,
    top_count,
    top_count_expr,
)
from dutylens.workspace import snapshot


def with_labels(df: DataFrame, inspections: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``label``: 1 if any inspection found a misdeclaration, else 0 if one found the declaration compliant.

    An inner join keeps only the labelled rows; a left join keeps the others with a NULL label.
    """
    valid_inspections = inspections.filter(
        "declaration_id IS NOT NULL AND ground_truth IN (0, 1)"
    )
    labels = snapshot(
        aggregate(valid_inspections, ["declaration_id"], label="max(ground_truth)")
    )
    return lookup(df, labels, ["declaration_id"], how)


def compute_precision_recall_at_k(
    df: DataFrame,
    score_cols: Sequence[str],
    label_col: str,
    shares: Sequence[float],
    id_cols: Sequence[str],
) -> DataFrame:
    """Return hits, precision@k and recall@k, with one row per score column and top share.

    Both metrics are 0 if the table is empty or has no positives. One aggregation covers all cutoffs.
    """
    conditions = build_top_k_conditions(
        df, score_cols, lambda n: [top_count(n, s) for s in shares], id_cols
    )
    cutoffs = [
        (score, share, in_top_k)
        for score in score_cols
        for share, in_top_k in zip(shares, conditions[score])
    ]
    flagged = df.withColumns(
        {f"_top_{index}": in_top_k for index, (_, _, in_top_k) in enumerate(cutoffs)}
    )
    is_positive = f"int({quoted(label_col)}) = 1"
    totals = flagged.selectExpr(
        "count(*) AS row_count",
        f"count_if({is_positive}) AS positives",
        *(
            f"count_if(_top_{index} AND {is_positive}) AS _hits_{index}"
            for index in range(len(cutoffs))
        ),
    )
    unpivot_expr = records(
        {
            "score": text(score),
            "share": double(share),
            "k": top_count_expr("row_count", share),
            "hits": f"_hits_{index}",
        }
        for index, (score, share, _) in enumerate(cutoffs)
    )
    return with_columns(
        totals.selectExpr("row_count", "positives", unpivot_expr),
        precision_at_k=safe_ratio("hits", "k"),
        recall_at_k=safe_ratio("hits", "positives"),
    )


def compute_auc_metrics(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the exact ROC AUC and average precision per score, or NULLs unless both classes are present."""
    unpivoted = df.selectExpr(
        f"{quoted(label_col)} AS label",
        records(
            {"signal": text(score), "value": quoted(score)} for score in score_cols
        ),
    )
    label_counts = aggregate(
        unpivoted,
        ["signal", "value"],
        hits="count_if(label = 1)",
        misses="count_if(label = 0)",
    )
    cumulative_counts = with_running_totals(
        with_columns(label_counts, descent="-value"),
        ["signal"],
        ["descent"],
        hits_so_far="hits",
        misses_so_far="misses",
    )
    sum_terms = {
        "positives": "hits",
        "negatives": "misses",
        "ordered_pairs": "misses * (hits_so_far - hits / 2D)",
        "precisions": "hits * try_divide(hits_so_far, hits_so_far + misses_so_far)",
    }
    totals = cumulative_counts.selectExpr(
        *alias_exprs(
            {
                f"{name}_{index}": f"sum(double({term})) FILTER (WHERE signal = {text(score)})"
                for index, score in enumerate(score_cols)
                for name, term in sum_terms.items()
            }
        )
    )
    unpivot_expr = records(
        {"signal": text(score), **{name: f"{name}_{index}" for name in sum_terms}}
        for index, score in enumerate(score_cols)
    )
    return totals.selectExpr(unpivot_expr).selectExpr(
        "signal",
        "try_divide(ordered_pairs, positives * negatives) AS roc_auc",
        "IF(negatives > 0, try_divide(precisions, positives), NULL) AS average_precision",
    )
