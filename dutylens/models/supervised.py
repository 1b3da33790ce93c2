"""Supervised models trained on inspection results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, with_columns, double, records, text
from dutylens.models.validation import split_by_day
from dutylens.operators.joins import lookup
from dutylens.operators.metrics import with_labels
from dutylens.workspace import MaterializedTable, snapshot

BLENDED_NORM_COLUMNS = ("residual_score_norm", "iqr_score_norm", "rarity_score_norm")

_L2_PENALTY = 0.001

# Additive smoothing: per-trader means are shrunk as if each trader had this many extra zero-valued rows.
_TRADER_PRIOR_ROWS = 10

_MEDIAN_GAP_EXPR = "(log_price_per_kg - log1p(peer_median_price))"
_PEER_SPREAD_EXPR = "(log1p(peer_q3_price) - log1p(peer_q1_price) + 0.05D)"
_ROW_FEATURES = {
    "undervaluation": f"least(1D, greatest(0D, -{_MEDIAN_GAP_EXPR}))",
    "overvaluation": f"least(1D, greatest(0D, {_MEDIAN_GAP_EXPR}))",
    "spreads_below": f"least(4D, greatest(0D, -{_MEDIAN_GAP_EXPR} / {_PEER_SPREAD_EXPR}))",
    "likely_slip": f"int(abs({_MEDIAN_GAP_EXPR}) > 2)",
    "rerouted": "int(departure != origin)",
    "taxed": "log1p(greatest(0D, tax_rate))",
    "lot_size": "log_mass",
    "group_size": "log1p(peer_count)",
    **{name: name for name in BLENDED_NORM_COLUMNS},
}

# Columns of the scored table that :func:`predict_fraud` requires.
CLASSIFIER_INPUTS = (
    "declaration_id",
    "decl_date",
    "departure",
    "origin",
    "tax_rate",
    "importer_id",
    "seller_id",
    "log_price_per_kg",
    "log_mass",
    "peer_median_price",
    "peer_q1_price",
    "peer_q3_price",
    "peer_count",
    *BLENDED_NORM_COLUMNS,
)


def _fit_logistic(
    labelled_df: DataFrame, feature_cols: Sequence[str]
) -> tuple[list[float], MaterializedTable]:
    """Fit a logistic regression and return its weights (intercept first) and materialized training set.

    The weight list is empty unless both classes are present.
    """
    train_table = snapshot(
        labelled_df.select(*feature_cols, "label"), positives="count_if(label = 1)"
    )
    if not 0 < train_table.metrics["positives"] < train_table.rows:
        return [], train_table
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_table.df)
    estimator = LogisticRegression(
        regParam=_L2_PENALTY, standardization=False, maxIter=500, tol=1e-12
    )
    model = estimator.fit(assembled_df)
    return [model.intercept, *model.coefficients], train_table


def fit_signal_weights(labelled_df: DataFrame) -> DataFrame:
    """Estimate odds ratios for the intercept and the three blended signals from inspection labels."""
    weights, train_table = _fit_logistic(labelled_df, BLENDED_NORM_COLUMNS)
    terms_expr = records(
        {
            "term": text(term),
            "odds_ratio": double(ratio),
            "train_rows": f"{train_table.rows}L",
        }
        for term, ratio in zip_longest(
            ("intercept", *BLENDED_NORM_COLUMNS), map(math.exp, weights)
        )
    )
    return labelled_df.sparkSession.sql(f"SELECT {terms_expr}")


def predict_fraud(
    scored_df: DataFrame, inspections_df: DataFrame, first_test_day: datetime.date
) -> DataFrame:
    """Return rows dated on or after ``first_test_day`` with their fraud probability and ``label``, if any.

    Features do not depend on labels: they describe a price relative to its peer group and the overall
    pricing of its importer and seller. To prevent label leakage, declarations that also have a row
    in the test period are excluded from training.
    """
    features_df = with_columns(
        scored_df,
        **{name: f"coalesce({expr}, 0D)" for name, expr in _ROW_FEATURES.items()},
    )
    feature_cols, enriched_df = list(_ROW_FEATURES), features_df
    for trader_col in ("importer_id", "seller_id"):
        trader_aggs = {
            f"{trader_col}_{name}": f"sum({name}) / (count(*) + {_TRADER_PRIOR_ROWS})"
            for name in ("undervaluation", "spreads_below")
        }
        trader_stats = snapshot(
            aggregate(
                features_df.filter(f"{trader_col} IS NOT NULL"),
                [trader_col],
                **trader_aggs,
            )
        )
        enriched_df = lookup(enriched_df, trader_stats, [trader_col]).fillna(
            0.0, list(trader_aggs)
        )
        feature_cols += trader_aggs

    train_df, test_df = split_by_day(enriched_df, first_test_day)
    test_ids_df = (
        split_by_day(scored_df, first_test_day)[1].select("declaration_id").distinct()
    )
    train_inspections_df = inspections_df.join(test_ids_df, "declaration_id", "anti")
    weights, train_table = _fit_logistic(
        with_labels(train_df, train_inspections_df), feature_cols
    )
    if weights:
        log_odds_expr = " + ".join(
            f"{double(weight)} * {term}"
            for weight, term in zip(weights, ["1", *feature_cols])
        )
        probability_expr = f"1 / (1 + exp(-({log_odds_expr})))"
    else:
        probability_expr = double(
            (train_table.metrics["positives"] + 1) / (train_table.rows + 2)
        )
    predictions_df = with_columns(test_df, fraud_probability=probability_expr).select(
        *scored_df.columns, "fraud_probability"
    )
    return with_labels(predictions_df, inspections_df, "left")
