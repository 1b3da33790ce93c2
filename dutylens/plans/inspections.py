"""Jobs that evaluate the signals and the combined risk score, mostly against inspection labels."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from dutylens.analysis import reports, tuning
from dutylens.config import DEFAULT_SETTINGS
from dutylens.models import supervised
from dutylens.operators import metrics
from dutylens.operators.ranks import rank_column
from dutylens.operators.risk import filter_flagged
from dutylens.operators.signals import SIGNALS, with_z_score
from dutylens.plans.inputs import (
    FIRST_TEST_DAY,
    load_cleaned_history,
    load_scored_history,
)
from dutylens.scoring import prepare_peer_features, with_signals
from dutylens.sources.tables import read_table
from dutylens.workspace import job, snapshot


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return model-free scores for the rows that have an inspection label."""
    scored_df = load_scored_history(
        spark, data_dir, "row_id", "declaration_id", *columns
    )
    return snapshot(
        metrics.with_labels(scored_df, read_table(spark, data_dir, "inspections"))
    ).df


@job
def evaluate_ranking(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 2, 5, 10, 20, 50)
) -> DataFrame:
    """Compute precision@k and recall@k of the model-free ranking at several inspection budgets."""
    top_fractions = [Fraction(percent, 100) for percent in percents]
    metrics_df = metrics.compute_precision_recall_at_k(
        _load_labelled_scores(spark, data_dir, "risk_score"),
        ["risk_score"],
        "label",
        top_fractions,
        DEFAULT_SETTINGS.id_columns,
    )
    return metrics_df.selectExpr(
        "int(rint(share * 100)) AS k_percent",
        "k",
        "hits",
        "positives",
        "precision_at_k",
        "recall_at_k",
    )


@job
def signal_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each signal and for the combined risk score."""
    z_score_inputs = (
        "log_price_per_kg",
        "peer_mean_log_price",
        "peer_std_log_price",
        "peer_gaussian_ok",
    )
    score_columns = [*SIGNALS, "risk_score"]
    labelled_df = with_z_score(
        _load_labelled_scores(spark, data_dir, *score_columns, *z_score_inputs),
        gate=True,
    )
    return metrics.compute_auc_metrics(labelled_df, score_columns, "label")


@job
def weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall over a grid of signal weights to check whether the defaults are best."""
    return tuning.sweep_weights(
        _load_labelled_scores(spark, data_dir, *map(rank_column, SIGNALS))
    )


@job
def signal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redundancy among the four signals by pairwise rank correlation and top-k overlap."""
    features_df, _ = prepare_peer_features(load_cleaned_history(spark, data_dir).rows)
    return tuning.compare_signals(with_signals(features_df, gate=True))


@job
def reason_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows per explanation and compute the rate at which inspections confirmed them."""
    flagged_df = filter_flagged(
        load_scored_history(spark, data_dir, "declaration_id", "flag", "explanation")
    )
    inspections_df = read_table(spark, data_dir, "inspections")
    return reports.hit_rates_by_reason(
        metrics.with_labels(flagged_df, inspections_df, "left")
    )


@job
def precision_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for precision in the top 10% to distinguish improvement from noise."""
    return tuning.bootstrap_precision(
        _load_labelled_scores(spark, data_dir, "risk_score")
    )


@job
def learned_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the three risk score signals by logistic regression on inspection labels."""
    return supervised.fit_signal_weights(
        _load_labelled_scores(spark, data_dir, *supervised.BLENDED_NORM_COLUMNS)
    )


@job
def fraud_classifier(
    spark: SparkSession, data_dir: str, first_test_day: datetime.date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on earlier inspections and predict the fraud probability of declarations in the test period."""
    scored_df = load_scored_history(
        spark, data_dir, "row_id", *supervised.CLASSIFIER_INPUTS
    )
    inspections_df = read_table(spark, data_dir, "inspections")
    predictions_df = supervised.predict_fraud(scored_df, inspections_df, first_test_day)
    return predictions_df.select("row_id", "label", "fraud_probability")
