"""Test the passes that compute feature statistics over a model's training data."""

from __future__ import annotations

from dataclasses import astuple

import numpy as np
import pytest

from dutylens.config import ModelSettings, Settings
from dutylens.models import price_model
from dutylens.models.validation import cross_validate
from dutylens.operators.cleaning import CleaningResult
from dutylens.scoring import prepare_peer_features, with_features


def make_training_df(spark, mass_expr="1D + id % 7"):
    key_exprs = (
        "id AS row_id",
        "id AS declaration_id",
        "string(int(sqrt(id))) AS product_code",
        "'DE' AS origin",
    )
    return spark.range(0, 98, 1, 2).selectExpr(
        *key_exprs, f"{mass_expr} AS net_mass", "1e9D + id * id AS item_price"
    )


@pytest.fixture
def joins(monkeypatch):
    """Record whether the optimized plan of each DataFrame passed to grid_histograms contains a join."""
    has_join = []
    original_grid_histograms = price_model.grid_histograms

    def spy_grid_histograms(df, *args):
        has_join.append("Join" in df._jdf.queryExecution().optimizedPlan().toString())
        return original_grid_histograms(df, *args)

    monkeypatch.setattr(price_model, "grid_histograms", spy_grid_histograms)
    return has_join


@pytest.mark.parametrize(
    ("mass", "overflows"),
    [("1D + id % 7", False), ("IF(id % 9 = 0, 1e-305D, 2D)", True)],
)
def test_group_level_peer_feature_stats_match_row_level_stats(
    spark, joins, mass, overflows
):
    cleaned_df = make_training_df(spark, mass)
    features_df, peers = prepare_peer_features(cleaned_df)
    imputation, histograms, typical_value = price_model.fit_imputation(
        with_features(cleaned_df), peers=peers
    )
    assert any(joins) == overflows
    row_imputation, row_histograms, row_typical_value = price_model.fit_imputation(
        features_df
    )
    assert (imputation, list(histograms), typical_value) == (
        row_imputation,
        list(row_histograms),
        row_typical_value,
    )
    for name, expected in row_histograms.items():
        np.testing.assert_array_equal(astuple(histograms[name]), astuple(expected))


def test_cross_validation_computes_feature_stats_without_joins(spark, joins):
    predictions_df = cross_validate(
        CleaningResult(make_training_df(spark), {}, ("row_id",)),
        2,
        Settings(model=ModelSettings(trees=1)),
    )
    assert joins and not any(joins)
    assert predictions_df.filter("expected_log_price BETWEEN 18 AND 22").count() == 98
