"""Test that the candidate models in a backtest reuse shared computation."""

from __future__ import annotations

import datetime

from dutylens.config import ModelSettings, Settings
from dutylens.models import price_model
from dutylens.models.validation import backtest


def test_training_histograms_are_computed_once_for_all_candidates(spark, monkeypatch):
    exprs = (
        "id AS row_id",
        "string(id % 3) AS product_code",
        "'DE' AS origin",
        "1D + id % 5 AS net_mass",
    )
    dated_df = spark.range(120).selectExpr(
        *exprs, "IF(id < 90, '2024-01-01', '2024-08-01') AS decl_date"
    )
    df = dated_df.selectExpr("*", "net_mass * pow(10, row_id % 3) AS item_price")
    calls, original = [], price_model.grid_histograms
    monkeypatch.setattr(
        price_model,
        "grid_histograms",
        lambda *args: calls.append(args) or original(*args),
    )
    result_df = backtest(
        df,
        datetime.date(2024, 7, 1),
        Settings(model=ModelSettings(trees=1, learning_rate=0.9)),
    )
    rmse = dict(result_df.select("model", "rmse").collect())
    assert len(calls) == 1
    assert (
        max(rmse[name] for name in ("linear", "boosted_depth_3", "boosted_depth_6"))
        < rmse["global_mean"] / 5
    )
    assert (
        result_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
