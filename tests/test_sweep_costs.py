"""Tests for computation shared across the configurations of a parameter sweep."""

from __future__ import annotations

from dataclasses import replace

from dutylens.analysis.tuning import sweep_injection
from dutylens.config import MODEL_FREE_SETTINGS, InjectionSettings
from dutylens.operators import injection
from dutylens.scoring import run_trial


def test_sweep_computes_baselines_once_per_share_and_matches_standalone_trial(
    spark, monkeypatch
):
    fields = (
        "id AS row_id",
        "string(id % 3) AS product_code",
        "'DE' AS origin",
        "1D AS net_mass",
    )
    df = spark.range(400).selectExpr(*fields, "1000D + id AS item_price")
    calls = []
    original_baselines = injection.robust_baselines
    standalone_trial = run_trial(
        df,
        replace(
            MODEL_FREE_SETTINGS,
            injection=InjectionSettings(0.25, borderline_factor=2.4),
        ),
        [],
    )
    monkeypatch.setattr(
        injection,
        "robust_baselines",
        lambda *args: calls.append(args) or original_baselines(*args),
    )
    sweep_df = sweep_injection(df, [25], [6, 24])
    assert len(calls) == 1
    assert (
        sweep_df.filter("factor_tenths = 24").first().hits
        == standalone_trial.metrics.first().hits
    )
