"""Tests for which columns are materialized during scoring."""

from __future__ import annotations

from dutylens import scoring
from dutylens.config import MODEL_FREE_SETTINGS
from dutylens.operators.features import PRICE_FEATURES
from tests.support import assert_same_rows


def test_derived_columns_are_recomputed_instead_of_materialized(spark, monkeypatch):
    fields = (
        "id AS row_id",
        "nullif(string(id % 3), '0') AS product_code",
        "'DE' AS origin",
        "2D AS net_mass",
    )
    input_df = spark.range(120).selectExpr(
        *fields, "IF(id = 7, 9000D, 1000 + id) AS item_price"
    )
    expected_df = scoring.score(
        input_df, MODEL_FREE_SETTINGS, ["row_id", *scoring.SCORE_COLUMNS]
    ).rows
    snapshot_cols = []
    original_snapshot = scoring.snapshot
    monkeypatch.setattr(
        scoring,
        "snapshot",
        lambda df: snapshot_cols.append(set(df.columns)) or original_snapshot(df),
    )
    scores = scoring.score(input_df, MODEL_FREE_SETTINGS)
    assert not set.union(*snapshot_cols) & {*PRICE_FEATURES, "peer_gaussian_ok"}
    assert not snapshot_cols[-1] & {"z_score", "iqr_score", "rarity_score"}
    assert "Join" not in scores.ranking._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        scores.rows.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )
