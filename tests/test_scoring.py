"""End-to-end scoring tests against hand-computed values and realistic data."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest

from dutylens import GaussianRule, ModelSettings, RiskWeights, Settings, score
from dutylens.config import MODEL_FREE_SETTINGS
from dutylens.functions.reasons import DEFAULT_REASON, REASONS
from dutylens.operators.peers import PEER_STATISTICS, evaluate_gaussian_gate
from dutylens.plans import risk
from dutylens.scoring import SCORE_COLUMNS
from tests.support import assert_close, rms, create_dataframe

# (product, origin, mass, prices). Cases: outlier, typical group, zero IQR, constant price, two rows, single row.
GROUPS = [
    ("010121", "KR", 1, [10, 11, 12, 13, 100]),
    ("020130", "CN", 2, [16, 18, 20, 22, 24]),
    ("030211", "US", 1, [5, 5, 5, 5, 6]),
    ("040110", "JP", 4, [28] * 5),
    ("050100", "DE", 1, [2, 4]),
    ("060110", "NA", 10, [500]),
]


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(*attributes, price) for *attributes, prices in GROUPS for price in prices]
    schema = "row_id long, product_code string, origin string, net_mass double, item_price double"
    return create_dataframe(
        spark, schema, [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    )


def collect_scores_by_id(scores):
    return scores.rows.toPandas().set_index("row_id").sort_index()


def test_scores_flags_and_reasons_match_hand_computed_values(tiny):
    scores = score(tiny, replace(MODEL_FREE_SETTINGS, flagged_share=0.1))
    rows = collect_scores_by_id(scores)
    assert scores.rows.columns == [*tiny.columns, *SCORE_COLUMNS]
    assert (scores.row_count, scores.gaussian_valid) == (23, False)
    assert scores.rows.schema["risk_score"].metadata == {
        "gaussian_valid": False,
        "price_model": "peer_mean",
    }
    assert set(rows.z_score_norm) == {12 / 23}
    expected = [0.873913, 0.734783, 0.682609, 0.682609, 0.665217, 0.452174, 0.343478]
    assert list(rows.risk_score[[5, 15, 21, 22, 1, 23, 16]]) == pytest.approx(
        expected, abs=1e-6
    )
    assert list(rows.index[rows.flag]) == [5, 15, 21]
    assert (
        rows.explanation[5]
        == f"{REASONS['iqr_score_norm']}; {REASONS['residual_score_norm']}"
    )
    assert (
        rows.explanation[21]
        == f"{REASONS['residual_score_norm']}; {REASONS['rarity_score_norm']}"
    )
    assert rows.explanation[22] == ""


def test_applies_custom_gaussian_threshold_and_weights(tiny):
    settings = replace(
        MODEL_FREE_SETTINGS,
        gaussian=GaussianRule(min_ok_share=0.3),
        weights=RiskWeights(0, 1 / 3, 0, 2),
        flagged_share=1,
    )
    rows = collect_scores_by_id(score(tiny, settings))
    assert list(rows.z_score[rows.z_score > 0].round(5)) == [
        1.32314,
        0.59815,
        0.05768,
        0.65641,
        1.20719,
    ]
    assert_close(rows.risk_score, rows.z_score_norm / 3 + 2 * rows.rarity_score_norm)
    assert rows.explanation[16] == DEFAULT_REASON


def test_model_fitting_requires_at_least_ten_rows(tiny):
    small_model_settings = Settings(model=ModelSettings(trees=2, depth=2))
    assert (
        score(tiny.where("row_id <= 10"), small_model_settings).model.algorithm
        == "boosted"
    )
    scores = score(tiny.where("row_id <= 9"))
    assert scores.model.algorithm == "unfitted"
    assert set(collect_scores_by_id(scores).residual) == {0}


@pytest.mark.parametrize(
    ("passing", "groups", "valid"), [(7, 10, True), (6, 10, False), (0, 0, False)]
)
def test_gaussian_gate_requires_70_percent_of_groups_to_pass(
    spark, passing, groups, valid
):
    group_stats_df = spark.range(groups).selectExpr(
        f"id < {passing} AS peer_gaussian_ok"
    )
    assert evaluate_gaussian_gate(group_stats_df).first().gaussian_valid is valid


@pytest.mark.parametrize(
    "build",
    [
        lambda: Settings(flagged_share=5),
        lambda: Settings(peer_keys=()),
        lambda: ModelSettings("forest"),
        lambda: ModelSettings(depth=7),
        lambda: ModelSettings(learning_rate=0),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_scores_are_consistent_with_boosted_residuals(request, name):
    folder = request.getfixturevalue(name)
    rows = folder.frame(risk.score_declarations, "row_id")
    reference = folder.scored()
    for column in (
        *PEER_STATISTICS,
        "z_score",
        "iqr_score",
        "iqr_score_norm",
        "rarity_score_norm",
    ):
        assert_close(rows[column], reference[column], column)
    assert rms(rows.residual) < rms(reference.residual_score)

    ranks = rows.residual.abs().rank()
    weighted_rank_sum = (
        2 * ranks + 2 * reference.iqr_score_rank + reference.rarity_score_rank
    )
    assert_close(rows.rank_score, ranks / len(rows))
    assert_close(rows.risk_score, weighted_rank_sum / (5 * len(rows)))
    assert set(rows.index[rows.flag]) == set(
        weighted_rank_sum.nlargest(math.ceil(len(rows) / 20)).index
    )
    assert ((rows.explanation != "") == rows.flag).all()
