"""Test iterative, ML, sampling and approximate jobs against brute-force results or their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from dutylens.models.novelty import add_novelty_score
from dutylens.models.supervised import (
    BLENDED_NORM_COLUMNS,
    CLASSIFIER_INPUTS,
    predict_fraud,
)
from dutylens.plans import (
    baselines,
    casework,
    estimates,
    inputs_sql,
    inspections,
    peers,
    preparation,
    prices,
)
from dutylens.plans.inputs import FIRST_TEST_DAY, load_scored_history
from dutylens.sources.tables import read_table
from tests import brute_force
from tests.support import DataFolder, assert_close, collect_column

PEER_KEYS = ["product_code", "origin"]
JOBS = (
    baselines.iterative_fence_trimming,
    baselines.robust_peer_location,
    baselines.peer_price_tiers,
    baselines.product_origin_effects,
    casework.trader_risk_propagation,
    inspections.learned_risk_weights,
    inspections.precision_bootstrap_interval,
    inspections.fraud_classifier,
    prices.multivariate_anomaly_score,
    estimates.approx_peer_quartiles,
    estimates.approx_fill_medians,
    estimates.approx_risk_flags,
    estimates.approx_peer_group_counts,
    peers.sample_peer_groups,
    preparation.sample_rows,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request) -> DataFolder:
    return request.getfixturevalue(request.param).start(JOBS)


def labelled(folder: DataFolder) -> pd.DataFrame:
    outcomes = folder.sql("FROM inspections WHERE ground_truth IN (0, 1)").to_pandas()
    rows = folder.scored()
    return rows.assign(
        label=rows.declaration_id.map(
            outcomes.groupby("declaration_id").ground_truth.max()
        )
    )


def is_near_quantile(
    estimate: float, values: pd.Series, prob: float, rank_error: float
) -> bool:
    return (
        values.quantile(prob - rank_error, "lower")
        <= estimate
        <= values.quantile(prob + rank_error, "higher")
    )


@pytest.mark.parametrize(
    ("job", "value", "solve"),
    [
        (baselines.iterative_fence_trimming, "price_per_kg", brute_force.trimmed),
        (baselines.robust_peer_location, "log_price", brute_force.huber),
        (baselines.peer_price_tiers, "log_price", brute_force.tiers),
    ],
)
def test_robust_baselines_match_brute_force(folder, job, value, solve):
    solutions = {
        key: solve(values.to_numpy())
        for key, values in folder.scored().groupby(PEER_KEYS)[value]
    }
    expected = {key: solution for key, solution in solutions.items() if solution}
    actual = folder.frame(job, *PEER_KEYS)
    assert list(actual.index) == list(expected)
    assert_close(actual, list(expected.values()))


def test_product_origin_effects_match_ridge_regression(folder):
    rows = folder.scored()
    design = brute_force.one_hot_encode(rows).sort_index(axis=1)
    matrix = design.to_numpy()
    rhs = matrix.T @ (rows.log_price - rows.log_price.mean())
    effects = np.linalg.solve(matrix.T @ matrix + 5 * np.eye(matrix.shape[1]), rhs)
    actual = folder.frame(baselines.product_origin_effects, "factor", "code")
    assert actual.row_count.to_dict() == design.sum().to_dict()
    np.testing.assert_allclose(actual.price_factor, np.exp(effects), 1e-6)


def test_network_risk_matches_closed_form_solution(folder):
    trades_sql = "SELECT 'i' || importer_id AS a, 's' || seller_id AS b, flag FROM scored WHERE a || b IS NOT NULL"
    edges = folder.sql(
        inputs_sql.build_query(inputs_sql.SCORED, trades_sql)
    ).to_pandas()
    edges = pd.concat(
        [edges, edges.rename(columns={"a": "b", "b": "a"})], ignore_index=True
    )
    own_risk = edges.groupby("a").flag.mean()
    transitions = pd.crosstab(edges.a, edges.b, normalize="index")
    network_risk = pd.Series(
        np.linalg.solve(np.eye(len(own_risk)) - transitions / 2, own_risk / 2),
        own_risk.index,
    )
    actual = folder.frame(casework.trader_risk_propagation)
    importers = "i" + actual.importer_id.astype(str)
    assert sorted(importers) == [
        name for name in own_risk.index if name.startswith("i")
    ]
    assert_close(actual.own_risk, own_risk[importers])
    np.testing.assert_allclose(actual.network_risk, network_risk[importers], atol=1e-5)


def test_learned_weights_match_regularized_logistic_regression(folder):
    rows = labelled(folder).dropna(subset="label")
    weights = brute_force.fit_logistic_regression(
        rows[list(BLENDED_NORM_COLUMNS)].to_numpy(), rows.label.to_numpy(), 0.001
    )
    actual = folder.frame(inspections.learned_risk_weights, "term")
    np.testing.assert_allclose(
        actual.odds_ratio[["intercept", *BLENDED_NORM_COLUMNS]], np.exp(weights), 1e-6
    )
    assert set(actual.train_rows) == {len(rows)}


def test_bootstrap_interval_is_consistent_with_binomial_standard_error(folder):
    rows = labelled(folder).dropna(subset="label")
    top_labels = rows.nlargest(math.ceil(len(rows) / 10), "points").label
    std_error = math.sqrt(top_labels.mean() * (1 - top_labels.mean()) / len(top_labels))
    (actual,) = folder.frame(inspections.precision_bootstrap_interval).itertuples()
    assert (actual.k, actual.precision_at_k) == (len(top_labels), top_labels.mean())
    assert 0.7 < actual.standard_error / std_error < 1.5
    assert 1 < (top_labels.mean() - actual.interval_low) / std_error < 3.5
    assert 1 < (actual.interval_high - top_labels.mean()) / std_error < 3.5


def test_classifier_returns_label_and_probability_for_every_holdout_row(folder):
    holdout = (
        labelled(folder)
        .dropna(subset="day")
        .loc[lambda rows: rows.day >= FIRST_TEST_DAY]
    )
    actual = folder.frame(inspections.fraud_classifier, "row_id")
    assert (
        actual.index.equals(holdout.index)
        and actual.fraud_probability.between(0, 1).all()
    )
    assert_close(actual.label, holdout.label)


def test_classifier_is_calibrated_and_outperforms_heuristic_risk_score(sample):
    actual = sample.frame(inspections.fraud_classifier, "row_id").dropna()
    baseline_auc = brute_force.roc_auc(
        sample.scored().risk_score[actual.index], actual.label
    )
    assert brute_force.roc_auc(actual.fraud_probability, actual.label) > max(
        0.7, baseline_auc
    )
    assert actual.fraud_probability.mean() == pytest.approx(
        actual.label.mean(), abs=0.04
    )


def test_holdout_labels_do_not_leak_into_classifier(spark, awkward):
    scored_df = load_scored_history(spark, awkward.path, "row_id", *CLASSIFIER_INPUTS)
    labels_df = read_table(spark, awkward.path, "inspections").select(
        "declaration_id", "ground_truth"
    )
    baseline_df = predict_fraud(scored_df, labels_df, FIRST_TEST_DAY)
    relabelled_df = predict_fraud(
        scored_df,
        labels_df.union(baseline_df.selectExpr("declaration_id", "1")),
        FIRST_TEST_DAY,
    )
    assert collect_column(relabelled_df, "fraud_probability") == pytest.approx(
        collect_column(baseline_df, "fraud_probability"), 1e-6
    )


def test_every_row_has_anomaly_score_and_percentile_rank(folder):
    actual = folder.frame(prices.multivariate_anomaly_score, "row_id")
    assert (
        actual.index.equals(folder.scored().index)
        and actual.anomaly_score.between(0, 200).all()
    )
    assert_close(actual.anomaly_score_norm, actual.anomaly_score.rank(pct=True))


def test_rare_combination_of_common_values_has_highest_anomaly_score(spark):
    constant_cols = "tax_rate tax_type origin_indicator departure origin office_id process_type import_type"
    df = spark.range(400).selectExpr(
        "id",
        *(
            f"'x' AS {name}"
            for name in [
                *constant_cols.split(),
                "import_use",
                "payment_type",
                "product_code",
            ]
        ),
        "1D AS log_price_per_kg",
        "IF(id % 2 = 0, 9D, 1D) AS log_mass",
        "IF(id % 2 = 0 AND id != 200, 'SEA', 'POST') AS transport_mode",
    )
    top_row = max(add_novelty_score(df).collect(), key=lambda row: row.anomaly_score)
    assert (top_row.id, top_row.main_aspect) == (200, "transport_for_mass")


def test_approx_quartiles_are_within_rank_error(folder):
    actual = folder.frame(estimates.approx_peer_quartiles, *PEER_KEYS)
    for group, (_, values) in zip(
        actual.itertuples(),
        folder.scored().groupby(PEER_KEYS).price_per_kg,
        strict=True,
    ):
        assert group.peer_count == len(values)
        assert all(
            is_near_quantile(q, values, p, 0.005)
            for q, p in zip(group[2:5], (0.25, 0.5, 0.75))
        )
    assert_close(
        actual.upper_fence - actual.lower_fence,
        4 * (actual.peer_q3_price - actual.peer_q1_price),
    )


def test_approx_medians_are_within_rank_error(folder):
    periods_sql = f"SELECT *, {inputs_sql.DAY} AS day, unnest([{inputs_sql.MONTH}, 'ALL']) AS period FROM parsed"
    rows = (
        folder.sql(inputs_sql.build_query(inputs_sql.PARSED, periods_sql))
        .to_pandas()
        .dropna(subset=PEER_KEYS)
    )
    actual = folder.frame(estimates.approx_fill_medians, "measure", "period")
    assert len(actual) == 3 * rows.period.nunique()
    for (measure, period), non_null_count, null_count, median in actual.itertuples():
        values = rows[measure][rows.period == period]
        assert (non_null_count, null_count) == (values.count(), values.isna().sum())
        assert (
            is_near_quantile(median, values, 0.5, 0.01)
            if non_null_count
            else median == 0
        )


def test_approx_risk_ranks_are_close_to_exact_ranks(folder):
    actual = folder.frame(estimates.approx_risk_flags, "row_id")
    exact = folder.scored()
    for signal in ("residual_score", "iqr_score", "rarity_score"):
        pct_ranks = actual[f"{signal}_norm"]
        assert (pct_ranks - exact[f"{signal}_norm"]).abs().max() <= 0.005 + 1 / len(
            exact
        )
        assert pct_ranks.groupby(exact[signal]).nunique().max() == 1
        assert pct_ranks.groupby(exact[signal]).first().is_monotonic_increasing
    cutoff = actual.risk_score[actual.flag].min()
    assert (actual.flag == (actual.risk_score >= cutoff)).all()
    assert is_near_quantile(cutoff, actual.risk_score, 0.95, 0.002)


def test_approx_distinct_counts_are_within_three_percent(folder):
    counts_sql = f"""SELECT ['office_month', 'office', 'month', 'total'][grouping(office_id, period) + 1] AS level,
        coalesce(office_id, 'ALL') AS office, coalesce(period, 'ALL') AS label, count(*),
        count(DISTINCT (product_code, origin)), count(DISTINCT importer_id)
        FROM (SELECT *, {inputs_sql.MONTH} AS period FROM cleaned) GROUP BY CUBE (office_id, period) ORDER BY ALL"""
    exact = folder.sql(
        inputs_sql.build_query(inputs_sql.CLEANED, counts_sql)
    ).to_pandas()
    actual = folder.frame(
        estimates.approx_peer_group_counts, "report_level", "office_id", "decl_month"
    )
    assert (
        actual.reset_index().iloc[:, :4].to_numpy().tolist()
        == exact.iloc[:, :4].to_numpy().tolist()
    )
    np.testing.assert_allclose(actual.iloc[:, 1:], exact.iloc[:, 4:], 0.03)


def test_group_sample_is_unbiased_and_preserves_exact_statistics(folder):
    actual = folder.frame(peers.sample_peer_groups, *PEER_KEYS)
    groups = folder.scored().groupby(PEER_KEYS).first()
    assert len(actual) == min(200, len(groups))
    assert_close(actual, groups.loc[actual.index, actual.columns])
    assert (actual.peer_count == 1).mean() == pytest.approx(
        (groups.peer_count == 1).mean(), abs=0.1
    )


def test_row_sample_is_unbiased_and_preserves_cleaned_values(folder):
    actual = folder.frame(preparation.sample_rows, "row_id")
    rows = folder.scored()
    assert len(actual) == min(5000, len(rows))
    assert actual.item_price.equals(rows.item_price[actual.index])
    assert actual.index.isin(rows.index[: len(rows) // 2]).mean() == pytest.approx(
        0.5, abs=0.03
    )
