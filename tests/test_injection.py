"""Test anomaly injection and the detector's performance on injected anomalies."""

from __future__ import annotations

import math

import pytest

from dutylens import InjectionSettings, Settings, inject_anomalies
from dutylens.operators.injection import (
    KINDS,
    inject_borderline,
    allocate_anomaly_counts,
)
from dutylens.operators.metrics import compute_precision_recall_at_k
from dutylens.plans import trials
from dutylens.plans.inputs import load_cleaned_history
from tests.support import assert_close, collect_column, create_dataframe

JOBS = (
    trials.evaluate_detector,
    trials.recall_by_anomaly_kind,
    trials.injection_setting_sweep,
    trials.inject_anomalies,
)


@pytest.fixture(scope="module")
def sample(sample):
    return sample.start(JOBS)


def test_allocates_remainder_to_earlier_anomaly_kinds():
    counts = [
        allocate_anomaly_counts(row_count, 0.12) for row_count in (0, 1, 23, 50, 6000)
    ]
    assert counts == [[0] * 4, [1, 0, 0, 0], [1, 1, 1, 0], [2, 2, 1, 1], [180] * 4]


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_each_anomaly_kind_modifies_only_its_target_columns(request, name):
    folder = request.getfixturevalue(name)
    injected = folder.frame(trials.inject_anomalies, "row_id")
    original = folder.scored()
    price_factor = (injected.item_price / injected.original_price).dropna()
    assert list(injected.kind.value_counts()[list(KINDS)]) == allocate_anomaly_counts(
        len(original), 0.12
    )
    assert (injected.ground_truth == (injected.kind != "none")).all()
    assert injected.net_mass.equals(
        original.net_mass
    ) and injected.original_price.equals(original.item_price)
    assert injected.product_code.equals(
        original.product_code.mask(injected.kind == "rare", "999999")
    )
    assert injected.origin.equals(original.origin.mask(injected.kind == "rare", "ZZ"))
    assert (price_factor[injected.kind.isin(["none", "rare"])] == 1).all()
    assert price_factor[injected.kind == "undervalued"].between(0.3, 0.7).all()
    assert price_factor[injected.kind == "noisy"].min() > 0.0999

    is_borderline = injected.kind == "borderline"
    unit_prices = (
        injected.item_price.mask(is_borderline, injected.original_price)
        / injected.net_mass
    )
    peer_groups = unit_prices.groupby([injected.product_code, injected.origin])
    q1, median, q3 = (peer_groups.transform("quantile", q) for q in (0.25, 0.5, 0.75))
    expected_prices = injected.net_mass * (median - 1.2 * (q3 - q1)).clip(lower=0)
    assert_close(injected.item_price[is_borderline], expected_prices[is_borderline])


def test_price_factors_follow_expected_distributions(sample):
    injected = sample.frame(trials.inject_anomalies)
    factor_stats = (
        (injected.item_price / injected.original_price)
        .groupby(injected.kind)
        .agg(["mean", "std"])
    )
    assert list(factor_stats.loc["undervalued"]) == pytest.approx(
        [0.5, 0.4 / math.sqrt(12)], abs=0.02
    )
    assert list(factor_stats.loc["noisy"]) == pytest.approx([1, 0.35], abs=0.05)


def test_injection_with_max_rows_is_independent_of_partitioning(spark, awkward):
    cleaned_df = load_cleaned_history(spark, awkward.path).rows
    settings = Settings(injection=InjectionSettings(max_rows=200))
    first, second = (
        sorted(inject_anomalies(df, settings).collect())
        for df in (cleaned_df, cleaned_df.repartition(7))
    )
    assert first == second
    assert (len(first), sum(row.ground_truth for row in first)) == (200, 24)


def test_injection_uses_configured_peer_keys(spark, awkward):
    settings = Settings(peer_keys=("product_code",))
    injected_df = inject_anomalies(
        load_cleaned_history(spark, awkward.path, settings=settings).rows, settings
    )
    assert set(collect_column(injected_df.filter("kind = 'rare'"), "product_code")) == {
        "999999"
    }


def test_borderline_row_without_priced_peers_falls_back_to_global_stats(spark):
    schema = "row_id int, product_code string, origin string, net_mass double, item_price double, kind string"
    rows = [
        (row_id, "a", "KR", 1, price, "none")
        for row_id, price in enumerate([10, 11, 12])
    ]
    rows += [(3, "b", "KR", 2, None, "borderline"), (4, "a", "KR", 0, 99, "borderline")]
    assert collect_column(
        inject_borderline(create_dataframe(spark, schema, rows)), "item_price"
    )[3:] == [2 * 9.8, 99]


@pytest.mark.parametrize(
    ("positive", "rates"), [("id IN (1, 8, 9, 2)", (2 / 3, 1 / 2)), ("false", (0, 0))]
)
def test_precision_and_recall_at_k(spark, positive, rates):
    scored_df = spark.range(10).selectExpr(
        "id", "id / 10 AS score", f"{positive} AS label"
    )
    metrics = compute_precision_recall_at_k(
        scored_df, ["score"], "label", [0.3], ["id"]
    ).first()
    assert (metrics.precision_at_k, metrics.recall_at_k) == rates


def test_detector_outperforms_random_baseline(sample):
    (metrics,) = sample.frame(trials.evaluate_detector).itertuples()
    row_count = len(sample.scored())
    assert (metrics.rows_scored, metrics.positives, metrics.k) == (
        row_count,
        math.ceil(row_count * 0.12),
        math.ceil(row_count / 10),
    )
    assert metrics.precision_at_k == metrics.hits / metrics.k >= 0.16
    assert metrics.recall_at_k == metrics.hits / metrics.positives


def test_hits_by_kind_sum_to_overall_evaluation_hits(sample):
    metrics_by_kind = sample.frame(trials.recall_by_anomaly_kind, "kind")
    assert (
        metrics_by_kind.top_count.drop("none").sum()
        == sample.frame(trials.evaluate_detector).hits[0]
    )
    assert metrics_by_kind.flagged_count.sum() == math.ceil(
        metrics_by_kind.row_count.sum() / 20
    )
    assert (
        metrics_by_kind.top_share[["undervalued", "borderline"]].min()
        > metrics_by_kind.top_share["none"]
    )


def test_larger_borderline_factor_increases_detection_rate(sample):
    sweep = sample.frame(
        trials.injection_setting_sweep, "anomaly_percent", "factor_tenths"
    )
    for percent in (4, 12):
        assert set(sweep.positives[percent]) == {
            math.ceil(len(sample.scored()) * percent / 100)
        }
        assert sweep.hits[percent, 24] > sweep.hits[percent, 6]
        assert sweep.precision_at_k[percent, 24] > 1.5 * percent / 100
