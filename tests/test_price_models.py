"""Test the expected-price models: training, fallback, persistence and out-of-sample accuracy."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from dutylens import ModelSettings, Settings
from dutylens.models import boosting, validation
from dutylens.models.contributions import compute_feature_contributions
from dutylens.models.encoding import FEATURES_COLUMN, fit_encoding
from dutylens.models.price_model import EXPECTED, fit_price_model
from dutylens.models.pricer import PricingPipeline
from dutylens.plans import inputs_sql, prices, risk, streams
from dutylens.plans.inputs import FIRST_TEST_DAY, load_cleaned_history
from tests.brute_force import fit_least_squares
from tests.made_up import append_parquet_files, generate_edge_case_tables
from tests.support import assert_close, collect_column, rms, create_dataframe

JOBS = (
    prices.out_of_fold_residuals,
    prices.price_feature_contributions,
    prices.boosted_expected_price,
    prices.dated_expected_price,
    prices.linear_expected_price,
    prices.price_model_backtest,
    prices.expected_price_band,
    prices.score_with_saved_model,
    prices.encode_model_features,
    streams.stream_model_residuals,
    risk.score_declarations,
)
PEER_KEYS = ["product_code", "origin"]


@pytest.fixture(scope="module")
def sample(sample):
    return sample.start(JOBS)


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    dated = df.dropna(subset="day")
    return dated[dated.day < FIRST_TEST_DAY], dated[dated.day >= FIRST_TEST_DAY]


def test_vectors_hold_numeric_then_sorted_one_hot_features_and_ignore_unseen_categories(
    spark,
):
    schema = "row_id int, mass double, product string, origin string"
    train_df = create_dataframe(
        spark, schema, [(0, 1, "b", "\U0001f4e6"), (1, 1, "a", "Ａ")]
    )
    test_df = create_dataframe(
        spark, schema, [(0, 5, "b", "Ａ"), (1, 7, "unseen", "\U0001f4e6")]
    )
    vectors = collect_column(
        fit_encoding(train_df, ["mass"], ["product", "origin"]).with_vector(test_df),
        FEATURES_COLUMN,
    )
    assert [list(vector.toArray()) for vector in vectors] == [
        [5, 0, 1, 1, 0],
        [7, 0, 0, 0, 1],
    ]


def test_falls_back_to_least_squares_when_boosting_fails(spark, monkeypatch, caplog):
    def raise_memory_error(*_):
        raise MemoryError

    monkeypatch.setattr(boosting, "fit_boosted_trees", raise_memory_error)
    df = spark.range(22).selectExpr(
        "id AS row_id",
        "id AS net_mass",
        "double(NULL) AS tax_rate",
        "nullif(id, 0) / 2 AS log_price_per_kg",
    )
    model = fit_price_model(df)
    assert (model.algorithm, model.imputation.features) == ("linear", ["net_mass"])
    assert "falling back to least squares" in caplog.text
    # The row with a null price is excluded from training, and its residual uses the median price.
    assert collect_column(model.with_residuals(df), "residual") == pytest.approx(
        [5.5] + [0] * 21, abs=1e-4
    )


def test_linear_contributions_cover_all_features_without_inlining_categories_in_query_plan(
    spark,
):
    df = spark.range(2000).selectExpr(
        "id AS row_id", "id DIV 500 AS net_mass", "string(id % 500) AS origin"
    )
    df = df.selectExpr("*", "2 * net_mass + double(origin) % 7 AS log_price_per_kg")
    contributions_df = compute_feature_contributions(
        df, fit_price_model(df, Settings(model=ModelSettings("linear")))
    )
    assert len(contributions_df._jdf.queryExecution().optimizedPlan().toString()) < 8000
    contributions = contributions_df.toPandas().pivot(
        index="row_id", columns="feature", values="contribution"
    )
    np.testing.assert_allclose(
        contributions.net_mass, 2 * (contributions.index // 500 - 1.5), atol=0.01
    )
    np.testing.assert_allclose(
        contributions.origin + contributions.baseline,
        3 + contributions.index % 500 % 7,
        atol=0.01,
    )


def test_pricing_pipeline_skips_training_with_fewer_than_ten_rows(spark, tmp_path):
    cleaned = load_cleaned_history(
        spark,
        append_parquet_files(
            tmp_path, {"declarations": generate_edge_case_tables()["declarations"][:6]}
        ),
    )
    assert set(
        collect_column(PricingPipeline.fit(cleaned).price(cleaned.rows), "residual")
    ) == {0}


def test_group_first_seen_in_last_training_month_uses_its_own_peer_stats(
    spark, tmp_path
):
    existing_groups = [
        (f"2023-{i % 12 + 1:02}-01", str(i % 4), 1 + i % 4 + i % 7 / 10)
        for i in range(200)
    ]
    new_group = [
        (day, "new", 1000 + i)
        for i in range(20)
        for day in ("2024-06-15", "2024-08-01")
    ]
    rows = [
        {
            "row_id": i,
            "decl_date": day,
            "product_code": code,
            "origin": "KR",
            "net_mass": "1",
            "item_price": str(price),
        }
        for i, (day, code, price) in enumerate(existing_groups + new_group)
    ]
    cleaned = load_cleaned_history(
        spark, append_parquet_files(tmp_path, {"declarations": rows}), "decl_date"
    )
    fast_settings = Settings(model=ModelSettings(trees=4, depth=1, learning_rate=1))
    intervals = validation.compute_prediction_intervals(
        cleaned, FIRST_TEST_DAY, settings=fast_settings
    ).toPandas()
    assert set(intervals.peer_count) == {20} and intervals.residual.abs().max() < 0.5


def test_least_squares_handles_features_near_max_double(spark):
    df = spark.range(21).selectExpr(
        "id AS row_id", "(id - 10) * 1e307 AS tax_rate", "id / 2 AS log_price_per_kg"
    )
    model = fit_price_model(df, Settings(model=ModelSettings("linear")))
    assert collect_column(model.with_residuals(df), "residual") == pytest.approx(
        [0] * 21, abs=1e-4
    )


@pytest.mark.parametrize(
    "algorithm", ["boosted", "mllib_boosted", "linear", "peer_mean"]
)
def test_save_and_load_preserves_predictions(spark, awkward, tmp_path, algorithm):
    cleaned = load_cleaned_history(spark, awkward.path, "tax_rate")
    fitted = PricingPipeline.fit(
        cleaned,
        Settings(model=ModelSettings(algorithm, trees=3, depth=3, learning_rate=0.25)),
    )
    fitted.save(str(tmp_path))
    reloaded = PricingPipeline.load(spark, str(tmp_path))
    predictions = reloaded.price(cleaned.rows).toPandas().sort_values("row_id")
    assert (reloaded.model.algorithm, reloaded.medians) == (algorithm, cleaned.medians)
    assert list(predictions[EXPECTED]) == collect_column(
        fitted.price(cleaned.rows), EXPECTED
    )
    assert rms(predictions.residual) < predictions.log_price_per_kg.std()


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_linear_model_matches_reference_least_squares_fit(request, name):
    folder = request.getfixturevalue(name)
    predictions = folder.frame(prices.linear_expected_price, "row_id")[EXPECTED]
    assert rms(predictions - fit_least_squares(folder.scored())) < 0.003


def test_boosted_predictions_match_for_equal_features_and_outperform_peer_mean(sample):
    predictions = sample.frame(prices.boosted_expected_price, "row_id")
    scored = sample.scored()
    features = [scored[name] for name in (*PEER_KEYS, "net_mass", "tax_rate")]
    assert predictions[EXPECTED].groupby(features, dropna=False).nunique().max() == 1
    assert_close(predictions.residual, scored.log_price - predictions[EXPECTED])
    assert rms(predictions.residual) < 0.9 * rms(scored.residual_score)


def test_date_features_are_median_imputed_and_improve_fit(sample):
    predictions = sample.frame(prices.dated_expected_price, "row_id")
    dates = pd.to_datetime(sample.scored().day).dt
    for name, part in {
        "decl_year": dates.year,
        "decl_month": dates.month,
        "decl_dayofweek": dates.weekday,
    }.items():
        assert_close(predictions[name], part.fillna(part.median()))
    assert rms(predictions.residual) < rms(
        sample.frame(prices.boosted_expected_price).residual
    )


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_new_declarations_use_encoding_fitted_on_history(request, name):
    folder = request.getfixturevalue(name)
    encoded = folder.frame(prices.encode_model_features, "message_id")
    history = folder.scored()
    new_declarations = folder.sql(
        inputs_sql.build_query(
            inputs_sql.MESSAGES_WITH_PEER_STATS, "FROM compared ORDER BY message_id"
        )
    )
    new_declarations = new_declarations.to_pandas()
    for feature in (
        "net_mass",
        "tax_rate",
        "peer_mean_log_price",
        "peer_std_log_price",
        "peer_count",
    ):
        assert_close(
            encoded[feature],
            new_declarations[feature].fillna(history[feature].median()),
            feature,
        )
    offset = 6
    for key, index_col in zip(PEER_KEYS, ("product_slot", "origin_slot")):
        index_by_code = {
            code: i for i, code in enumerate(sorted(set(history[key])), start=offset)
        }
        assert_close(encoded[index_col], new_declarations[key].map(index_by_code))
        offset += len(index_by_code)
    assert set(encoded.vector_size) == {offset}


@pytest.mark.parametrize(
    "job", [prices.score_with_saved_model, streams.stream_model_residuals]
)
def test_saved_model_predicts_prices_for_new_declarations(sample, job):
    predictions = sample.frame(job)
    with_peers = predictions[predictions.peer_count >= 5]
    assert np.isfinite(predictions[EXPECTED]).all() and len(with_peers) > 200
    assert (
        rms(with_peers.log_price_per_kg - with_peers[EXPECTED])
        < 0.6 * with_peers.log_price_per_kg.std()
    )


def test_out_of_fold_residuals_are_larger_for_singleton_groups(sample):
    out_of_fold = sample.frame(prices.out_of_fold_residuals, "row_id")
    scored = sample.scored()
    same_fold_count = out_of_fold.groupby(
        [scored.product_code, scored.origin, "fold"]
    ).fold.transform("size")
    assert (
        out_of_fold.fold.value_counts(normalize=True)
        .reindex(range(5))
        .between(0.17, 0.23)
        .all()
    )
    assert out_of_fold.fold.groupby(scored.declaration_id).nunique().max() == 1
    assert (out_of_fold.other_count == scored.peer_count - same_fold_count).all()
    assert rms(out_of_fold.residual_score) < 0.7 * scored.log_price.std()
    assert rms(out_of_fold.residual_score[scored.peer_count == 1]) > rms(
        out_of_fold.residual_score[scored.peer_count >= 20]
    )


def test_backtest_trains_only_on_rows_before_cutoff(sample):
    metrics, (train, test) = sample.frame(prices.price_model_backtest, "model"), split(
        sample.scored()
    )
    peer_means = test.join(
        train.groupby(PEER_KEYS).log_price.mean().rename("mean"), on=PEER_KEYS
    )["mean"]
    global_mean = train.log_price.mean()
    for model, predictions in {
        "global_mean": global_mean,
        "peer_mean": peer_means.fillna(global_mean),
    }.items():
        residuals = test.log_price - predictions
        assert_close(
            metrics.loc[model].iloc[:4],
            [len(train), len(test), rms(residuals), residuals.abs().mean()],
        )
    assert metrics.rmse.drop("global_mean").max() < 0.7 * metrics.rmse["global_mean"]
    assert list(metrics.index[metrics.is_best]) == [metrics.rmse.idxmin()]


def test_prediction_intervals_cover_about_90_percent_of_test_rows(sample):
    intervals, (train, test) = sample.frame(
        prices.expected_price_band, "row_id"
    ), split(sample.scored())
    width = intervals.high_log_price - intervals.low_log_price
    assert intervals.index.equals(test.index) and width.min() >= 0
    assert (
        (intervals.side == "inside")
        == test.log_price.between(intervals.low_log_price, intervals.high_log_price)
    ).all()
    assert 0.86 < (intervals.side == "inside").mean() < 0.94
    assert width.mean() < 0.5 * np.ptp(train.log_price.quantile([0.05, 0.95]))


def test_contributions_sum_to_expected_price_for_flagged_rows(sample):
    contributions = sample.frame(
        prices.price_feature_contributions, "row_id", "feature"
    ).contribution.unstack()
    flagged = sample.frame(risk.score_declarations, "row_id").query("flag")
    assert contributions.index.equals(flagged.index) and contributions.shape[1] == 9
    assert_close(contributions.sum(axis=1), flagged.log_price_per_kg - flagged.residual)
    assert contributions.baseline.std() < 1e-9
    assert (
        contributions.drop(columns="baseline").abs().mean().idxmax()
        == "peer_mean_log_price"
    )


def test_models_handle_empty_training_set(spark, awkward):
    cutoff_date = datetime.date(1, 1, 1)
    assert set(
        collect_column(
            prices.price_model_backtest(spark, awkward.path, cutoff_date),
            "rmse",
            "model",
        )
    ) == {None}
    assert set(
        collect_column(
            prices.expected_price_band(spark, awkward.path, cutoff_date),
            "high_log_price",
        )
    ) == {0}
