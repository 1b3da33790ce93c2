"""Test distributed gradient boosting against a sequential reference implementation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from dutylens import ModelSettings
from dutylens.limits import ARROW_BATCH_BYTES_KEY, batches_of
from dutylens.models import boosting, trees
from dutylens.models.price_model import fit_price_model
from dutylens.operators.histograms import grid_histograms
from dutylens.plans.inputs import load_cleaned_history
from dutylens.scoring import prepare_peer_features
from tests.brute_force import (
    subsampled_boosting_residuals,
    sequential_boosting_predictions,
)
from tests.support import collect_column, submit_in_background, rms

NUMERIC_FEATURES = ["mass", "tax"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    mass, tax, code = (
        rng.integers(0, cardinality, 1500) for cardinality in (30, 5, 12)
    )
    price = (
        np.sin(mass / 5) * (1 + (code == 3))
        + rng.normal(size=12)[code]
        + rng.normal(0, 0.3, 1500)
    )
    return pd.DataFrame(
        {
            "row_id": range(1500),
            "mass": mass,
            "tax": tax,
            "code": code.astype(str),
            "y": price,
        }
    )


def fit_and_predict(spark, rows, settings):
    df = spark.createDataFrame(rows)
    histograms = grid_histograms(df, NUMERIC_FEATURES, NUMERIC_FEATURES)
    model = boosting.fit_boosted_trees(
        df, histograms, ["code"], "y", len(rows), settings, ["row_id"]
    )
    return model, np.array(collect_column(model.predict(df, "fit"), "fit"))


def reference_predictions(rows, settings):
    inputs = (
        rows[NUMERIC_FEATURES].to_numpy(),
        rows[["code"]].to_numpy(),
        rows.y.to_numpy(),
    )
    return sequential_boosting_predictions(
        *inputs, settings.trees, settings.depth, settings.learning_rate
    )


@pytest.mark.parametrize(("count", "depth"), [(1, 6), (5, 1)])
def test_non_pipelined_trees_match_reference(spark, rows, count, depth):
    settings = ModelSettings(
        trees=count, depth=depth, learning_rate=0.8, row_share=1, feature_share=1
    )
    np.testing.assert_allclose(
        fit_and_predict(spark, rows, settings)[1],
        reference_predictions(rows, settings),
        atol=1e-5,
    )


def test_default_model_approximates_reference(spark, rows):
    expected = submit_in_background(
        lambda: reference_predictions(rows, ModelSettings())
    )
    model, predictions = fit_and_predict(spark, rows, ModelSettings())
    assert model.forest.leaf_value.shape == (300, 64)
    assert model.forest.leaf_rows.sum(axis=1).mean() == pytest.approx(
        0.9 * len(rows), rel=0.01
    )
    assert rms(rows.y - predictions) == pytest.approx(
        rms(rows.y - expected.result()), rel=0.05
    )
    assert np.corrcoef(rows.y - predictions, rows.y - expected.result())[0, 1] > 0.97


def test_sample_data_residuals_and_flags_match_reference_within_seed_variance(sample):
    train_df, _ = prepare_peer_features(
        load_cleaned_history(sample.spark, sample.path, "tax_rate").rows
    )
    model = fit_price_model(train_df)
    scored = sample.scored()
    fitted = (
        model.imputation.apply(model.with_residuals(train_df))
        .toArrow()
        .sort_by("row_id")
        .to_pandas()
    )
    bins = [
        np.searchsorted(edges, fitted[name], "right")
        for name, edges in model.regressor.edges.items()
    ]
    codes = [pd.factorize(fitted[name])[0] for name in model.regressor.categories]
    ref_a, ref_b = (
        subsampled_boosting_residuals(
            bins, codes, fitted.log_price_per_kg.to_numpy(), seed
        )
        for seed in (1, 2)
    )

    def get_flagged_ids(residuals: np.ndarray) -> set[int]:
        ranks = pd.Series(np.abs(residuals), scored.index).rank()
        return set(
            (2 * ranks + 2 * scored.iqr_score_rank + scored.rarity_score_rank)
            .nlargest(scored.flag.sum())
            .index
        )

    def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.array([len(get_flagged_ids(a) - get_flagged_ids(b)), rms(a - b)])

    actual = fitted.residual.to_numpy()
    ratios = (
        (distance(actual, ref_a) + distance(actual, ref_b)) / 2 / distance(ref_a, ref_b)
    )
    assert ratios.max() < 1.3


def test_leaf_values_fit_residuals_of_all_previous_trees(spark, rows):
    model, _ = fit_and_predict(
        spark, rows, ModelSettings(trees=14, depth=3, row_share=1)
    )
    inputs = spark.createDataFrame(rows).select(*model._inputs()).toArrow().columns
    residual = rows.y.to_numpy() - model.forest.base
    for tree, leaf in enumerate(
        model.forest.leaves(boosting._encode(list(model.edges.values()), inputs), 14)
    ):
        leaf_values = (
            0.05 * np.bincount(leaf, residual, 8) / (np.bincount(leaf, minlength=8) + 1)
        )
        np.testing.assert_allclose(
            model.forest.leaf_value[tree], leaf_values, atol=2e-6
        )
        residual = residual - leaf_values[leaf]


def test_each_tree_subsamples_ninety_percent_of_duplicate_rows(spark):
    duplicates = pd.DataFrame(
        {"row_id": range(100_000), "mass": 1, "tax": 1, "code": "a", "y": 1.0}
    )
    sample_sizes = fit_and_predict(spark, duplicates, ModelSettings(trees=12, depth=1))[
        0
    ].forest.leaf_rows.sum(axis=1)
    assert np.abs(sample_sizes - 90_000).max() < 500 and len(set(sample_sizes)) > 6


def test_fit_is_independent_of_row_order_and_task_count(spark, rows, monkeypatch):
    settings = ModelSettings(trees=10, depth=3, learning_rate=0.15)
    _, single_task_preds = fit_and_predict(spark, rows, settings)
    monkeypatch.setattr(boosting, "task_count", lambda *_: 8)
    monkeypatch.setattr(boosting, "_HISTOGRAMS_PER_MERGE", 2)
    monkeypatch.setattr(boosting, "_ENTRIES_PER_TASK", 50)
    _, multi_task_preds = fit_and_predict(spark, rows.iloc[::-1], settings)
    assert list(single_task_preds) == list(multi_task_preds)


def test_subsamples_are_independent_across_trees():
    mask_a, mask_b = (
        trees.chosen(np.arange(100_000), (42, tree), 0.9) for tree in (0, 1)
    )
    assert [mask_a.mean(), (mask_a & mask_b).mean()] == pytest.approx(
        [0.9, 0.81], abs=0.005
    )


def test_checkpointing_finished_trees_avoids_full_traversal_without_changing_model(
    spark, rows, monkeypatch
):
    settings = ModelSettings(trees=120, depth=1, learning_rate=0.01)
    skewed = pd.concat(
        [rows, rows.assign(row_id=rows.row_id + len(rows), mass=3, tax=1, code="3")]
    )
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "_TREES_PER_SETTLEMENT", settings.trees)
        baseline, _ = fit_and_predict(spark, skewed, settings)

    def checked_open_leaves(
        forest, feature, values, tree_ids, original=trees.Forest.open_leaves
    ):
        if len(tree_ids) == settings.trees:
            raise AssertionError("A pass walked the whole forest")
        return original(forest, feature, values, tree_ids)

    monkeypatch.setattr(
        boosting,
        "Forest",
        type("Watched", (trees.Forest,), {"open_leaves": checked_open_leaves}),
    )
    df = spark.createDataFrame(skewed)
    histograms = grid_histograms(df, NUMERIC_FEATURES, NUMERIC_FEATURES)
    checkpointed = boosting.fit_boosted_trees(
        df, histograms, ["code"], "y", len(skewed), settings, ["row_id"]
    )
    for name in boosting._ARRAYS:
        np.testing.assert_array_equal(
            getattr(checkpointed.forest, name), getattr(baseline.forest, name)
        )


def test_training_block_deduplicates_inputs_and_group_features():
    ids = np.arange(6000)
    code, mass = ids % 10, ids // 10 % 100
    block = trees.TrainingBlock.of(
        ids, np.ones(len(ids)), np.stack([mass, code // 2, code]), 2, 300, 42, 0.9
    )
    assert (block.steady.shape, block.varying.shape) == ((2, 10), (1, 1000))
    ((_, keys, sums),) = block.histograms(trees.Forest(300, 6, 2, 0.0), {0: 0})
    sample_mask = trees.chosen(ids, (42, 0, 0), 0.9)
    for feature, values in enumerate([mass, code // 2, code]):
        assert list(sums[(keys >> trees.CODE_BITS) % 256 == feature]) == list(
            np.bincount(values[sample_mask]) * (1 + 1j)
        )


def test_tasks_receive_one_block_per_arrow_batch(spark, rows, monkeypatch):
    def checked_unpack(batches, original=boosting._unpack):
        for batch in batches:
            if len(batch) > 1:
                raise AssertionError("Several blocks came at once")
            yield from original([batch])

    settings = ModelSettings(trees=2, depth=2)
    initial_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    _, single_block_preds = fit_and_predict(spark, rows, settings)
    monkeypatch.setattr(boosting, "_unpack", checked_unpack)
    monkeypatch.setattr(boosting, "_ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(boosting, "_BYTES_PER_BATCH", 500)
    assert list(fit_and_predict(spark, rows, settings)[1]) == list(single_block_preds)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == initial_batch_bytes


def test_overlapping_fits_restore_arrow_batch_size(spark):
    initial_batch_bytes, first, second = spark.conf.get(ARROW_BATCH_BYTES_KEY), *(
        batches_of(spark.range(1), 500) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "500"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == initial_batch_bytes


def test_predict_and_explain_deduplicate_inputs_across_batches(spark, rows):
    model, predictions = fit_and_predict(
        spark, rows, ModelSettings(trees=71, depth=2, learning_rate=0.005)
    )

    def checked_open_leaves(
        forest, feature, values, tree_ids, original=trees.Forest.open_leaves
    ):
        if len(values) > len(set(values)):
            raise AssertionError("Equal values were looked up one by one")
        return original(forest, feature, values, tree_ids)

    df = spark.createDataFrame(rows)
    inputs = boosting._encode(
        list(model.edges.values()), df.select(*model._inputs()).toArrow().columns
    )
    leaves = model.forest.leaves(inputs, 71)
    contributions = model.forest.leaf_contributions(3)
    assert list(predictions) == list(
        model.forest.base + sum(map(np.take, model.forest.leaf_value, leaves))
    )
    model.forest.__class__ = type(
        "Watched", (trees.Forest,), {"open_leaves": checked_open_leaves}
    )
    with batches_of(df, 500):
        explained = (
            model.explain(model.predict(df, "fit"), "shares")
            .toArrow()
            .sort_by("row_id")
        )
    assert explained["fit"].to_pylist() == list(predictions)
    assert (
        explained["shares"].to_pylist()
        == sum(by_leaf[leaf] for by_leaf, leaf in zip(contributions, leaves)).tolist()
    )


def test_date_parts_are_bundled_but_keep_per_feature_histograms():
    ids = np.arange(20_000)
    rng = np.random.default_rng(0)
    mass, year, month, weekday, code = (
        rng.integers(0, cardinality, len(ids)) for cardinality in (200, 2, 12, 7, 2000)
    )
    inputs = np.stack([mass, mass, year, month, weekday, code])
    block = trees.TrainingBlock.of(ids, mass * 0.5, inputs, 5, 1, 42, 0.9)
    assert [bundle.shape for bundle in block.bundles] == [
        (1, 2000),
        (3, 2 * 12 * 7),
        (2, 200),
    ]
    forest = trees.Forest(1, 2, 5, 1.0)
    forest.feature[0, 1], forest.value[0, 1] = 3, 5
    ((_, keys, sums),) = block.histograms(forest, {0: 1})
    expected = {}
    for row in np.flatnonzero(trees.chosen(ids, (42, 0, 0), 0.9)):
        for feature, value in enumerate(inputs[:, row]):
            key = (2 + (month[row] > 5), feature, value)
            expected[key] = expected.get(key, 0) + complex(1, mass[row] * 0.5 - 1)
    assert dict(zip(zip(*trees._unpack_keys(keys)), sums)) == expected
