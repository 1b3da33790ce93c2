"""Test how much data a boosting pass reads and the accuracy of its histogram sums."""

from __future__ import annotations

import pickle
from collections import Counter

import numpy as np
import pytest

from dutylens import ModelSettings
from dutylens.limits import task_count
from dutylens.models import boosting, trees
from dutylens.operators.histograms import grid_histograms


def test_boosting_pass_reads_sample_masks_only_for_nearby_trees(spark, monkeypatch):
    def checked_unpack(batches, original_unpack=boosting._unpack):
        for block in original_unpack(batches):
            if len(block.left_out) > 72:
                raise AssertionError(
                    f"A pass over 60 trees read the samples of {len(block.left_out)}"
                )
            yield block

    monkeypatch.setattr(boosting, "_unpack", checked_unpack)
    train_df = spark.range(0, 600, 1, 1).selectExpr(
        "id", "id % 10 AS mass", "id % 10 * 0.5D AS y"
    )
    settings = ModelSettings(trees=120, depth=1, learning_rate=0.01)
    model = boosting.fit_boosted_trees(
        train_df, grid_histograms(train_df, ["mass"]), [], "y", 600, settings, ["id"]
    )
    expected_mask = trees.chosen(
        np.asarray(train_df.selectExpr("xxhash64(id)").toArrow()[0]), (42, 119, 0), 0.9
    )
    assert model.forest.leaf_rows[119].sum() == expected_mask.sum()


def test_block_serializes_to_under_five_bytes_per_row_excluding_sample_masks():
    ids = np.arange(100_000)
    block = trees.TrainingBlock.of(
        ids,
        trees.round_to_grain(np.log1p(ids)),
        np.stack([ids % 100, ids // 2500]),
        1,
        300,
        42,
        0.9,
    )
    assert len(pickle.dumps(vars(block) | {"left_out": None})) < 5 * len(ids)


@pytest.mark.parametrize("share", [0.001, 0.9, 1])
@pytest.mark.parametrize("offset", [0, -2000, 4000, -60_000])
def test_histogram_sums_are_exact_across_bin_sizes_and_target_offsets(offset, share):
    ids = np.arange(60_000)
    rng = np.random.default_rng(0)
    features = np.stack(
        [rng.geometric(0.3, len(ids)), np.zeros_like(ids), rng.geometric(0.8, len(ids))]
    )
    targets = trees.round_to_grain(offset + rng.normal(size=len(ids)))
    forest = trees.Forest(2, 2, 2, 1.0)
    forest.feature[:, 1], forest.value[:, 1], forest.leaf_value[0] = (
        0,
        [2, 9],
        [0.25, 0, -0.5, 0],
    )
    block = trees.TrainingBlock.of(ids, targets, features, 2, 2, 42, share).after(
        forest, 1
    )
    ((_, keys, sums),) = block.histograms(forest, {1: 1})

    residuals = targets - 1 - np.where(features[0] > 2, -0.5, 0.25)
    expected = Counter()
    sample_mask = trees.chosen(ids, (42, 1, 0), share)
    for values, residual in zip(
        features.T[sample_mask].tolist(), residuals[sample_mask].tolist()
    ):
        for feature, value in enumerate(values):
            expected[2 + (values[0] > 9), feature, value] += complex(1, residual)
    assert dict(zip(zip(*trees._unpack_keys(keys)), sums)) == expected


def test_task_count_rounds_to_multiple_of_core_count(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(4 * cores))
    counts = [
        task_count(session.range(1), int(waves * cores * 2_000_000))
        for waves in (0, 1, 1.5, 2.5, 9)
    ]
    assert counts == [1, cores, cores, 2 * cores, 4 * cores]
