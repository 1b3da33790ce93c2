"""Tests for the additive model and the quality classifier built on it."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from dutylens.llm.additive_model import AdditiveSettings, fit_additive_model
from dutylens.llm.quality import drop_low_quality, fit_quality_model, quality_score
from tests.llm.made_up import generate_text
from tests.support import create_dataframe


@pytest.fixture(scope="module")
def model(spark):
    # Documents with odd IDs are synthetic spam: a single repeated word.
    rows = [
        (i, "BUY!! " * (20 + i) if i % 2 else generate_text(i, 20 + i))
        for i in range(200)
    ]
    labels = [(i, 1 - i % 2) for i in range(300)] + [
        (None, 0),
        (0, None),
        (2, 7),
        (4, 1),
    ]
    docs = create_dataframe(
        spark, "doc_id long, text string", [*rows, *rows[:5], (None, "x")]
    )
    return fit_quality_model(
        docs,
        create_dataframe(spark, "doc_id long, quality int", labels),
        max_examples=150,
    )


def test_detects_and_learns_pure_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(num_pairs: int) -> tuple[tuple, float]:
        model = fit_additive_model(
            features[:3000],
            labels[:3000],
            AdditiveSettings(pairs=num_pairs, pair_cycles=60),
        )
        return model.terms[-1].features, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    (pair, pair_accuracy), (_, baseline_accuracy) = fit_and_evaluate(
        1
    ), fit_and_evaluate(0)
    assert pair == (1, 3) and pair_accuracy > 0.95 and baseline_accuracy < 0.6


def test_shape_function_fits_nonlinear_effect():
    rng = np.random.default_rng(1)
    features = rng.uniform(-3, 3, (20_000, 2))
    true_probs = 1 / (1 + np.exp(-2 * np.sin(features[:, 0])))
    model = fit_additive_model(
        features, (rng.random(len(features)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.05


def test_training_respects_max_examples_and_skips_invalid_labels(model):
    assert model.examples == 150


def test_edge_case_scores_depend_only_on_text(docs, rows, model):
    scored = docs.select("text", quality_score(model)).collect()
    scores = {text or "": score for text, score in scored}
    assert len(scored) == len(rows) and all(
        0 <= score == scores[text or ""] <= 1 for text, score in scored
    )
    retained = Counter(map(tuple, drop_low_quality(docs, model, 0.7).collect()))
    assert retained == Counter(row for row in rows if scores[row[1] or ""] >= 0.7)
    assert scores[generate_text("common", 120)] > 0.9


def test_model_trained_without_labels_drops_no_rows(cramped, docs, rows):
    model = fit_quality_model(
        docs, create_dataframe(cramped, "doc_id long, quality int", [])
    )
    assert docs.select(quality_score(model)).first()[0] == 0.5
    assert drop_low_quality(docs, model, 0.7).count() == len(rows)
