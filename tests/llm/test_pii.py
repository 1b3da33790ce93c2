"""Tests for the PII rules, tagger and CRF. All addresses and numbers are synthetic test data."""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dutylens.llm import crf
from dutylens.llm.pii import detect_pii, fit_pii_tagger, redact
from dutylens.llm.pii_rules import PII_KINDS, find_rule_spans
from dutylens.llm.tagger import WINDOW_CORE, Tagger, TaggerSettings, train_tagger
from dutylens.sources.tables import read_table
from tests.llm.brute_force import find_reference_pii_spans
from tests.llm.made_up import generate_text
from tests.support import create_dataframe

FRAGMENTS = [
    *"@.+- (_é",
    "a",
    "b.c",
    "1",
    "255",
    "256",
    "0001",
    "1.2.3",
    "4111 1111 1111 1111",
    "+44 20 7946",
]


@pytest.fixture(scope="module")
def tagger(spark, data_dir) -> Tagger:
    """Return a tagger trained on the documents with even IDs."""
    return fit_pii_tagger(
        detect_pii(
            read_table(spark, data_dir, "documents").filter("doc_id % 2 = 0"), None
        )
    )


def path_score(emissions, transitions, path) -> float:
    return (
        emissions[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()
    )


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_patterns(text):
    assert [
        (PII_KINDS[span.kind], span.start, span.end) for span in find_rule_spans(text)
    ] == find_reference_pii_spans(text)


def test_rules_run_in_linear_time_on_pathological_input():
    assert (
        find_rule_spans("a" * 10**6 + "@ " + "9" * 10**6 + ".1.1.1 +" + "1 " * 10**5)
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    symbols = rng.integers(40, 44, (4, 2))
    tags = rng.integers(0, 3, (4, 2))
    trained_model = train_tagger(
        symbols.T, tags.T, 1, TaggerSettings(embedding=2, hidden=3, updates=5, batch=2)
    )
    model = Tagger(*(weights.astype(float) for weights in vars(trained_model).values()))

    def compute_loss(model: Tagger) -> float:
        total = 0.0
        paths = np.array(list(itertools.product(range(3), repeat=4)))
        for emissions, true_tags in zip(
            model.emissions(symbols).transpose(2, 0, 1), tags.T
        ):
            for transitions in (model.transitions, np.zeros((3, 3))):
                total += np.logaddexp.reduce(
                    [path_score(emissions, transitions, path) for path in paths]
                )
                total -= path_score(emissions, transitions, true_tags)
        return total

    for name, gradient in vars(model.gradients(symbols, tags)).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(replace(model, **{name: getattr(model, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_on_candidate_segments_finds_global_best_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 2, (7, 3)) + [2, 0, 0]
    transitions = rng.normal(0, 0.7, (3, 3))
    padded = np.pad(emissions, [(1, 1), (0, 0)])
    best_path = max(
        itertools.product(range(3), repeat=7),
        key=lambda path: path_score(padded, transitions, [0, *path, 0]),
    )

    candidates = np.flatnonzero(
        (emissions + crf.compute_outside_tag_margins(transitions))[:, 1:].max(axis=1)
        >= emissions[:, 0]
    )
    tags = np.zeros(7, int)
    tags[candidates] = crf.viterbi_decode(
        emissions[candidates],
        np.flatnonzero(np.diff(candidates, prepend=-2) > 1),
        transitions,
    )
    assert tuple(tags) == best_path


def test_tagger_without_rules_has_high_recall_on_held_out_documents(
    tagger, database, data_dir
):
    held_out_query = f"SELECT text FROM '{data_dir}/../sf0.1/documents.parquet' EXCEPT SELECT text FROM documents"
    texts = [
        text
        for (text,) in database.sql(
            f"FROM ({held_out_query}) WHERE regexp_matches(text, '[0-9@]')"
        ).fetchall()
    ]
    expected = {
        (row, *span)
        for row, text in enumerate(texts)
        for span in find_reference_pii_spans(text)
    }
    actual = {
        (row, PII_KINDS[kind], start, end)
        for row, kind, start, end in tagger.spans(texts)
    }
    assert len(actual & expected) >= 0.95 * len(expected) > 500


def test_spans_are_not_split_at_window_boundaries(tagger):
    prefix = generate_text(1, 100)
    address = "jane.doe[at]mail[dot]org"
    starts = range(WINDOW_CORE - len(address) - 2, WINDOW_CORE + 3)
    texts = [
        f"{prefix[1 - start :]} {address} {generate_text(2, 20)}" for start in starts
    ]
    assert list(tagger.spans(texts)) == [
        (row, 0, start, start + len(address)) for row, start in enumerate(starts)
    ]


def test_redacts_alternative_formats_without_false_positives(spark, tagger):
    expected_by_text = {
        "é\U0001f4e6 a@b.org or bob(at)site.com now": "é\U0001f4e6 <email> or <email> now",
        "call (415) 555-2671 from 10[.]2[.]33[.]4 today": "call <phone> from <ip> today",
        "both +1 10.20.30.40 kinds": "both <phone><ip> kinds",
        **{
            text: text
            for text in [
                "order 4111111111111112 of 2024-03-05",
                "version 3.10.2 at 999.1.2.3",
            ]
        },
    }
    detected_df = detect_pii(
        create_dataframe(
            spark, "doc_id long, text string", enumerate(expected_by_text)
        ),
        tagger,
    )
    assert [row.text for row in sorted(redact(detected_df).collect())] == list(
        expected_by_text.values()
    )


def test_edge_case_rows_are_not_flagged_and_long_text_is_fully_scanned(
    docs, rows, tagger
):
    with_phone_df = docs.selectExpr(
        "* EXCEPT (text)",
        "IF(length(text) > 1e6, text || ' ring 415-555-2671', text) AS text",
    )
    actual = detect_pii(with_phone_df, tagger).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert [
        row.text[span.start : span.end] for row in actual for span in row.spans
    ] == ["415-555-2671"]


def test_long_text_with_many_emails_is_fully_redacted(spark):
    texts = ["é write to someone@example.org " * 50_000, None]
    detected_df = detect_pii(
        create_dataframe(spark, "doc_id long, text string", enumerate(texts)), None
    )
    redacted = dict(redact(detected_df).select("doc_id", "text").collect())
    assert redacted == {0: "é write to <email> " * 50_000, 1: ""}
