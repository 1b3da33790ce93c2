"""Tests for the corpus pipeline, in which each stage consumes the output of the previous stage."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from dutylens.sources.tables import read_table
from dutylens.workspace import get_shared_folder, snapshot
from tests.llm.brute_force import hamming_components, fingerprint, words
from tests.llm.made_up import SCHEMA
from tests.support import create_dataframe


@pytest.fixture(scope="module")
def after(spark, data_dir, rows) -> dict[str, list[dict]]:
    """Return each stage's output rows, using the union of the realistic and edge-case documents as input."""
    docs = read_table(spark, data_dir, "documents").unionByName(
        create_dataframe(spark, SCHEMA, rows), True
    )
    docs = snapshot(docs).df
    results = {"start": docs.toArrow().to_pylist()}
    for name, stage in corpus_pipeline.STAGES:
        docs = snapshot(stage(spark, docs, data_dir)).df
        results[name] = docs.toArrow().to_pylist()
    return results


def counted(rows: list[dict]) -> Counter:
    return Counter(tuple(row.items()) for row in rows)


def test_filter_stages_drop_rows_without_modifying_any(after):
    assert (
        counted(after["start"])
        > counted(after["quality"])
        > counted(after["exact_dedup"])
    )
    assert counted(after["exact_dedup"]) > counted(after["near_dedup"])


def test_quality_stage_keeps_high_quality_and_drops_low_quality_documents(
    after, database
):
    retained_texts = {row["text"] for row in after["quality"]}
    labelled = database.sql("FROM documents JOIN labels USING (doc_id)").df()
    retention_rates = (
        labelled.text.isin(retained_texts).groupby(labelled.quality).mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.98


def test_near_dedup_keeps_one_document_per_component(after):
    fingerprints = {
        row["text"]: fingerprint(row["text"]) for row in after["exact_dedup"]
    }
    roots = hamming_components(fingerprints.values())
    assert sorted(
        roots[fingerprints[row["text"]]] for row in after["near_dedup"]
    ) == sorted(set(roots.values()))


def test_mix_resamples_rows_and_preserves_total_word_count(after):
    input_counts = counted(after["near_dedup"])
    mixed_counts = counted(after["mix"])
    assert mixed_counts.keys() < input_counts.keys() and max(mixed_counts.values()) in (
        2,
        3,
    )
    word_counts = {
        stage: [len(words(row["text"])) for row in after[stage]]
        for stage in ("near_dedup", "mix")
    }
    assert abs(sum(word_counts["mix"]) - sum(word_counts["near_dedup"])) <= max(
        word_counts["near_dedup"]
    )


def test_tokenize_stage_encodes_every_mixed_row(after):
    assert Counter(row["doc_id"] for row in after["tokenize"]) == Counter(
        row["doc_id"] for row in after["mix"]
    )
    assert all(row["round_trip"] for row in after["tokenize"])


def test_only_current_stage_input_remains_on_disk(spark, data_dir, monkeypatch):
    def list_scratch_tables() -> set[Path]:
        return set(Path(get_shared_folder(spark)).glob("dutylens/scratch-*"))

    def record_table_count(spark, docs, data_dir):
        table_counts.append(len(list_scratch_tables() - existing_tables))
        return docs

    existing_tables = list_scratch_tables()
    table_counts = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", record_table_count)] * 4)
    assert (
        corpus_pipeline.run(spark, data_dir).count()
        == read_table(spark, data_dir, "documents").count()
    )
    assert table_counts == [0, 1, 1, 1]


def test_rerun_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.select("doc_id")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise InterruptedError("a stop that is made up for the test")
        return docs.filter("false")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
    corpus_pipeline.main([data_dir, str(tmp_path)])
    row_counts = {
        name: spark.read.parquet(path).count()
        for name, path in json.loads(capsys.readouterr().out).items()
    }
    assert calls == ["first", "second", "second"]
    assert row_counts == {
        "first": read_table(spark, data_dir, "documents").count(),
        "second": 0,
    }
