"""Tests for the corpus jobs on realistic and empty input tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dutylens.llm import jobs, jobs_sql
from tests.llm import brute_force
from tests.support import assert_same_rows, submit_in_background

JOBS = (
    jobs.personal_data,
    jobs.exact_duplicates,
    jobs.archived_pages,
    jobs.nearest_embeddings,
    jobs.repeated_passages,
    jobs.sentence_pieces,
    jobs.document_shards,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.quality_scores,
)


def start(spark, input_dir: str, selected_jobs):
    futures = {
        job: submit_in_background(
            partial(lambda job: job(spark, input_dir).toArrow(), job)
        )
        for job in selected_jobs
    }
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return start(spark, data_dir, JOBS)


@pytest.fixture(scope="module")
def frame(table):
    return (
        lambda job: table(job)
        .to_pandas()
        .set_index("doc_id", verify_integrity=True)
        .sort_index()
    )


@pytest.fixture(scope="module")
def documents(database):
    return (
        database.sql("FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id")
        .df()
        .set_index("doc_id")
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, database, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("no_corpus")
    for table_name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            database.sql(f"FROM {table_name} LIMIT 0").to_arrow_table(),
            input_dir / f"{table_name}.parquet",
        )
    return start(spark, str(input_dir), [corpus_pipeline.run, *JOBS])


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.archived_pages, jobs.nearest_embeddings]
)
def test_job_matches_reference_sql(table, database, job):
    assert_same_rows(
        table(job),
        database.sql(getattr(jobs_sql, job.__name__.upper())).to_arrow_table(),
    )


def test_pii_is_detected_and_clean_documents_are_not_flagged(frame, documents):
    for row, text in zip(
        frame(jobs.personal_data).itertuples(), documents.text, strict=True
    ):
        spans = brute_force.find_reference_pii_spans(text)
        formatted_spans, kind_counts = ["%s:%d:%d" % span for span in spans], Counter(
            span[0] for span in spans
        )
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_repeated_passages_match_brute_force(frame, documents):
    expected = [
        [
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        for text, (spans, kept_bytes) in zip(
            documents.text, brute_force.remove_repeated_substrings(documents.text, 400)
        )
    ]
    assert frame(jobs.repeated_passages).values.tolist() == expected


def test_encoding_round_trips_every_document(frame, documents):
    encoded = frame(jobs.sentence_pieces)
    assert encoded.index.equals(documents.index) and encoded.round_trip.all()


def test_shards_are_balanced_by_byte_size(frame, documents):
    assignments = frame(jobs.document_shards)
    text_bytes = documents.text.str.encode("utf-8")
    assert assignments["size"].equals(
        text_bytes.map(len) + 1
    ) and assignments.text_crc32.equals(text_bytes.map(zlib.crc32))
    shard_sizes = assignments.groupby("shard")["size"].sum().reindex(range(16))
    assert ((shard_sizes - shard_sizes.mean()).abs() <= assignments["size"].max()).all()


def test_near_duplicates_match_brute_force(frame, documents):
    fingerprints = [brute_force.fingerprint(text) for text in documents.text]
    roots = brute_force.hamming_components(fingerprints)
    actual = frame(jobs.near_duplicates)
    component_ids = (
        documents.index.to_series()
        .groupby([str(roots[value]) for value in fingerprints])
        .transform("min")
    )
    assert list(actual.fingerprint) == [f"{value:016x}" for value in fingerprints]
    assert list(actual.component_id) == list(component_ids)


def test_source_mix_is_within_tolerance_of_targets(frame, documents):
    word_counts = (
        documents.text.map(brute_force.words).map(len).groupby(documents.source)
    )
    by_source = frame(jobs.source_mix).groupby("source")
    assert dict(by_source.target.first()) == pytest.approx(
        brute_force.water_filling_targets(dict(word_counts.sum()))
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= word_counts.max() / 2
    ).all()


def test_quality_classifier_is_accurate_on_held_out_documents(frame, documents):
    scored = frame(jobs.quality_scores).join(documents.quality)
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents.index
    ]
    holdout = scored[scored.held_out].dropna()
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.85


def test_held_out_labels_are_excluded_from_training(spark, data_dir, frame, documents):
    train_mask = documents.quality.notna() & ~frame(jobs.quality_scores).held_out
    assert jobs.train_quality_classifier(spark, data_dir).examples == train_mask.sum()


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(on_empty_tables, job):
    assert on_empty_tables(job).num_rows == 0
