"""Round-trip tests for WARC archives, covering full reads and lookups by record ID. All pages are synthetic."""

from __future__ import annotations

import io
from collections import Counter
from pathlib import Path

import duckdb
import pytest
import zstandard

from dutylens.llm.jobs_sql import ARCHIVED_PAGES
from dutylens.llm.seekable import SeekableReader, SeekableWriter
from dutylens.llm.warc import (
    ArchiveSettings,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from dutylens.llm.warc_records import parse_records
from tests.llm.made_up import generate_text
from tests.support import create_dataframe

LARGE_TEXT = "é" * 500
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", generate_text(page_id, 200))
        for page_id in range(30)
    ),
    *(
        (page_id, "http://example.org/same", LARGE_TEXT)
        for page_id in (40, 41, 42, 42, None)
    ),
    *((page_id, "http://example.org/small", "x" * 999) for page_id in (50, 51)),
    (60, None, None),
    (61, "", ""),
    (
        62,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (63, "http://example.org/東京", generate_text("long", 200_000)),
]


@pytest.fixture(scope="module")
def pages(cramped):
    df = create_dataframe(cramped, "page_id long, url string, html string", PAGES)
    return df.selectExpr("*", "1 AS payload", "2 AS record_id", "3 AS content")


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warc") / "an archive")
    write_archive(pages, path, ArchiveSettings(frame_bytes=4000, bundle_bytes=6000))
    return path


@pytest.fixture(scope="module")
def records(spark, archive) -> list:
    return read_archive(spark, archive).collect()


def test_large_duplicate_payloads_become_revisits_of_max_page_id(pages, records):
    conn = duckdb.connect().register("pages", pages.toArrow())
    actual = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert Counter(actual) == Counter(conn.sql(ARCHIVED_PAGES).fetchall())
    assert Counter(record.refers_to for record in records) == {
        42: 3,
        None: len(PAGES) - 3,
    }


def test_payloads_round_trip_directly_or_via_revisit_reference(records):
    payloads = {record.record_id: record.payload for record in records}
    actual = [
        (record.page_id, payloads[record.refers_to_record or record.record_id].decode())
        for record in records
    ]
    assert Counter(actual) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )


def test_bundles_are_readable_as_standard_zstd_streams(archive):
    bundles = list(Path(archive).glob("bundles/*.warc.zst"))
    streams = (
        zstandard.ZstdDecompressor().stream_reader(path.read_bytes()).readall()
        for path in bundles
    )
    assert len(bundles) > 1 and sum(
        len(list(parse_records(stream))) for stream in streams
    ) == len(PAGES)


def test_fetches_records_by_id_at_nonzero_frame_offsets(spark, archive, records):
    record_ids = {
        row.record_id
        for row in read_index(spark, archive)
        .filter("frame > 0 AND offset > 0")
        .collect()
    }
    fetched_df = fetch_records(
        create_dataframe(
            spark, "record_id string", zip([*record_ids, "unknown", None])
        ),
        archive,
    )
    assert record_ids and Counter(fetched_df.collect()) == Counter(
        row for row in records if row.record_id in record_ids
    )


def test_ignores_orphan_files_from_failed_tasks(spark, archive, records):
    (Path(archive) / "bundles" / "orphan").write_bytes(b"made-up half of a bundle")
    assert read_archive(spark, archive).count() == len(records)


def test_corrupt_frame_is_detected_and_other_frames_stay_readable():
    writer = SeekableWriter(frame_bytes=10, level=1)
    assert [
        writer.add(record) for record in (b"first ", b"frame", b"second frame")
    ] == [(0, 0), (0, 6), (1, 0)]
    data = writer.finish()
    data[12] ^= 1
    reader = SeekableReader(io.BytesIO(data), len(data))
    assert reader.frame(1) == b"second frame"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(data[:-1]), len(data) - 1)
