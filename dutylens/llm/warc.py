"""Read and write web archives stored as seekable Zstandard bundles of WARC records.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each
record ID to its bundle, frame and offset within that frame. Tasks write content-addressed bundles,
and Spark commits the index. Readers only open bundles listed in the index, so orphaned files from
failed or retried tasks are never read.

The directory must be on a file system that both Spark and PyArrow can access from every executor.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from dutylens.functions.sql import aggregate, with_columns
from dutylens.limits import get_shuffle_partitions
from dutylens.llm.batches import rebatch_by_size
from dutylens.llm.seekable import SeekableReader, SeekableWriter
from dutylens.llm.warc_records import RECORD_SCHEMA, format_record, parse_records
from dutylens.operators.joins import lookup
from dutylens.workspace import job, scratch_scope, snapshot

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing an archive.

    ``frame_bytes`` is an uncompressed size and ``bundle_bytes`` a compressed size. ``date`` is the
    ``WARC-Date`` of every record.
    """

    smallest_revisit: int = 1000
    frame_bytes: int = 2**18
    bundle_bytes: int = 2**26
    level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write one record per ``page_id, url, html`` row to a new archive at ``path``.

    Identical payloads of at least ``smallest_revisit`` bytes are deduplicated: the page with the
    largest ID is written as a response record, and the others as revisit records that refer to it.

    NULL ``html`` is treated as an empty payload, and payloads larger than a frame are stored in full.
    NULL IDs sort lowest. A missing URL is written as ``about:blank``, and characters not allowed in a
    URI are percent-encoded. Duplicate rows produce identical records, so rows tied for the largest ID
    are all responses. Other columns are ignored, and empty input produces an empty archive.
    """
    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    df = with_columns(
        df, payload_bytes="bigint(length(payload))", content="unhex(sha2(payload, 256))"
    )
    name_based_uuid = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', 'urn:uuid:$1-$2-3$3-8$4-$5'"
    df = with_columns(
        df,
        record_id=f"regexp_replace(md5(to_json(struct(page_id, url, content))), {name_based_uuid})",
    )
    with scratch_scope():
        large_pages = df.where(f"payload_bytes >= {int(settings.smallest_revisit)}")
        originals = aggregate(
            large_pages,
            ["content"],
            original="max(struct(page_id, record_id))",
            copies="count(*)",
        )
        df = lookup(
            df, snapshot(originals.where("copies > 1")), ["content"], weight="copies"
        )
        is_revisit = "copies > 1 AND NOT page_id <=> original.page_id"
        records = with_columns(
            df,
            record_type=f"IF({is_revisit}, 'revisit', 'response')",
            payload=f"IF({is_revisit}, NULL, payload)",
            payload_digest="sha1(payload)",
            refers_to_record=f"IF({is_revisit}, original.record_id, NULL)",
            refers_to=f"IF({is_revisit}, original.page_id, NULL)",
        )
        write_partition = functools.partial(
            _write_bundles, path=path, settings=settings
        )
        index = records.select(*RECORD_SCHEMA.names).mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index, with ``record_id, bundle, frame, offset, length`` for every record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from an archive's bundles. ``payload`` is NULL for revisit records."""

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            with _open_bundle(path, row["bundle"]) as file:
                reader = SeekableReader(file, file.size())
                for frame_idx in range(reader.frames):
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(reader.frame(frame_idx))), RECORD_SCHEMA
                    )

    bundles = read_index(spark, path).select("bundle").distinct()
    return bundles.repartition(get_shuffle_partitions(bundles)).mapInArrow(
        read_bundles, from_arrow_schema(RECORD_SCHEMA)
    )


@job
def fetch_records(wanted: DataFrame, path: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them. Unknown IDs are skipped."""

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_rows in itertools.groupby(
            _rows(batches), itemgetter("bundle")
        ):
            with _open_bundle(path, bundle) as file:
                reader = SeekableReader(file, file.size())
                for frame_idx, frame_rows in itertools.groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    records = b"".join(
                        frame[row["offset"] : row["offset"] + row["length"]]
                        for row in frame_rows
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(records)), RECORD_SCHEMA
                    )

    ids = snapshot(wanted.select("record_id").distinct())
    locations = lookup(
        read_index(wanted.sparkSession, path), ids, ["record_id"], "semi"
    )
    by_frame = locations.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return by_frame.mapInArrow(read_records, from_arrow_schema(RECORD_SCHEMA))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_bundle_dir(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{path}/bundles")


def _open_bundle(path: str, name: str) -> pa.NativeFile:
    filesystem, bundle_dir = _resolve_bundle_dir(path)
    return filesystem.open_input_file(f"{bundle_dir}/{name}")


def _write_bundles(
    batches: Iterator[pa.RecordBatch], path: str, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    """Write a partition as bundles, yielding each bundle's index rows after it is committed."""
    pages = _rows(rebatch_by_size(batches, "payload", _BATCH_BYTES))
    for first_page in pages:
        writer = SeekableWriter(settings.frame_bytes, settings.level)
        index_rows = []
        for page in itertools.chain([first_page], pages):
            record = format_record(page, settings.date)
            index_rows.append((page["record_id"], *writer.add(record), len(record)))
            if writer.size_bytes >= settings.bundle_bytes:
                break
        name = _commit_bundle(writer.finish(), path)
        record_ids, *positions = map(list, zip(*index_rows))
        yield pa.record_batch(
            [record_ids, [name] * len(index_rows), *positions], schema=_INDEX_SCHEMA
        )


def _commit_bundle(bundle: bytearray, path: str) -> str:
    """Write a bundle atomically via a temporary file, and return its name."""
    filesystem, bundle_dir = _resolve_bundle_dir(path)
    name = f"{hashlib.sha256(bundle).hexdigest()[:32]}.warc.zst"
    temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(bundle_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(bundle)
    filesystem.move(temp_path, f"{bundle_dir}/{name}")
    return name
