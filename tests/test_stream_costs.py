"""Tests that a micro-batch reads only the state it needs, regardless of history size. Messages are synthetic."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from dutylens.config import MODEL_FREE_SETTINGS
from dutylens.operators.ranks import rank_column
from dutylens.plans import streams
from dutylens.plans.inputs import declarations
from dutylens.sources.stores import AppendTable, KeyedTable
from dutylens.sources.tables import BATCH_BYTES, CSV_HEADERS
from dutylens.streaming import alerts
from tests.made_up import append_parquet_files, to_csv_text
from tests.support import DataFolder, discover_jobs, assert_same_rows

NUM_BATCHES = 20
STREAMING_JOBS = (
    streams.stream_running_z,
    streams.stream_inspection_outcomes,
    streams.stream_file_ingest,
)


def make_batch_tables(batch_id: int) -> dict[str, list[dict]]:
    """Build 50 declarations in one peer group and 50 inspections. The last batch includes one late event."""
    start = datetime.datetime(2025, 1, 1) + datetime.timedelta(days=14 * batch_id)
    feed = []
    inspections = []
    for i in range(50 * batch_id, 50 * batch_id + 50):
        event_time = start + datetime.timedelta(
            minutes=i % 50, days=-20 * (i == 50 * NUM_BATCHES - 1)
        )
        goods = {
            "product_code": "010121",
            "origin": "KR",
            "net_mass": "1",
            "item_price": str(i * i % 97),
        }
        message = {
            "message_id": i,
            "change_type": "new",
            "revision": 1,
            "filed_at": event_time,
            "received_at": event_time,
        }
        feed.append(goods | message | {"declaration_id": i})
        inspections.append(
            {"inspection_id": i, "declaration_id": i - 25, "inspected_at": event_time}
        )
    upload = {
        "file_id": batch_id,
        "file_name": "a.csv",
        "received_at": start,
        "content": to_csv_text(feed, list(CSV_HEADERS)),
    }
    return {
        "declaration_feed": feed,
        "inspections": inspections,
        "declaration_files": [upload],
    }


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    for batch_id in range(NUM_BATCHES):
        append_parquet_files(tmp_path, make_batch_tables(batch_id), part=batch_id)
        for path in tmp_path.glob(f"*/part-{batch_id}.parquet"):
            os.utime(path, (batch_id + 1, batch_id + 1))
    rows_read = defaultdict(lambda: [0] * (NUM_BATCHES + 1))

    def read_and_count(original_read, table, before=None, *slices):
        df = original_read(table, before, *slices)
        if before is not None:
            rows_read[Path(table.path).name][before] += sum(
                pq.read_metadata(uri).num_rows for uri in df.inputFiles()
            )
        return df

    for table_cls in (KeyedTable, AppendTable):
        monkeypatch.setattr(
            table_cls,
            "read",
            lambda *args, read=partial(read_and_count, table_cls.read), **kwargs: read(
                *args, **kwargs
            ),
        )
    session = spark.newSession()
    session.conf.set(BATCH_BYTES, "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    folder = DataFolder(session, str(tmp_path)).start(STREAMING_JOBS)

    for job in STREAMING_JOBS[:2]:
        assert_same_rows(folder.table(job), folder.sql(discover_jobs()[job]))
    assert (
        folder.frame(streams.stream_file_ingest).records_loaded.tolist()
        == [50] * NUM_BATCHES
    )
    assert rows_read.keys() == {"tails", "received", "events"}
    assert (
        sum(rows_read["received"][: NUM_BATCHES - 1])
        == 0
        < rows_read["received"][NUM_BATCHES - 1]
        <= 150
    )
    for name in ("tails", "events"):
        assert (
            0 < max(rows_read[name][10 : NUM_BATCHES - 1]) <= max(rows_read[name][:10])
        )


def test_rank_lookup_reads_only_matching_page(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "_SMALLEST_PAGE", 1)
    alerts.ReferenceRanking.write(
        declarations(spark, awkward.path), str(tmp_path), MODEL_FREE_SETTINGS
    )
    ranking = alerts.ReferenceRanking.load(spark, str(tmp_path))
    target_page = max(
        page for start, page in ranking.page_starts["residual_score"] if start <= 0.3
    )
    other_files = [
        path
        for path in tmp_path.glob("pages/*residual*/*/*.parquet")
        if path.parent.name != f"shelf={target_page}"
    ]
    for path in other_files:
        path.write_bytes(b"made unreadable for the test")
    signals_df = spark.sql(
        "SELECT 0.3D AS residual_score, 0D AS iqr_score, 0.5D AS rarity_score"
    )
    rank = ranking.with_ranks(signals_df).first()[rank_column("residual_score")]
    assert (
        len(other_files) > 5
        and rank == (awkward.scored().residual_score < 0.3).sum() + 0.5
    )
