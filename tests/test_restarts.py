"""Tests that stateful jobs produce the same tables regardless of input batching and restarts."""

from __future__ import annotations

import time
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from dutylens import MissingColumnsError, maintenance
from dutylens.plans import preparation, streams, updates
from dutylens.sources.stores import AppendTable, KeyedTable
from dutylens.sources.tables import read_table
from dutylens.streaming.runner import TRIGGER_INTERVAL
from tests.brute_force import parse_upload
from tests.made_up import append_parquet_files, generate_edge_case_tables
from tests.support import Job, discover_jobs, assert_same_rows, submit_in_background

SQL_BY_JOB = discover_jobs()
STREAMING_JOBS = [job for job in SQL_BY_JOB if job.__module__ == streams.__name__]
INCREMENTAL_JOBS = [
    *STREAMING_JOBS,
    updates.merge_feed_changes,
    updates.refresh_peer_stats,
]
INCREMENTAL_TABLES = ("declaration_feed", "declaration_files", "inspections")


def run_in_instalments(spark, job: Job, folder: Path) -> tuple[pa.Table, Path]:
    """Run a job after each half of its input arrives. Streaming jobs must also replay their first batch."""
    tables = generate_edge_case_tables()
    output = folder / "output"
    first_half, second_half = (
        {name: tables[name][offset::2] for name in INCREMENTAL_TABLES}
        for offset in (0, 1)
    )
    job(spark, append_parquet_files(folder, tables | first_half), str(output))
    # Delete the commit log to simulate a crash after the batch was written but before it was committed.
    for commit_file in output.glob("checkpoint/commits/*"):
        commit_file.unlink()
    return (
        job(
            spark, append_parquet_files(folder, second_half, part=1), str(output)
        ).toArrow(),
        output,
    )


@pytest.fixture(scope="module")
def resumed(cramped, tmp_path_factory):
    futures = {
        job: submit_in_background(
            partial(
                run_in_instalments, cramped, job, tmp_path_factory.mktemp(job.__name__)
            )
        )
        for job in INCREMENTAL_JOBS
    }
    return lambda job: futures[job].result()


def read_stored_ids(spark, path: Path, name: str = "message_id") -> list[int]:
    return sorted(
        row[0] for row in AppendTable(spark, str(path), f"{name} long").read().collect()
    )


@pytest.mark.parametrize("job", [job for job in INCREMENTAL_JOBS if SQL_BY_JOB[job]])
def test_incremental_run_with_restart_matches_reference_sql(resumed, awkward, job):
    assert_same_rows(resumed(job)[0], awkward.sql(SQL_BY_JOB[job]))


def test_dropped_messages_are_quarantined_once(spark, resumed, awkward):
    cleaned, output = resumed(streams.stream_clean_feed)
    non_cancel_messages = awkward.sql(
        "SELECT DISTINCT message_id FROM declaration_feed WHERE change_type != 'cancel'"
    )
    dropped_ids = set(non_cancel_messages["message_id"].to_pylist()) - set(
        cleaned["message_id"].to_pylist()
    )
    assert read_stored_ids(spark, output / "quarantine") == sorted(dropped_ids) != []


def test_each_alert_is_stored_once(spark, resumed):
    scored, output = resumed(streams.stream_risk_alerts)
    alert_ids = scored.filter(scored["alert"])["message_id"].to_pylist()
    assert read_stored_ids(spark, output / "alerts") == sorted(alert_ids) != []


def test_restarted_stream_reuses_model(resumed, awkward):
    residuals, output = resumed(streams.stream_model_residuals)
    assert len(list((output / "pricer").iterdir())) == 1
    assert_same_rows(residuals, awkward.table(streams.stream_model_residuals))


def test_redelivered_uploads_are_loaded_once(spark, resumed):
    deliveries = defaultdict(list)
    for file in generate_edge_case_tables()["declaration_files"]:
        deliveries[file["file_name"], file["content"]].append(file["file_id"])
    expected = []
    for (name, content), file_ids in deliveries.items():
        is_valid, records, rejected_count = parse_upload(content)
        expected.append(
            (min(file_ids), name, len(file_ids), is_valid, len(records), rejected_count)
        )
    ingest_log, output = resumed(streams.stream_file_ingest)
    assert sorted(tuple(row.values()) for row in ingest_log.to_pylist()) == sorted(
        expected
    )
    assert len(read_stored_ids(spark, output / "records", "file_id")) == sum(
        entry[4] for entry in expected
    )
    assert len(read_stored_ids(spark, output / "quarantine", "file_id")) == sum(
        e[5] + (not e[3]) for e in expected
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    session = spark.newSession()
    feed = generate_edge_case_tables()["declaration_feed"]
    output = tmp_path / "output"
    session.conf.set(TRIGGER_INTERVAL, "200 milliseconds")
    future = submit_in_background(
        partial(
            streams.stream_clean_feed,
            session,
            append_parquet_files(tmp_path, {}),
            str(output),
        )
    )
    quarantine = AppendTable(spark, str(output / "quarantine"), "message_id long")
    deadline = time.monotonic() + 120
    try:
        for batch_count in (1, 2):
            while quarantine.next_batch() < batch_count:
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.2)
            if batch_count == 1:
                staged_path = Path(
                    append_parquet_files(
                        tmp_path / "staged", {"declaration_feed": feed}
                    ),
                    "declaration_feed.parquet",
                )
                (tmp_path / staged_path.name / "part-1.parquet").hardlink_to(
                    staged_path / "part-0.parquet"
                )
    finally:
        for query in session.streams.active:
            query.stop()
    assert quarantine.read().count() > 0


def test_feed_missing_required_columns_raises(spark, tmp_path):
    spark.range(1).toDF("message_id").write.parquet(
        str(tmp_path / "declaration_feed.parquet")
    )
    with pytest.raises(MissingColumnsError, match="net_mass"):
        streams.stream_clean_feed(spark, str(tmp_path))


def test_merge_is_idempotent_and_quarantines_null_ids(spark, resumed, awkward):
    current = maintenance.CurrentDeclarations(
        spark, str(resumed(updates.merge_feed_changes)[1])
    )
    assert current.apply(read_table(spark, awkward.path, "declaration_feed")) == 0
    assert (
        current.set_aside.read().count()
        == awkward.sql("FROM declarations WHERE declaration_id IS NULL").num_rows
    )


def test_interrupted_refresh_completes_on_next_run(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    refresh = partial(updates.refresh_peer_stats, spark, awkward.path, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", raise_interrupted)
        refresh()
    assert_same_rows(
        refresh().toArrow(), awkward.sql(SQL_BY_JOB[updates.refresh_peer_stats])
    )
    paths_before = set(tmp_path.rglob("*"))
    refresh()
    assert set(tmp_path.rglob("*")) == paths_before


def test_backfill_reprocesses_only_incomplete_and_requested_months(
    spark, awkward, tmp_path
):
    backfill = partial(
        updates.monthly_scoring_backfill, spark, awkward.path, str(tmp_path)
    )
    full_result = backfill().toArrow()
    files_before = set(tmp_path.rglob("*.parquet"))
    (tmp_path / "monthly_flags" / "decl_month=2024-03" / "_SCORED").unlink()
    assert_same_rows(backfill(redo=["2024-05"]).toArrow(), full_result)
    rewritten_partitions = {
        path.parent.name for path in files_before ^ set(tmp_path.rglob("*.parquet"))
    }
    assert rewritten_partitions == {"decl_month=2024-03", "decl_month=2024-05"}


def test_audit_overwrites_quarantine_with_raw_rejected_rows(spark, awkward, tmp_path):
    for _ in range(2):
        preparation.cleaning_audit(spark, awkward.path, str(tmp_path))
    valid_ids = ", ".join(map(str, awkward.scored().index))
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine")).drop("outcome").toArrow()
    )
    assert_same_rows(
        quarantined, awkward.sql(f"FROM declarations WHERE row_id NOT IN ({valid_ids})")
    )
