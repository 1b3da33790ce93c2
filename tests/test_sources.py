"""Tests for CSV uploads, CSV exports, persisted tables and scratch storage."""

from __future__ import annotations

import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dutylens import workspace
from dutylens.plans import preparation
from dutylens.sources import stores, uploads
from dutylens.sources.csv_files import export_csv, read_declarations_csv
from dutylens.sources.tables import CSV_HEADERS
from tests.brute_force import parse_upload
from tests.made_up import EDGE_CASE_TEXTS, to_csv_text
from tests.support import collect_column, create_dataframe

HEADER = ",".join(uploads.REQUIRED_HEADERS)


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_loaded_uploads_match_reference_csv_parser(request, name):
    folder = request.getfixturevalue(name)
    expected = [
        {"file_id": file["file_id"]} | record
        for file in folder.sql("FROM declaration_files ORDER BY file_id").to_pylist()
        for record in parse_upload(file["content"])[1]
    ]
    loaded = folder.table(preparation.load_declaration_files)
    assert (
        loaded.sort_by(
            [("file_id", "ascending"), ("record_no", "ascending")]
        ).to_pylist()
        == expected
    )


def test_loads_valid_records_and_reports_malformed_files(spark, tmp_path):
    # Synthetic files: one is missing columns, one has an unclosed quote, one is large and one is empty.
    contents = {
        "a.csv": "Declaration ID,HS6 Code,Net Mass\n1,2,3\n",
        "b.csv": f'{HEADER}\n1,"never closed,KR,1,1\n',
        "c.csv": f"{HEADER}\n"
        + f"7,010121,NA,1,{'9' * 300}\n" * 4000
        + "1,2,3,4,5,6\n",
        "d.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_text(content)
    files_df = create_dataframe(
        spark,
        "file_id long, file_name string, content string",
        [(3, "c.csv", contents["c.csv"])],
    )
    for parsed in (
        uploads.parse_uploads(files_df),
        uploads.parse_folder(spark, str(tmp_path / "in")),
    ):
        loaded_df = uploads.load_and_report(parsed, str(tmp_path)).filter(
            "file_id = 3 AND origin = 'NA'"
        )
        assert collect_column(loaded_df, "record_no", "record_no") == list(
            range(1, 4001)
        )
    schema = "file_id long, file_name string, record_no long, reason string"
    assert sorted(
        map(
            tuple,
            spark.read.csv(
                f"{tmp_path}/rejected_uploads", schema, header=True
            ).collect(),
        )
    ) == [
        (1, "a.csv", None, "missing columns: Country of Origin, Item Price"),
        (2, "b.csv", 1, "broken quote in field 2"),
        (3, "c.csv", 4001, "6 fields under a header of 5"),
        (4, "d.csv", None, f"missing columns: {', '.join(uploads.REQUIRED_HEADERS)}"),
    ]


def test_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    schema = "first string, row_id long, amount double, flag boolean, at timestamp_ntz, last string"
    timestamp = datetime.datetime(2025, 1, 2, 3, 4, 5, 678901)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "\n",
        "\r",
        " ",
        "\ufeffmark",
        "nul\x00",
        "\\",
        '""',
        "a\n\nb",
    ]
    rows = [
        (text, 2**62 + i, 0.1 * i or None, i % 2 == 0, timestamp, text)
        for i, text in enumerate(texts)
    ]
    export_csv(create_dataframe(spark, schema, rows * 2).repartition(3), str(tmp_path))
    exported_df = export_csv(
        create_dataframe(spark, schema, rows).repartition(len(rows) // 2), str(tmp_path)
    )
    assert sorted(map(tuple, exported_df.collect()), key=lambda row: row[1]) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_declarations_csv_preserves_text_and_row_order(spark, tmp_path, line_end):
    texts = [text for text in EDGE_CASE_TEXTS if text]
    content = to_csv_text(
        [{"goods_description": text} for text in texts],
        list(CSV_HEADERS),
        lineterminator=line_end,
    )
    (tmp_path / "in.csv").write_text("\ufeff" + content, newline="")
    raw_df = read_declarations_csv(spark, str(tmp_path / "in.csv")).rows
    assert raw_df.columns == ["row_id", *CSV_HEADERS.values()]
    assert collect_column(raw_df, "goods_description") == texts


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = stores.AppendTable(spark, str(tmp_path), "id long")
    assert table.read().count() == 0
    table.append(0, spark.range(3))
    table.append(0, spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            1,
            spark.range(0, 80, 1, 8).selectExpr(
                "IF(id < 79, id, raise_error('stopped')) AS id"
            ),
        )
    assert (collect_column(table.read(), "id", "id"), table.next_batch()) == (
        [0, 1, 2],
        1,
    )


def test_keyed_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = stores.KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.start_from(lambda: create_dataframe(spark, schema, [("old", -1), (None, -1)]))
    for batch_id in range(5):
        table.upsert(
            batch_id,
            create_dataframe(
                spark, schema, [(None, batch_id), (str(batch_id % 2), batch_id)]
            ),
        )
    assert dict(table.read().collect()) == {"old": -1, None: 4, "0": 4, "1": 3}
    assert dict(table.read(before=2).collect()) == {"old": -1, None: 1, "0": 0, "1": 1}
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3


def test_small_batches_are_compacted_per_partition(spark, tmp_path):
    table = stores.AppendTable(spark, str(tmp_path), "id long", sliced_by="id % 2")
    for batch_id in range(9):
        table.append(batch_id, spark.range(2 * batch_id, 2 * batch_id + 2, 1, 1))
    assert collect_column(table.read(slices={1}), "id", "id") == list(range(1, 18, 2))
    assert collect_column(table.read(before=3), "id", "id") == list(range(6))
    assert table.next_batch() == 9 and len(table.read().inputFiles()) <= 6
    with pytest.raises(FileNotFoundError, match="Batch 9"):
        table.append(10, spark.range(1))


def test_snapshots_use_checkpoint_dir_and_are_deleted_when_unused(spark):
    snapshot_paths = []

    @workspace.job
    def create_two_snapshots():
        for size in (5, 7):
            df = workspace.snapshot(spark.range(size)).df
            snapshot_paths.append(Path(urlparse(df.inputFiles()[0]).path))
        return df

    with workspace.scratch_scope():
        assert create_two_snapshots().count() == 7
        assert [path.exists() for path in snapshot_paths] == [False, True]
    assert (
        snapshot_paths[1].is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not snapshot_paths[1].exists()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
