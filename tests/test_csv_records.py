"""Test that CSV ingestion never silently drops records and is independent of splits. Malformed data is synthetic."""

from __future__ import annotations

import json
import random

import pytest

from dutylens import MissingColumnsError, ModelSettings, Settings, production
from dutylens.__main__ import main
from dutylens.sources import uploads
from dutylens.sources.csv_files import (
    MalformedCsvError,
    audit_records,
    read_declarations_csv,
)
from dutylens.sources.csv_records import split_upload_records, read_file_records
from tests.brute_force import audit_csv
from tests.support import submit_in_background, create_dataframe

HEADER = ",".join(uploads.REQUIRED_HEADERS)
PEER_MEAN_SETTINGS = Settings(model=ModelSettings("peer_mean"))


def create_session_with_split_size(spark, split_bytes: int, batch_lines: int = 10_000):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    return session


@pytest.fixture(scope="module")
def garbled(tmp_path_factory):
    """Write CSV files fuzzed with quotes, commas and line endings, and return their folder and contents."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("garbled")
    tokens = [
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        ",",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "a",
        "é\\",
        "\r.",
    ]
    contents = [
        f"{HEADER}\n" + "".join(rng.choices(tokens, k=size))
        for size in (0, 5, 20, 300, 3000)
    ]
    contents += [
        f'\ufeff\n{HEADER}\r\n"' + "long\n" * 200 + '",1\n"' + "open\n" * 200,
        '"no\nheader',
        "\n",
        "",
    ]
    for file_id, content in enumerate(contents, 1):
        (folder / f"{file_id} +%.csv").write_text(content, newline="")
    rows = [
        (file_id, f"{file_id} +%.csv", content)
        for file_id, content in enumerate(contents, 1)
    ]
    return str(folder), rows


@pytest.mark.parametrize("source", ["files", "contents"])
def test_records_match_sequential_parsing(spark, garbled, tmp_path, source):
    (folder, rows), session = garbled, create_session_with_split_size(
        spark, 200, batch_lines=7
    )
    uploads_df = create_dataframe(
        session,
        "file_id long, file_name string, content string",
        [*rows, (0, "null", None)],
    )
    records_df = (
        read_file_records(session, folder)[0]
        if source == "files"
        else split_upload_records(uploads_df)
    )
    expected = [
        (file_id, *record)
        for file_id, _, content in rows
        for record in audit_csv(content)
    ]
    assert (
        sorted(map(tuple, audit_records(records_df, str(tmp_path)).collect()))
        == expected
    )
    assert {record[-1] for record in expected} == {
        "ok",
        "short",
        "too_many_fields",
        "broken_quote",
    }


def test_parse_folder_matches_parse_uploads(spark, garbled):
    folder, rows = garbled
    uploads_df = create_dataframe(
        spark, "file_id long, file_name string, content string", rows
    )
    parsed_dfs = (
        uploads.parse_folder(spark, folder),
        uploads.parse_uploads(uploads_df),
    )
    folder_rows, upload_rows = (
        sorted(map(repr, df.drop("content").collect())) for df in parsed_dfs
    )
    assert folder_rows == upload_rows


def test_unclosed_quote_and_extra_comma_each_reject_one_record(spark, tmp_path, capsys):
    records = [
        '0,"010121,KR,1,5',
        "1,010121,KR,1,250.50,9000",
        *(f"{i},010121,KR,2,{i}" for i in range(2, 1000)),
    ]
    source = tmp_path / "in.csv"
    output = tmp_path / "out"
    source.write_text("\n".join([HEADER, *records]))
    with pytest.raises(
        MalformedCsvError, match="in.csv, line 2, record 1: broken quote in field 2"
    ):
        production.run(spark, str(source), str(output), PEER_MEAN_SETTINGS, strict=True)
    assert not output.exists()

    main(["audit", str(source), str(output)])
    assert json.loads(capsys.readouterr().out) == {
        "ok": 999,
        "broken_quote": 1,
        "too_many_fields": 1,
    }
    production.run(spark, str(source), str(output), PEER_MEAN_SETTINGS)
    summary = json.loads((output / "summary.json").read_text())
    assert (summary["rows_scored"], summary["records_rejected"]) == (998, 2)
    rejected = spark.read.csv(
        str(output / "rejected_records"), header=True, escape='"'
    ).collect()
    assert sorted((row.first_line, row.record) for row in rejected) == [
        ("2", records[0]),
        ("3", records[1]),
    ]


def test_exports_are_independent_of_file_layout_and_split_size(spark, tmp_path):
    rng = random.Random(0)
    records = [
        f'{i},01012{i % 3},KR,2,{rng.randrange(9999)},"line\n{i}"\n'
        for i in range(1500)
    ]
    (tmp_path / "many").mkdir()
    for name, file_records in {
        "one.csv": records,
        "many/1.csv": records[:100],
        "many/2.csv": records[100:],
    }.items():
        (tmp_path / name).write_text(f"{HEADER},Note\n" + "".join(file_records))

    def collect_injected_rows(name: str, split_bytes: int) -> list[tuple]:
        session = create_session_with_split_size(spark, split_bytes)
        output = f"{tmp_path}/out-{split_bytes}"
        path = production.run(
            session, f"{tmp_path}/{name}", output, PEER_MEAN_SETTINGS
        ).injected_output
        injected_df = spark.read.csv(path, header=True, multiLine=True)
        return sorted(
            map(
                tuple,
                injected_df.select(
                    "row_id", "declaration_id", "Note", "kind", "item_price"
                ).collect(),
            )
        )

    split_future = submit_in_background(lambda: collect_injected_rows("one.csv", 4000))
    assert (
        create_session_with_split_size(spark, 4000)
        .read.text(f"{tmp_path}/one.csv", lineSep="\n")
        .rdd.getNumPartitions()
        > 4
    )
    assert collect_injected_rows("many", 2**27) == split_future.result()
    assert all(
        row_id == declaration_id and note == f"line\n{declaration_id}"
        for row_id, declaration_id, note, *_ in split_future.result()
    )


def test_matches_columns_by_header_and_validates_required_columns_per_file(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(f"{HEADER},x,X,\n1,2,3,4,5,6,7,8\n1,2\n")
    (tmp_path / "b.csv").write_text(f"x,{HEADER}\n9,1,2,3,4,5\n")
    rows = (
        read_declarations_csv(spark, str(tmp_path))
        .rows.select("row_id", "origin", "x", "X6", "_c7")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (0, "3", "6", "7", "8"),
        (1, None, None, None, None),
        (2, "3", "9", None, None),
    ]
    (tmp_path / "c.csv").write_text("Declaration ID,HS6 Code,Net Mass\n")
    with pytest.raises(MissingColumnsError, match="origin, item_price"):
        read_declarations_csv(spark, str(tmp_path))
