"""Tests for the cost of resolving the current version of each declaration."""

from __future__ import annotations

import pytest

from dutylens import maintenance
from dutylens.sources.tables import DECLARATION_FIELDS, STREAM_SCHEMAS


@pytest.mark.parametrize(
    ("session", "has_sieve", "compared_rows"),
    [("spark", True, 23), ("cramped", True, 23), ("cramped", False, 204)],
)
def test_only_declarations_with_multiple_versions_are_deduplicated(
    request, tmp_path, monkeypatch, session, has_sieve, compared_rows
):
    spark = request.getfixturevalue(session)
    row_counts = []
    original_latest = maintenance._latest
    monkeypatch.setattr(
        maintenance,
        "_latest",
        lambda df, version: row_counts.append(df.count())
        or original_latest(df, version),
    )
    if not has_sieve:
        monkeypatch.setattr(maintenance, "sieve", lambda *_: None)
    fields = [f"string(id) AS {name}" for name in DECLARATION_FIELDS[1:]]
    history_df = spark.range(200).selectExpr(
        "id AS row_id", "id % 190 AS declaration_id", *fields
    )
    upload_fields = (
        "1L AS file_id",
        "int(id) AS record_no",
        "string(IF(id = 303, id, 0)) AS declaration_id",
    )
    records_df = spark.range(300, 304).selectExpr(*upload_fields, *fields)
    empty_dfs = (
        spark.createDataFrame([], STREAM_SCHEMAS[name])
        for name in ("declaration_files", "declaration_feed")
    )
    current_df = maintenance.resolve_current_versions(
        history_df, records_df, *empty_dfs, f"{tmp_path}/without_id"
    )
    expected = {row_id % 190: str(row_id) for row_id in range(200)} | {
        0: "302",
        303: "303",
    }
    assert sorted(
        map(tuple, current_df.select("declaration_id", "origin").collect())
    ) == sorted(expected.items())
    assert row_counts == [compared_rows]
