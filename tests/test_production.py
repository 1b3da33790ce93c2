"""Tests for the CSV export pipelines, run through the library API and the CLI."""

from __future__ import annotations

import json
import math
from operator import itemgetter

import pandas as pd
import pytest

from dutylens.__main__ import main
from dutylens.config import MODEL_FREE_SETTINGS
from dutylens.plans import exports, risk, trials
from dutylens.scoring import SCORE_COLUMNS
from dutylens.sources.tables import CSV_HEADERS
from tests.brute_force import parse_upload
from tests.made_up import append_parquet_files, to_csv_text, generate_edge_case_tables
from tests.support import DataFolder, assert_close

JOBS = (
    exports.full_run_summary,
    exports.export_flagged_declarations,
    exports.export_flagged_injected,
    exports.files_to_flagged_csv,
    risk.score_declarations,
    trials.evaluate_detector,
    trials.inject_anomalies,
)


@pytest.fixture(scope="module")
def sample(sample):
    return sample.start(JOBS)


def read_export(folder) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(path, dtype=str, keep_default_na=False)
        for path in folder.glob("*.csv")
    )


def test_export_contains_flagged_rows_and_preserves_text(sample):
    exported = sample.frame(exports.export_flagged_declarations, "row_id")
    flagged = sample.frame(risk.score_declarations, "row_id").query("flag")
    expected = flagged.assign(goods_description=sample.scored().goods_description)
    pd.testing.assert_frame_equal(
        exported, expected[exported.columns], check_exact=True, check_dtype=False
    )
    assert sample.scored().flag[exported.index].mean() > 0.5


def test_injected_export_contains_modified_values_and_labels(sample):
    exported = sample.frame(exports.export_flagged_injected, "row_id")
    injected = sample.frame(trials.inject_anomalies, "row_id")
    common_cols = exported.columns.intersection(injected.columns)
    pd.testing.assert_frame_equal(
        exported[common_cols],
        injected.loc[exported.index, common_cols],
        check_exact=True,
    )
    assert (
        len(exported) == math.ceil(len(injected) / 20)
        and exported.ground_truth.mean() > 0.15
    )


def test_uploads_are_scored_as_standalone_dataset(spark, sample, tmp_path):
    records = [
        record | {"row_id": file["file_id"] * 10**4 + record["record_no"]}
        for file in sample.sql("FROM declaration_files").to_pylist()
        for record in parse_upload(file["content"])[1]
    ]
    null_ids = dict.fromkeys(["declaration_id", "importer_id", "seller_id"])
    reference = DataFolder(
        spark,
        append_parquet_files(
            tmp_path, {"declarations": [r | null_ids for r in records]}
        ),
    ).scored()
    exported = sample.frame(exports.files_to_flagged_csv)
    expected = reference.loc[exported.file_id * 10**4 + exported.record_no]
    assert (
        len(exported) == math.ceil(len(reference) / 20) and expected.flag.mean() > 0.5
    )
    for name in (
        "net_mass",
        "item_price",
        "peer_count",
        "z_score",
        "iqr_score_norm",
        "rarity_score_norm",
    ):
        assert_close(exported[name], expected[name], name)


def test_repeatable_run_orders_by_file_name_and_scores_original_and_injected_data(
    spark, awkward, tmp_path
):
    files = sorted(
        generate_edge_case_tables()["declaration_files"],
        key=lambda file: (file["file_name"], file["file_id"]),
    )
    records = [
        record | {"file_id": file["file_id"]}
        for file in files
        for record in parse_upload(file["content"])[1]
    ]
    null_ids = dict.fromkeys(["declaration_id", "importer_id", "seller_id"])
    indexed_records = [
        record | null_ids | {"row_id": i} for i, record in enumerate(records)
    ]
    expected = DataFolder(
        spark, append_parquet_files(tmp_path, {"declarations": indexed_records})
    ).scored()

    result = exports.repeatable_csv_run(
        spark, awkward.path, f"{tmp_path}/out", MODEL_FREE_SETTINGS
    ).toPandas()
    result = result.sort_values("row_position")
    assert list(result.row_position) == list(range(len(expected)))
    expected_keys = [
        itemgetter("file_id", "record_no")(records[i]) for i in expected.index
    ]
    assert list(zip(result.file_id, result.record_no)) == expected_keys
    for name in ("item_price", "z_score_norm", "risk_score", "flag"):
        assert_close(result[name], expected[name], name)
    assert (result.kind != "none").sum() == math.ceil(
        0.12 * len(result)
    ) and result.injected_flag.sum() == result.flag.sum()
    assert (
        result.query("kind in ('none', 'rare')")
        .eval("injected_price == item_price")
        .all()
    )
    assert (
        0
        <= json.loads((tmp_path / "out" / "summary.json").read_text())["precision_at_k"]
        <= 1
    )


def test_nightly_run_scores_latest_version_of_each_declaration(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables()
    versions = [
        row | {"source": "history"}
        for row in sorted(tables["declarations"], key=itemgetter("row_id"))
    ]
    for file in sorted(
        tables["declaration_files"], key=itemgetter("received_at", "file_id")
    ):
        valid_records = (
            record
            for record in parse_upload(file["content"])[1]
            if (record["declaration_id"] or "").isdigit()
        )
        versions += [
            row | {"declaration_id": int(row["declaration_id"]), "source": "upload"}
            for row in valid_records
        ]
    messages = sorted(
        tables["declaration_feed"],
        key=itemgetter("revision", "received_at", "message_id"),
    )
    latest_by_id = {
        row["declaration_id"]: {"source": "feed"} | row for row in versions + messages
    }
    active_rows = [
        row | {"row_id": key, "importer_id": None, "seller_id": None}
        for key, row in latest_by_id.items()
        if key is not None and row.get("change_type") != "cancel"
    ]
    expected = DataFolder(
        spark, append_parquet_files(tmp_path, {"declarations": active_rows})
    ).scored()

    scored = exports.rescore_current_declarations(
        spark, awkward.path, f"{tmp_path}/out", MODEL_FREE_SETTINGS
    ).toPandas()
    scored = scored.set_index("declaration_id").sort_index()
    assert dict(scored.source) == {
        key: latest_by_id[key]["source"] for key in expected.index
    }
    for name in ("net_mass", "tax_rate", "peer_median_price", "risk_score", "flag"):
        assert_close(scored[name], expected[name], name)
    exported = read_export(tmp_path / "out" / "flagged_declarations")
    assert sorted(exported.declaration_id.astype(int)) == list(
        expected.query("flag").index
    )
    assert set(pd.read_parquet(tmp_path / "out" / "without_id").source) == {
        "history",
        "upload",
    }


def test_summary_matches_individual_jobs(sample):
    (summary,) = sample.table(exports.full_run_summary).to_pylist()
    (trial,) = sample.table(trials.evaluate_detector).to_pylist()
    flagged_count = math.ceil(trial["rows_scored"] / 20)
    assert summary == {
        **{
            name: trial[name]
            for name in ("rows_scored", "precision_at_k", "recall_at_k")
        },
        **{"production_flagged": flagged_count, "injected_flagged": flagged_count},
        **{"production_gate": sample.scored().gate.all(), "injected_gate": False},
    }


def test_cli_scores_csv_and_rerun_overwrites_output(spark, tmp_path, capsys):
    # Match the CSV reader: empty strings become null and row_id is the row's position in the file.
    declarations = [
        {name: None if value == "" else value for name, value in row.items()}
        | {"row_id": position}
        for position, row in enumerate(generate_edge_case_tables()["declarations"])
    ]
    (tmp_path / "in.csv").write_text(
        to_csv_text(declarations, list(CSV_HEADERS)), newline=""
    )
    output = tmp_path / "not" / "there"
    command = ["run", str(tmp_path / "in.csv"), str(output), "--algorithm", "peer_mean"]
    main([*command, "--flagged-share", "0.5"])
    capsys.readouterr()
    main(command)

    expected = (
        DataFolder(
            spark, append_parquet_files(tmp_path, {"declarations": declarations})
        )
        .scored()
        .query("flag")
    )
    summary = json.loads(capsys.readouterr().out)
    exported = read_export(output / "flagged_declarations")
    assert summary == json.loads((output / "summary.json").read_text())
    assert (summary["production_flagged"], summary["production_model"]) == (
        len(expected),
        "peer_mean",
    )
    assert summary["injected_output"] == str(output / "flagged_injected")
    assert list(exported.columns) == ["row_id", *CSV_HEADERS.values(), *SCORE_COLUMNS]
    assert sorted(exported.row_id.astype(int)) == list(expected.index)
    assert set(read_export(output / "flagged_injected").ground_truth) == {"0", "1"}


def test_cli_scores_upload_directory(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for file in generate_edge_case_tables()["declaration_files"]:
        (tmp_path / "in" / f"{file['file_id']}.csv").write_text(
            file["content"] or "", newline=""
        )
    main(["uploads", str(tmp_path / "in"), str(tmp_path), "--algorithm", "peer_mean"])
    row_count = json.loads(capsys.readouterr().out)["rows_scored"]
    assert (
        len(read_export(tmp_path / "flagged_declarations"))
        == math.ceil(row_count / 20)
        > 1
    )
    assert "missing columns: HS6 Code, Net Mass" in set(
        read_export(tmp_path / "rejected_uploads").reason
    )


def test_cli_writes_nothing_when_required_columns_are_missing(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(
        "Declaration ID,HS6 Code,Country of Origin\n1,2,3\n"
    )
    with pytest.raises(SystemExit):
        main(["run", str(tmp_path / "in.csv"), str(tmp_path / "out")])
    assert (
        "net_mass, item_price" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )
