"""Tests for the corpus jobs' command-line interface."""

from __future__ import annotations

import pytest

from dutylens.llm.__main__ import main
from dutylens.llm.jobs_sql import ARCHIVED_PAGES
from tests.support import assert_same_rows


def test_job_writes_result_and_artifacts_to_output_dir(
    spark, data_dir, database, tmp_path
):
    main(["archived_pages", data_dir, str(tmp_path)])
    result = spark.read.parquet(str(tmp_path / "result")).toArrow()
    assert_same_rows(result, database.sql(ARCHIVED_PAGES).to_arrow_table())
    assert list(tmp_path.glob("archive/bundles/*.warc.zst"))


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out
