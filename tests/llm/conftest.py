"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.made_up import SCHEMA, make_edge_case_rows
from tests.support import create_dataframe


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(
    cramped: SparkSession, rows: list[tuple], tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return the edge-case rows, read from multiple Parquet files in a session with broadcasting disabled."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    create_dataframe(cramped, SCHEMA, rows).repartition(3).write.parquet(path)
    return cramped.read.parquet(path)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing 1,000 realistic documents and their labels, pages and embeddings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in ("documents", "labels", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection
