"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from dutylens.limits import BROADCAST_BYTES_KEY, GROUP_LIMIT_KEY
from dutylens.session import build_session
from tests.made_up import append_parquet_files, generate_edge_case_tables
from tests.support import DataFolder

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    yield build_session("local[*]", conf)


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with low limits, so that small inputs exercise the code paths for skewed groups and large tables."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_KEY, "12")
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> DataFolder:
    """About 20,000 realistic declarations."""
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(
    cramped: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFolder:
    """Synthetic edge-case tables, read with the low-limit ``cramped`` session."""
    return DataFolder(
        cramped,
        append_parquet_files(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFolder:
    """Tables without any rows."""
    return DataFolder(spark, append_parquet_files(tmp_path_factory.mktemp("empty"), {}))
