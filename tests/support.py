"""Test helpers for running Spark jobs and reference SQL on a data folder and comparing the results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dutylens import plans
from dutylens.plans.inputs_sql import SCORED, build_query
from dutylens.workspace import scratch_scope
from tests.made_up import SCHEMAS

Job = Callable[[SparkSession, str], DataFrame]

# On small data, Spark planning and scheduling dominate the runtime, so run several jobs concurrently.
_POOL = ThreadPoolExecutor(6)


def discover_jobs() -> dict[Job, str | None]:
    """Map each built-in job to its reference SQL, or to None if it has none."""
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    sql_by_job = {}
    for name in sorted(
        name for name in module_names if name != "inputs" and not name.endswith("_sql")
    ):
        module = importlib.import_module(f"{plans.__name__}.{name}")
        sql_module = (
            importlib.import_module(f"{module.__name__}_sql")
            if f"{name}_sql" in module_names
            else None
        )
        for job_name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not job_name.startswith("_"):
                sql_by_job[job] = getattr(sql_module, job_name.upper(), None)
    return sql_by_job


def submit_in_background(func: Callable[[], object]) -> Future:
    """Submit ``func`` to the thread pool shared with the jobs."""
    return _POOL.submit(func)


class DataFolder:
    """A data folder that caches job results, so each job runs at most once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._runs: dict[Job, Future] = {}
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            table_path = Path(path, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._duckdb.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")

    def start(self, jobs: Iterable[Job]) -> DataFolder:
        """Submit jobs in the background, skipping any already submitted."""
        for job in jobs:
            if job not in self._runs:
                self._runs[job] = _POOL.submit(self._collect, job)
        return self

    def table(self, job: Job) -> pa.Table:
        """Return a job's result as an Arrow table."""
        return self.start([job])._runs[job].result()

    def frame(self, job: Job, *index: str) -> pd.DataFrame:
        """Return a job's result in pandas, indexed and sorted by the ``index`` columns, which must be a unique key."""
        pdf = self.table(job).to_pandas()
        return (
            pdf.set_index(list(index), verify_integrity=True).sort_index()
            if index
            else pdf
        )

    def sql(self, query: str) -> pa.Table:
        """Run a DuckDB query and return the result as an Arrow table."""
        return self._duckdb.sql(query).to_arrow_table()

    def scored(self) -> pd.DataFrame:
        """Return the cleaned rows with their peer statistics and model-free scores, computed in SQL."""
        return (
            self.sql(build_query(SCORED, "FROM scored"))
            .to_pandas()
            .set_index("row_id")
            .sort_index()
        )

    def _collect(self, job: Job) -> pa.Table:
        with scratch_scope():
            return job(self.spark, self.path).toArrow()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_fields = [field for field in actual.schema if field.name not in float_cols]
    sort_cols = [
        field.name for field in exact_fields if not pa.types.is_nested(field.type)
    ] + float_cols
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for field in exact_fields:
        assert (
            actual[field.name].to_pylist() == expected[field.name].to_pylist()
        ), field.name
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        assert_close(actual[name].to_numpy(), expected[name].to_numpy(), name)


def assert_close(actual: object, expected: object, label: str = "") -> None:
    """Assert that values match to about nine decimal places, the precision of the scores."""
    np.testing.assert_allclose(
        np.asarray(actual, float),
        np.asarray(expected, float),
        1e-9,
        2e-9,
        err_msg=label,
    )


def rms(values: pd.Series) -> float:
    """Return the root mean square of ``values``."""
    return float(np.sqrt(np.mean(np.square(values))))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that scans do not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_column(df: DataFrame, column: str, order_by: str = "row_id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]
