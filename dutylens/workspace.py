"""Materialization of intermediate tables in the cluster's shared folder.

Exact medians, ranks and thresholds each scan their input more than once. A :func:`snapshot` writes
that input as Parquet under ``spark.checkpoint.dir``, so later passes benefit from column pruning,
lineage stays short, and the data survives executor loss.
"""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any, ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from dutylens.files import TemporaryDirectory, get_scan_root_names
from dutylens.functions.sql import alias_exprs, quoted

CHECKPOINT_DIR = "spark.checkpoint.dir"

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_WORD_BYTES = 8
_SIDECAR = "sidecar"
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_folder_lock = threading.Lock()
_scope: contextvars.ContextVar[list[TemporaryDirectory]] = contextvars.ContextVar(
    "scratch_scope"
)

P = ParamSpec("P")
T = TypeVar("T")


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table and its size, which determines the join strategy.

    The size and any other metrics are computed together on first access and then cached.
    """

    df: DataFrame
    _measure: Callable[[], Mapping[str, Any]]

    @property
    def metrics(self) -> Mapping[str, Any]:
        """The aggregates requested when the table was materialized."""
        return self._measure()

    @property
    def rows(self) -> int:
        """Number of rows."""
        return self.metrics["_rows"]

    @property
    def size_bytes(self) -> int:
        """Uncompressed size of the rows in memory."""
        return self.metrics["_bytes"] or 0

    def narrowed(self, df: DataFrame) -> MaterializedTable:
        """Reuse this table's metrics for ``df``, which must be no larger, such as a filter or projection of it."""
        return replace(self, df=df)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="dutylens-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _make_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/dutylens/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given, otherwise a new unique path under the shared folder."""
    return str(folder).rstrip("/") if folder else _make_unique_path(spark, "output")


def measure(df: DataFrame, **metrics: str) -> MaterializedTable:
    """Wrap an already stored table with lazily computed size metrics. ``metrics`` are additional SQL aggregates."""

    @functools.cache
    def compute_metrics() -> dict[str, Any]:
        size_exprs = [f"{_WORD_BYTES * (len(df.schema) + 1)}L"] + [
            f"coalesce(octet_length(string({quoted(field.name)})), 0)"
            for field in df.schema
            if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
        ]
        agg_exprs = {
            "_rows": "count(*)",
            "_bytes": f"sum({' + '.join(size_exprs)})",
            **metrics,
        }
        return df.selectExpr(*alias_exprs(agg_exprs)).collect()[0].asDict()

    return MaterializedTable(df, compute_metrics)


def snapshot(
    df: DataFrame, /, *, sidecar: bool = False, bulky: bool = False, **metrics: str
) -> MaterializedTable:
    """Write ``df`` to the shared folder and :func:`measure` the stored copy.

    Set ``sidecar`` if tasks open the files directly. The query plan does not show such reads, so a :func:`job` always keeps them.
    Set ``bulky`` for megabyte-sized rows. Each gets its own row group, so no writer or reader buffers many at once.
    """
    spark = df.sparkSession
    temp_dir = TemporaryDirectory(
        spark, _make_unique_path(spark, _SIDECAR if sidecar else "scratch")
    )
    _scope.get([]).append(temp_dir)
    # Ids and measures have high cardinality, so attempting dictionary encoding on them only costs time.
    dictionary_options = {
        f"parquet.enable.dictionary#{field.name}": False
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, LongType))
    }
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.mode("append").options(
        **dictionary_options, **(_SMALL_ROW_GROUP_OPTIONS if bulky else {})
    ).parquet(temp_dir.path)
    return measure(spark.read.schema(df.schema).parquet(temp_dir.path), **metrics)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating lineage and preserving partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextlib.contextmanager
def scratch_scope() -> Iterator[list[TemporaryDirectory]]:
    """Delete the snapshots created inside the block on exit.

    Snapshots created outside any scope last until the Spark application ends.
    """
    temp_dirs: list[TemporaryDirectory] = []
    token = _scope.set(temp_dirs)
    try:
        yield temp_dirs
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def job(build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete its snapshots on return, except sidecars and those that its result reads."""

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get([])
        with scratch_scope() as temp_dirs:
            result = build(*args, **kwargs)
            if temp_dirs:
                in_use = get_scan_root_names(result) | {
                    d.name for d in temp_dirs if d.name.startswith(_SIDECAR)
                }
                outer_scope.extend(
                    temp_dir for temp_dir in temp_dirs if temp_dir.name in in_use
                )
                temp_dirs[:] = [
                    temp_dir for temp_dir in temp_dirs if temp_dir.name not in in_use
                ]
        return result

    return wrapper


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in parallel threads, so that each can use the cores the others leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]
