"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dirs_with_marker(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that contain a file named ``marker``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{escape_glob(parent)}/*/{marker}")
    statuses = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def get_dir_sizes(spark: SparkSession, parent: str) -> dict[str, int]:
    """Return the size in bytes of each subdirectory of ``parent``, keyed by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent)
    subdirs = (
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return {
        subdir.getName(): fs.getContentSummary(subdir).getLength() for subdir in subdirs
    }


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a scan's input files, including empty ones, in a ``file`` column. The list stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("file")


def get_scan_root_names(df: DataFrame) -> set[str]:
    """Return the base name of each root path scanned by the plan, regardless of how many files it contains."""
    as_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    names = set()
    for leaf in as_list(df._jdf.queryExecution().analyzed().collectLeaves()):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            names.update(
                path.getName()
                for path in as_list(leaf.relation().location().rootPaths())
            )
    return names


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class TemporaryDirectory:
    """A newly created directory that is deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path = path
        self.name = path.rpartition("/")[2]

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
