"""Size thresholds that select an execution strategy. They never affect results.

They are read from the session config, so they can be tuned per cluster like any other Spark setting.
"""

from __future__ import annotations

import contextlib
import math
import threading
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

GROUP_LIMIT_KEY = "spark.dutylens.groupLimit"
BROADCAST_BYTES_KEY = "spark.dutylens.broadcastBytes"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 2_000_000

_batch_lock = threading.Lock()
_previous_batch_bytes: dict[SparkSession, list[str]] = {}


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of values per group that one task may hold. Larger groups are split."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_KEY, "50000"))


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum measured, uncompressed size in bytes to broadcast. Larger tables are shuffled."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, num_rows: int) -> int:
    """Choose the task count for an expensive stage: one per core, fewer for small inputs and more for large ones.

    Python tasks are expensive to start, so this is often far below the number of shuffle partitions.
    Larger counts are multiples of the core count, since one extra task would leave all other cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = min(get_shuffle_partitions(df), num_rows // _MAX_ROWS_PER_TASK) // cores
    return max(1, min(cores, math.ceil(num_rows / _MIN_ROWS_PER_TASK)), waves * cores)


@contextlib.contextmanager
def batches_of(df: DataFrame, size_bytes: int) -> Iterator[None]:
    """Temporarily set the Arrow batch size for Python tasks to about ``size_bytes``.

    This Spark setting is session-wide. Contexts may overlap across threads; the last one to exit
    restores the value from before the first one was entered.
    """
    spark = df.sparkSession
    with _batch_lock:
        _previous_batch_bytes.setdefault(spark, []).append(
            spark.conf.get(ARROW_BATCH_BYTES_KEY)
        )
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(size_bytes))
    try:
        yield
    finally:
        with _batch_lock:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, _previous_batch_bytes[spark].pop())
            if not _previous_batch_bytes[spark]:
                del _previous_batch_bytes[spark]
