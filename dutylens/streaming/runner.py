"""Streaming query execution, and the history snapshot that streams are scored against."""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.operators.cleaning import prepare
from dutylens.operators.features import with_price_features
from dutylens.operators.feed import clean_messages
from dutylens.sources.stores import get_or_build
from dutylens.workspace import MaterializedTable, measure, scratch_scope

# Set to an interval such as '1 minute' to keep queries running. If unset, they process the available data and stop.
TRIGGER_INTERVAL = "spark.dutylens.triggerInterval"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@contextlib.contextmanager
def _default_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless the session overrides it.

    A local session defaults to one state partition per core. A cluster keeps its shuffle partition count:
    it may be scaled down at the moment, and the checkpoint fixes the count permanently.
    """
    defaults = dict(_ROCKSDB_STATE_CONF)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[int, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each batch id and micro-batch. It must be idempotent, as batches can be replayed."""
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_id, batch_df)

    interval = spark.conf.get(TRIGGER_INTERVAL, None)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(handle_batch)
    )
    with _query_start_lock, _default_state_store_conf(spark):
        query = writer.start()
    query.awaitTermination()


@dataclass(frozen=True)
class HistorySnapshot:
    """Imputation medians and a per-group summary of the history, captured when a job first starts."""

    medians: dict[str, float]
    groups: MaterializedTable | None
    settings: Settings

    def priced_messages(self, feed: DataFrame) -> DataFrame:
        """Deduplicate filings, clean them using the snapshot's medians and add price features."""
        return with_price_features(clean_messages(feed, self.medians, self.settings))


def snapshot_history(
    declarations: DataFrame,
    folder: str,
    summary_fn: Callable[[DataFrame], DataFrame] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> HistorySnapshot:
    """Load the history snapshot, first writing the medians and ``summary_fn`` of the priced rows if it is missing."""
    spark = declarations.sparkSession

    def write_snapshot(path: str) -> None:
        cleaned = prepare(declarations, settings)
        if summary_fn:
            summary_fn(with_price_features(cleaned.rows)).write.parquet(
                f"{path}/groups"
            )
        files.write_json(spark, f"{path}/medians.json", cleaned.medians)

    with scratch_scope():
        path = get_or_build(spark, f"{folder}/history", write_snapshot)
    groups = measure(spark.read.parquet(f"{path}/groups")) if summary_fn else None
    return HistorySnapshot(
        files.read_json(spark, f"{path}/medians.json"), groups, settings
    )
