"""Idempotent ingestion of filings and uploads, with invalid records sent to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.sql import aggregate, with_columns
from dutylens.operators.cleaning import (
    IS_RETAINED,
    clean,
    require_columns,
    with_cleaning_outcome,
)
from dutylens.operators.features import UNIT_PRICE
from dutylens.operators.feed import IS_CANCELLATION, deduplicate_messages
from dutylens.operators.joins import ONE_ROW_PER_KEY, lookup
from dutylens.sources import uploads
from dutylens.sources.stores import AppendTable, RollupTable
from dutylens.streaming.runner import snapshot_history, run_stream
from dutylens.workspace import snapshot

_LEDGER_SCHEMA = """upload string, first_file_id bigint, file_name string, deliveries bigint,
    is_valid boolean, records_loaded bigint, records_rejected bigint, loaded_file_id bigint"""
_LEDGER_TOTALS = {
    "first_file_id": "min(first_file_id)",
    "file_name": "max(file_name)",
    "deliveries": "sum(deliveries)",
    "is_valid": "bool_and(is_valid)",
    "records_loaded": "sum(records_loaded)",
    "records_rejected": "sum(records_rejected)",
    "loaded_file_id": "max(loaded_file_id)",
}

# Deduplication key: deliveries with the same file name and content are the same upload.
_UPLOAD_IDENTITY = "sha2(file_name, 256) || coalesce(sha2(content, 256), '')"


def store_clean_messages(
    feed: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append cleaned filings to ``messages`` and rejected filings, in raw form, to ``quarantine``."""
    spark = require_columns(feed).sparkSession
    medians = snapshot_history(declarations, folder, settings=settings).medians
    classified_df = with_cleaning_outcome(
        deduplicate_messages(feed.filter(f"NOT {IS_CANCELLATION}")), medians, settings
    )

    def clean_valid_rows(df: DataFrame) -> DataFrame:
        cleaned_df = clean(df.filter(IS_RETAINED), settings, medians)
        return with_columns(
            cleaned_df, price_per_kg=UNIT_PRICE, imputed="outcome = 'imputed'"
        ).drop("outcome")

    messages_table = AppendTable(
        spark, f"{folder}/messages", clean_valid_rows(classified_df).schema
    )
    quarantine_table = AppendTable(spark, f"{folder}/quarantine", classified_df.schema)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        staged_df = snapshot(batch_df).df
        messages_table.append(batch_id, clean_valid_rows(staged_df))
        quarantine_table.append(batch_id, staged_df.filter(f"NOT {IS_RETAINED}"))

    run_stream(classified_df, folder, process_batch)
    return messages_table.read()


def ingest_uploads(deliveries: DataFrame, folder: str) -> DataFrame:
    """Load each upload exactly once into ``records`` and ``quarantine``, and return the ``ledger``.

    Records carry the id of the delivery that was loaded, which the ledger stores as
    ``loaded_file_id``. File contents are never shuffled. The streaming state counts deliveries per
    digest, and an upload is new if all of its deliveries are in the current batch.
    """
    spark = deliveries.sparkSession
    records_table = AppendTable(spark, f"{folder}/records", uploads.RECORD_SCHEMA)
    quarantine_table = AppendTable(
        spark, f"{folder}/quarantine", uploads.REJECTION_SCHEMA
    )
    ledger_table = RollupTable(
        spark, f"{folder}/ledger", _LEDGER_SCHEMA, ["upload"], **_LEDGER_TOTALS
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        staged_df = snapshot(batch_df).df
        batch_uploads = aggregate(
            staged_df,
            ["upload"],
            first_file_id="min(file_id)",
            file_name="max(file_name)",
            deliveries="count(file_id)",
            file_id="IF(count(file_id) = max(deliveries_ever), min(file_id), NULL)",
        )
        batch_uploads = snapshot(batch_uploads)
        new_file_ids = batch_uploads.narrowed(
            batch_uploads.df.select("file_id").dropna()
        )
        new_files_df = lookup(
            staged_df.filter("file_id IS NOT NULL"),
            new_file_ids,
            ["file_id"],
            "semi",
            weight=ONE_ROW_PER_KEY,
        )

        parsed_df = snapshot(uploads.parse_uploads(new_files_df)).df
        records_table.append(batch_id, uploads.select_valid_records(parsed_df))
        quarantine_table.append(batch_id, uploads.select_rejections(parsed_df))
        counts_df = aggregate(
            parsed_df,
            ["file_id"],
            records="count(record_no)",
            good="count_if(reason IS NULL)",
        )
        ledger_entries_df = with_columns(
            batch_uploads.df.join(counts_df, "file_id", "left"),
            loaded_file_id="file_id",
            is_valid="coalesce(records > 0, true)",
            records_loaded="coalesce(good, 0)",
            records_rejected="coalesce(records - good, 0)",
        )
        ledger_table.add(batch_id, ledger_entries_df)

    keyed_df = with_columns(deliveries, upload=_UPLOAD_IDENTITY)
    delivery_counts_df = aggregate(keyed_df, ["upload"], deliveries_ever="count(*)")
    run_stream(
        keyed_df.unionByName(delivery_counts_df, allowMissingColumns=True),
        folder,
        process_batch,
        "update",
    )
    return ledger_table.read()
