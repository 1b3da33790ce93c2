"""Streaming interval join of filings with their subsequent inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.sql import with_columns
from dutylens.operators.feed import IS_NEW, deduplicate_by_key
from dutylens.operators.joins import lookup
from dutylens.sources.stores import AppendTable
from dutylens.streaming.monitors import snapshot_peer_stats, with_outlier_flag
from dutylens.streaming.runner import run_stream
from dutylens.workspace import measure

_FILING_COLUMNS = ("declaration_id", "message_id", "filed_at", "outlier")
_INSPECTION_COLUMNS = (
    "declaration_id",
    "inspection_id",
    "inspected_at",
    "ground_truth",
)
_OUTCOME_SCHEMA = """message_id bigint, inspection_id bigint, declaration_id bigint,
    outlier boolean, ground_truth int"""
_EVENT_SCHEMA = f"{_OUTCOME_SCHEMA}, filed_at timestamp_ntz, inspected_at timestamp_ntz"


def _time_bucket_expr(timestamp_expr: str, days: int) -> str:
    return f"floor(unix_date(date({timestamp_expr})) / {days})"


def _bucket_filings(events_df: DataFrame, days: int) -> DataFrame:
    """Explode each timestamped filing into the two time buckets that its ``days``-day join window can overlap."""
    bucket_expr = _time_bucket_expr("filed_at", days)
    filings_df = events_df.filter("filed_at IS NOT NULL").select(*_FILING_COLUMNS)
    return with_columns(
        filings_df, period=f"explode(array({bucket_expr}, {bucket_expr} + 1))"
    )


def _bucket_inspections(events_df: DataFrame, days: int) -> DataFrame:
    inspections_df = events_df.filter("inspected_at IS NOT NULL").select(
        *_INSPECTION_COLUMNS
    )
    return with_columns(inspections_df, period=_time_bucket_expr("inspected_at", days))


def match_inspections(
    feed: DataFrame,
    inspections: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 14,
) -> DataFrame:
    """Left join each new filing to its inspections within the following ``days`` days.

    A stream-stream outer join would need a watermark, which drops late rows and delays the
    newest filings. Instead both streams are stored, and each batch is joined with the other side's
    rows so far. Events are partitioned by time bucket, so a batch reads only its own and adjacent buckets.
    Including the bucket in the join key also prevents a join explosion on a heavily reused id.
    """
    spark = feed.sparkSession
    history = snapshot_peer_stats(declarations, folder, settings)
    priced_df = history.priced_messages(feed.filter(IS_NEW))
    filings_df = priced_df.select(
        "declaration_id", "message_id", "filed_at", *settings.peer_keys, "price_per_kg"
    )
    deduped_inspections_df = deduplicate_by_key(inspections, "inspection_id").select(
        *_INSPECTION_COLUMNS
    )
    stream_df = filings_df.unionByName(deduped_inspections_df, allowMissingColumns=True)
    events_table = AppendTable(
        spark,
        f"{folder}/events",
        _EVENT_SCHEMA,
        _time_bucket_expr("coalesce(filed_at, inspected_at)", days),
    )
    outcomes_table = AppendTable(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_events_df = events_table.append(
            batch_id, with_outlier_flag(batch_df, history)
        )
        join_keys = ["declaration_id", "period"]
        buckets = events_table.slices_of(batch_id)
        inspections_df = _bucket_inspections(
            events_table.read(
                batch_id + 1, buckets | {bucket + 1 for bucket in buckets}
            ),
            days,
        )
        old_filings_df = _bucket_filings(
            events_table.read(batch_id, buckets | {bucket - 1 for bucket in buckets}),
            days,
        )
        new_filing_matches_df = lookup(
            inspections_df,
            measure(_bucket_filings(new_events_df, days)),
            join_keys,
            "inner",
        )
        old_filing_matches_df = lookup(
            old_filings_df,
            measure(_bucket_inspections(new_events_df, days)),
            join_keys,
            "inner",
        )
        matches_df = new_filing_matches_df.unionByName(old_filing_matches_df).filter(
            f"inspected_at BETWEEN filed_at AND filed_at + INTERVAL {int(days)} DAYS"
        )
        new_filings_df = new_events_df.filter("message_id IS NOT NULL")
        outcomes_table.append(
            batch_id, new_filings_df.unionByName(matches_df.drop("period"))
        )

    run_stream(stream_df, folder, process_batch)
    outcomes_df = outcomes_table.read()
    matched_df = outcomes_df.filter("inspection_id IS NOT NULL")
    unmatched_df = outcomes_df.filter("inspection_id IS NULL").join(
        matched_df, "message_id", "anti"
    )
    return matched_df.unionByName(unmatched_df)
