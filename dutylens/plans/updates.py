"""Jobs that incrementally update stored tables with new filings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from dutylens import maintenance
from dutylens.operators.feed import IS_NEW
from dutylens.plans.inputs import load_cleaned_feed, load_cleaned_history, declarations
from dutylens.sources.tables import read_table
from dutylens.workspace import job, resolve_output_folder


def merge_feed_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, amended and cancelled filings into the stored table of current declarations."""
    current_table = maintenance.CurrentDeclarations(
        spark, resolve_output_folder(spark, output_dir)
    )
    current_table.start_from(declarations(spark, data_dir))
    current_table.apply(read_table(spark, data_dir, "declaration_feed"))
    filing_columns = ("decl_date", "product_code", "origin", "net_mass", "item_price")
    return current_table.read().select(
        "declaration_id", "message_id", "revision", *filing_columns
    )


@job
def refresh_peer_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new filings to the stored peer statistics, upserting only the affected groups."""
    history = load_cleaned_history(spark, data_dir)
    store = maintenance.PeerStatsStore(spark, resolve_output_folder(spark, output_dir))
    store.start_from(history.rows)
    store.add(load_cleaned_feed(spark, data_dir, history).filter(IS_NEW))
    return store.read()


@job
def flag_changes_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical declarations whose flag changes when they are rescored with the new filings."""
    history = load_cleaned_history(spark, data_dir)
    return maintenance.find_flag_changes(
        history.rows, load_cleaned_feed(spark, data_dir, history).filter(IS_NEW)
    )


@job
def monthly_scoring_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[str] = (),
) -> DataFrame:
    """Score each month independently and store its flagged rows. A restart skips completed months."""
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_flags"
    flagged_df = maintenance.backfill_months(
        load_cleaned_history(spark, data_dir, "decl_date").rows, path, redo=redo
    )
    return flagged_df.select(
        "row_id", "decl_month", "peer_count", "risk_score", "explanation"
    )
