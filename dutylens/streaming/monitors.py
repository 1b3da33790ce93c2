"""Streaming metrics over the feed, maintained in tables with one row per key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.signals import rarity_score
from dutylens.functions.sql import aggregate, with_columns
from dutylens.operators.cleaning import (
    IS_RETAINED,
    coerce_numeric,
    impute,
    with_cleaning_outcome,
)
from dutylens.operators.features import with_price_features
from dutylens.operators.feed import (
    IS_CANCELLATION,
    IS_NEW,
    VERSION,
    deduplicate_messages,
)
from dutylens.operators.joins import ONE_ROW_PER_KEY, lookup
from dutylens.operators.peers import (
    MOMENTS,
    join_peer_stats,
    with_moment_statistics,
    merge_moments,
    peer_statistics,
)
from dutylens.operators.signals import with_iqr_score
from dutylens.sources.stores import KeyedTable, RollupTable
from dutylens.streaming.runner import HistorySnapshot, snapshot_history, run_stream
from dutylens.workspace import snapshot

_DAILY_METRICS = ("message_count", "outlier_count", "late_count", "outlier_value")
_DAILY_SCHEMA = """office_id string, filed_day date,
    message_count bigint, outlier_count bigint, late_count bigint, outlier_value double"""
_ALERT_SCHEMA = """declaration_id bigint, outlier_messages bigint,
    latest struct<version: struct<revision: int, received_at: timestamp_ntz, message_id: bigint>, status: string>"""


def snapshot_peer_stats(
    declarations: DataFrame, folder: str, settings: Settings
) -> HistorySnapshot:
    """Return a snapshot of the history that includes its peer group statistics."""
    return snapshot_history(
        declarations, folder, partial(peer_statistics, settings=settings), settings
    )


def with_outlier_flag(batch_df: DataFrame, history: HistorySnapshot) -> DataFrame:
    """Flag micro-batch rows whose unit price is outside their peer group's IQR fences in the history snapshot."""
    scored_df = with_iqr_score(
        join_peer_stats(snapshot(batch_df).df, history.groups, history.settings),
        history.settings,
    )
    return with_columns(scored_df, outlier="iqr_score > 0")


def aggregate_daily_office_counts(
    feed: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    late_hours: int = 72,
) -> DataFrame:
    """Count filings and price outliers per office and filing day, with late filings counted separately."""
    history = snapshot_peer_stats(declarations, folder, settings)
    messages_df = with_columns(
        history.priced_messages(feed),
        filed_day="date(coalesce(filed_at, received_at))",
        late=f"coalesce(received_at > filed_at + INTERVAL {int(late_hours)} HOURS, false)",
    )
    keys = ["office_id", "filed_day"]
    agg_exprs = {name: f"sum({name})" for name in _DAILY_METRICS}
    table = RollupTable(
        feed.sparkSession, f"{folder}/office_days", _DAILY_SCHEMA, keys, **agg_exprs
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        increments_df = with_columns(
            with_outlier_flag(batch_df, history),
            message_count="int(NOT late)",
            outlier_count="int(outlier AND NOT late)",
            late_count="int(late)",
            outlier_value="IF(outlier AND NOT late, item_price, 0D)",
        )
        table.add(batch_id, increments_df)

    required_columns = dict.fromkeys(
        [*keys, *settings.peer_keys, "late", "item_price", "price_per_kg"]
    )
    run_stream(messages_df.select(*required_columns), folder, process_batch)
    return table.read()


def detect_new_peer_groups(
    feed: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the first message and the message count of each peer group that is absent from the history.

    Messages are aggregated before the anti join with the history, so a burst on one new key is a single row.
    """
    keys = settings.peer_keys
    history = snapshot_history(
        declarations, folder, lambda df: df.select(*keys).distinct(), settings
    )
    first_message_expr = "min(struct(received_at, message_id))"
    groups_df = aggregate(
        history.priced_messages(feed),
        keys,
        first_message_id=f"{first_message_expr}.message_id",
        first_received_at=f"{first_message_expr}.received_at",
        message_count="count(*)",
    )
    table = KeyedTable(
        feed.sparkSession, f"{folder}/new_groups", groups_df.schema, keys
    )

    def process_batch(batch_id: int, updates_df: DataFrame) -> None:
        table.upsert(
            batch_id, lookup(updates_df, history.groups, keys, "anti", ONE_ROW_PER_KEY)
        )

    run_stream(groups_df, folder, process_batch, "update")
    return table.read()


def track_alerts(
    feed: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the alert status, as of the latest revision, of each declaration that ever had a price outlier."""
    history = snapshot_peer_stats(declarations, folder, settings)
    classified_df = with_cleaning_outcome(
        deduplicate_messages(feed), history.medians, settings
    )
    priced_df = with_price_features(
        impute(coerce_numeric(classified_df), history.medians)
    )
    status_expr = f"""CASE WHEN {IS_CANCELLATION} THEN 'cancelled' WHEN NOT {IS_RETAINED} THEN 'unscorable'
        WHEN outlier THEN 'open' ELSE 'cleared' END"""
    agg_exprs = {"outlier_messages": "sum(outlier_messages)", "latest": "max(latest)"}
    table = RollupTable(
        feed.sparkSession,
        f"{folder}/alerts",
        _ALERT_SCHEMA,
        ["declaration_id"],
        **agg_exprs,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        status_df = with_columns(
            with_outlier_flag(batch_df, history), status=status_expr
        )
        table.add(
            batch_id,
            with_columns(
                status_df,
                outlier_messages="int(status = 'open')",
                latest="struct(version, status)",
            ),
        )

    required_columns = (
        "declaration_id",
        "version",
        "change_type",
        "outcome",
        *settings.peer_keys,
        "price_per_kg",
    )
    run_stream(
        with_columns(priced_df, version=VERSION).select(*required_columns),
        folder,
        process_batch,
    )
    return (
        table.read()
        .filter("outlier_messages > 0")
        .selectExpr(
            "declaration_id",
            "outlier_messages",
            "latest.version.message_id AS latest_message_id",
            "latest.version.revision AS latest_revision",
            "latest.status",
        )
    )


def update_peer_moments(
    feed: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain each peer group's count, mean, standard deviation and skewness over the history and new filings."""
    keys = settings.peer_keys

    def compute_moments(priced_df: DataFrame) -> DataFrame:
        return aggregate(priced_df, keys, **MOMENTS)

    history = snapshot_history(declarations, folder, compute_moments, settings)
    table = KeyedTable(
        feed.sparkSession, f"{folder}/peer_moments", history.groups.df.schema, keys
    )
    table.start_from(lambda: history.groups.df)

    def process_batch(batch_id: int, updates_df: DataFrame) -> None:
        feed_moments = snapshot(updates_df)
        history_moments_df = lookup(
            history.groups.df, feed_moments, keys, "semi", weight=ONE_ROW_PER_KEY
        )
        table.upsert(
            batch_id,
            merge_moments(history_moments_df.unionByName(feed_moments.df), keys),
        )

    run_stream(
        compute_moments(history.priced_messages(feed.filter(IS_NEW))),
        folder,
        process_batch,
        "update",
    )
    stats_df = with_moment_statistics(table.read(), settings.gaussian)
    return with_columns(stats_df, peer_count="n", rarity_score=rarity_score("n")).drop(
        *MOMENTS
    )
