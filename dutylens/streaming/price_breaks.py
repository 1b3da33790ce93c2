"""Rolling z-scores of each filing against the preceding filings of its peer group, in order of receipt."""

from __future__ import annotations

import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.numbers import settled
from dutylens.functions.signals import MIN_STDDEV, z_score
from dutylens.functions.sql import aggregate, with_columns, double, quoted
from dutylens.limits import get_group_limit
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import top_n_per_group, with_row_number
from dutylens.sources.stores import AppendTable, KeyedTable
from dutylens.streaming.runner import snapshot_history, run_stream
from dutylens.workspace import MaterializedTable, snapshot

_ARRIVAL_ORDER = "struct(received_at, message_id)"
_MESSAGE_COLUMNS = ("received_at", "message_id", "log_price_per_kg")
_SCORE_SCHEMA = (
    "message_id bigint, prior_count int, prior_mean_log_price double, z_score double"
)
_MIN_PRIOR_MESSAGES = 5
_MAX_CHUNK_ROWS = 4096


def with_rolling_z_score(
    messages_df: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Add each message's z-score relative to the preceding ``window_size`` messages of its group.

    Each group is split into overlapping chunks, so the sliding window
    over a hot key is spread across many tasks.
    """
    chunk_size = max(window_size, min(_MAX_CHUNK_ROWS, get_group_limit(messages_df)))
    numbered_df = with_row_number(messages_df, keys, ["received_at", "message_id"])
    chunk_ids_expr = f"explode(sequence(position DIV {chunk_size}, (position + {window_size}) DIV {chunk_size}))"
    window = f"""OVER (PARTITION BY {", ".join(map(quoted, keys))}, _stretch ORDER BY position
        ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"""
    windowed_df = with_columns(
        with_columns(numbered_df, _stretch=chunk_ids_expr),
        prior_count=f"int(count(*) {window})",
        _mean=f"avg(log_price_per_kg) {window}",
        _deviation=f"stddev_samp(log_price_per_kg) {window}",
    )
    is_scorable = (
        f"prior_count >= {_MIN_PRIOR_MESSAGES} AND _deviation >= {double(MIN_STDDEV)}"
    )
    return with_columns(
        windowed_df.filter(f"_stretch = position DIV {chunk_size}"),
        prior_mean_log_price=settled("_mean"),
        z_score=f"IF({is_scorable}, {settled(z_score(mean='_mean', deviation='_deviation'))}, 0D)",
    ).drop("position", "_stretch", "_mean", "_deviation")


def _day(timestamp_expr: str) -> str:
    return f"unix_date(date({timestamp_expr}))"


def _collect_group_tails(
    messages_df: DataFrame, keys: Sequence[str], length: int
) -> DataFrame:
    """Collect each group's last ``length`` messages in order as ``tail``, with its total message count as ``seen``."""
    latest_df = top_n_per_group(
        messages_df, keys, "received_at DESC, message_id DESC", length
    )
    return aggregate(
        latest_df,
        keys,
        seen="max(seen)",
        tail=f"sort_array(collect_list(struct({', '.join(_MESSAGE_COLUMNS)})))",
    )


def _reload_late_groups(
    received_table: AppendTable,
    batch_id: int,
    late_groups: MaterializedTable,
    keys: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Read the stored messages of ``late_groups``, extending the lookback until it covers their rolling windows."""
    stored_days = sorted(received_table.slices(batch_id))
    lookback = 0
    while True:
        days = stored_days[
            max(
                0,
                bisect.bisect_left(stored_days, late_groups.metrics["first_day"])
                - lookback,
            ) :
        ]
        messages_df = lookup(
            received_table.read(batch_id, days), late_groups, keys, "inner"
        )
        coverage_df = aggregate(
            messages_df,
            keys,
            enough=f"count(*) = max(seen) OR count_if({_ARRIVAL_ORDER} < start) >= {window_size}",
        )
        if (
            days == stored_days
            or coverage_df.filter("enough").count() == late_groups.rows
        ):
            return messages_df
        lookback = 2 * lookback + 1


def monitor_rolling_z_scores(
    feed: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    window_size: int = 20,
) -> DataFrame:
    """Maintain every filing's rolling z-score in ``z_scores``.

    A late-arriving filing changes the windows of those received after it, so each batch rescores its
    groups from their earliest new filing onward. The last ``2 * window_size`` filings of each group are kept in
    ``tails``. Older daily partitions are read only when fewer than ``window_size`` of those precede a new filing.
    """
    spark = feed.sparkSession
    keys = list(settings.peer_keys)
    history = snapshot_history(declarations, folder, settings=settings)
    stream_df = history.priced_messages(feed).select(*keys, *_MESSAGE_COLUMNS)
    received_table = AppendTable(
        spark, f"{folder}/received", stream_df.schema, _day("received_at")
    )
    tail_schema = _collect_group_tails(
        with_columns(received_table.read(before=0), seen="0L"), keys, window_size
    ).schema
    tails_table = KeyedTable(spark, f"{folder}/tails", tail_schema, keys)
    scores_table = KeyedTable(
        spark, f"{folder}/z_scores", _SCORE_SCHEMA, ["message_id"]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_messages_df = received_table.append(batch_id, batch_df)
        arrivals_df = aggregate(
            new_messages_df, keys, start=f"min({_ARRIVAL_ORDER})", added="count(*)"
        )
        prior_count_expr = (
            "size(filter(tail, old -> struct(old.received_at, old.message_id) < start))"
        )
        is_late = (
            f"coalesce(size(tail) < seen AND {prior_count_expr} < {window_size}, false)"
        )
        groups = snapshot(
            with_columns(
                arrivals_df.join(tails_table.read(batch_id), keys, "left"), late=is_late
            ),
            late="bool_or(late)",
        )

        messages_df = new_messages_df.union(
            groups.df.filter("NOT late").selectExpr(*map(quoted, keys), "inline(tail)")
        )
        if groups.metrics["late"]:
            late_groups = groups.df.filter("late").select(*keys, "start", "seen")
            late_groups = snapshot(
                late_groups, first_day=f"min({_day('start.received_at')})"
            )
            messages_df = messages_df.union(
                _reload_late_groups(
                    received_table, batch_id, late_groups, keys, window_size
                ).select(*messages_df.columns)
            )
        group_starts_df = groups.df.selectExpr(
            *map(quoted, keys), "start", "coalesce(seen, 0) + added AS seen"
        )
        messages_df = with_columns(
            lookup(messages_df, groups.narrowed(group_starts_df), keys),
            changed=f"{_ARRIVAL_ORDER} >= start",
        ).drop("start")

        preceding_df = top_n_per_group(
            messages_df.filter("NOT changed"),
            keys,
            "received_at DESC, message_id DESC",
            window_size,
        )
        scoring_input_df = messages_df.filter("changed").union(
            preceding_df.drop("position")
        )
        scores_table.upsert(
            batch_id,
            with_rolling_z_score(scoring_input_df, keys, window_size).filter("changed"),
        )
        tails_table.upsert(
            batch_id, _collect_group_tails(messages_df, keys, 2 * window_size)
        )

    run_stream(stream_df, folder, process_batch)
    return scores_table.read()
