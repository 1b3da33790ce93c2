"""Idempotent batch jobs that keep stored tables up to date between scoring runs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.config import DEFAULT_SETTINGS, MODEL_FREE_SETTINGS, Settings
from dutylens.functions.sql import aggregate, with_columns, quoted
from dutylens.operators.features import with_month, with_price_features
from dutylens.operators.feed import IS_CANCELLATION, VERSION
from dutylens.operators.joins import fits_broadcast, lookup
from dutylens.operators.peers import PEER_STATISTICS, peer_statistics
from dutylens.operators.sieve import sieve
from dutylens.scoring import flag_per_group, score
from dutylens.sources.stores import AppendTable, KeyedTable
from dutylens.sources.tables import DECLARATION_FIELDS, DECLARATION_SCHEMA
from dutylens.workspace import run_concurrently, measure, scratch_scope, snapshot


def _latest(df: DataFrame, version: str) -> DataFrame:
    return aggregate(
        df, ["declaration_id"], _row=f"max_by(struct(*), {version})"
    ).select("_row.*")


def _deduplicate_versions(df: DataFrame, version: str) -> DataFrame:
    """Like :func:`_latest`, but sort and shuffle full rows only for declarations with multiple versions."""
    keys = ["declaration_id"]
    duplicate_ids = snapshot(
        aggregate(df, keys, _versions="count(*)").filter("_versions > 1").select(*keys)
    )
    if fits_broadcast(duplicate_ids):
        multi_version, single_version = (
            lookup(df, duplicate_ids, keys, how) for how in ("semi", "anti")
        )
    elif (is_duplicate := sieve(df, duplicate_ids, keys)) is not None:
        multi_version = df.filter(is_duplicate)
        single_version = df.filter(~is_duplicate)
    else:
        return _latest(df, version)
    return single_version.unionByName(_latest(multi_version, version))


def resolve_current_versions(
    history: DataFrame,
    records: DataFrame,
    deliveries: DataFrame,
    feed: DataFrame,
    quarantine_path: str,
) -> DataFrame:
    """Return the latest version of each active declaration, as filed, with its ``source``.

    Uploaded ``records`` supersede the history in the order of their ``deliveries``, and feed messages
    supersede both. History and upload rows without a valid ID are written to ``quarantine_path``,
    overwriting its contents.
    """
    fields = [
        f"string({name}) AS {name}"
        for name in DECLARATION_FIELDS
        if name != "declaration_id"
    ]

    def select_versions(
        df: DataFrame, source: str, order_expr: str, cancelled_expr: str = "false"
    ) -> DataFrame:
        metadata = (
            f"'{source}' AS source",
            f"{order_expr} AS {source}_order",
            f"{cancelled_expr} AS cancelled",
        )
        return df.selectExpr("declaration_id", *fields, *metadata)

    timestamped = lookup(
        records, measure(deliveries.select("file_id", "received_at")), ["file_id"]
    )
    is_numeric_id = r"declaration_id RLIKE r'\A[0-9]{1,18}\z'"
    uploads = with_columns(
        timestamped, declaration_id=f"IF({is_numeric_id}, bigint(declaration_id), NULL)"
    )
    stored = select_versions(history, "history", "row_id").unionByName(
        select_versions(uploads, "upload", "struct(received_at, file_id, record_no)"),
        allowMissingColumns=True,
    )
    stored.filter("declaration_id IS NULL").drop("cancelled").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    all_versions = stored.unionByName(
        select_versions(feed, "feed", VERSION, IS_CANCELLATION),
        allowMissingColumns=True,
    )
    # NULL sorts first, so feed messages take precedence over uploads, and uploads over the history.
    order_cols = ("feed_order", "upload_order", "history_order")
    latest = _deduplicate_versions(
        all_versions.filter("declaration_id IS NOT NULL"),
        f"struct({', '.join(order_cols)})",
    )
    return snapshot(latest.filter("NOT cancelled").drop("cancelled", *order_cols)).df


class CurrentDeclarations:
    """Table holding the latest version of every declaration, as filed.

    Each row records the message that last updated it, and cancelled declarations are kept as
    tombstones, so applying messages is idempotent and order-independent.
    """

    _SCHEMA = f"""{DECLARATION_SCHEMA}, row_id bigint,
        message_id bigint, revision int, received_at timestamp_ntz, cancelled boolean"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, f"{folder}/current", self._SCHEMA, ["declaration_id"]
        )
        self.set_aside = AppendTable(
            spark, f"{folder}/without_id", f"row_id bigint, {DECLARATION_SCHEMA}"
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialize a new table with the latest row per ID, and quarantine rows without an ID."""
        if not self.set_aside.next_batch():
            self.set_aside.append(0, history.filter("declaration_id IS NULL"))
        latest = _latest(history.filter("declaration_id IS NOT NULL"), "row_id")
        null_message_cols = dict.fromkeys(
            ("message_id", "revision", "received_at"), "NULL"
        )
        self._table.start_from(
            lambda: with_columns(latest, **null_message_cols, cancelled="false")
        )

    def apply(self, feed: DataFrame) -> int:
        """Upsert messages that are newer than the stored version, and return the number of changed rows."""
        applied = self._table.read().filter("message_id IS NOT NULL")
        stored_versions = applied.selectExpr(
            "declaration_id", f"{VERSION} AS stored_version"
        )
        joined = _latest(feed, VERSION).join(stored_versions, "declaration_id", "left")
        newer = joined.filter(f"stored_version IS NULL OR {VERSION} > stored_version")
        with scratch_scope():
            changes = snapshot(
                with_columns(newer, row_id="bigint(NULL)", cancelled=IS_CANCELLATION)
            )
            if changes.rows:
                self._table.upsert(self._table.next_batch(), changes.df)
        return changes.rows

    def read(self) -> DataFrame:
        """Return the current declarations, excluding cancelled ones."""
        return self._table.read().filter("NOT cancelled").drop("cancelled")


class PeerStatsStore:
    """Incrementally updated peer statistics. Only groups affected by new filings are recomputed.

    Exact quartiles cannot be updated from a summary, so the unit prices are stored as well.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._settings = settings
        key_fields = ", ".join(f"{quoted(key)} string" for key in settings.peer_keys)
        prices_schema = f"{key_fields}, price_per_kg double, log_price_per_kg double, message_id bigint"
        stats_fields = ", ".join(
            f"{name} double" for name in PEER_STATISTICS if name != "peer_count"
        )
        stats_schema = (
            f"{key_fields}, {stats_fields}, peer_count bigint, added_rows bigint"
        )
        self._prices = AppendTable(spark, f"{folder}/unit_prices", prices_schema)
        self._statistics = KeyedTable(
            spark, f"{folder}/peer_statistics", stats_schema, settings.peer_keys
        )

    def start_from(self, cleaned: DataFrame) -> None:
        """Initialize a new store from the cleaned history. An existing store is left unchanged."""
        if not self._prices.next_batch():
            self._prices.append(
                0, with_columns(with_price_features(cleaned), message_id="NULL")
            )
        history = self._prices.read(before=1)
        self._statistics.start_from(
            lambda: with_columns(
                peer_statistics(history, self._settings), added_rows="0"
            )
        )

    def add(self, messages: DataFrame) -> int:
        """Ingest cleaned messages that are not yet stored, and return the number of changed groups.

        Every group whose statistics are stale relative to the stored prices is recomputed. This also
        recovers from a run that stopped after appending prices but before updating the statistics.
        """
        keys = list(self._settings.peer_keys)
        with scratch_scope():
            new_messages = snapshot(
                messages.join(self._stored_messages(), "message_id", "anti")
            )
            if new_messages.rows:
                self._prices.append(
                    self._prices.next_batch(), with_price_features(new_messages.df)
                )
            counts = aggregate(self._stored_messages(), keys, added_rows="count(*)")
            stale_groups = snapshot(
                counts.join(self._statistics.read(), [*keys, "added_rows"], "anti")
            )
            if stale_groups.rows:
                affected_prices = lookup(
                    self._prices.read(), stale_groups, keys, "semi"
                )
                updated_stats = peer_statistics(affected_prices, self._settings).join(
                    stale_groups.df, keys
                )
                self._statistics.upsert(self._statistics.next_batch(), updated_stats)
        return stale_groups.rows

    def read(self) -> DataFrame:
        """Return the statistics, with each group's change ``status`` relative to the history."""
        status = """CASE added_rows WHEN 0 THEN 'unchanged'
            WHEN peer_count THEN 'inserted' ELSE 'updated' END"""
        return with_columns(self._statistics.read(), status=status)

    def _stored_messages(self) -> DataFrame:
        return self._prices.read().filter("message_id IS NOT NULL")


_MONTH_DONE = "_SCORED"


def backfill_months(
    cleaned: DataFrame,
    path: str,
    settings: Settings = MODEL_FREE_SETTINGS,
    redo: Collection[str] = (),
) -> DataFrame:
    """Score each month independently into a table partitioned by month, and return that table.

    Completed months are skipped unless listed in ``redo``. All pending months are processed together,
    and a month's completion marker is written only after its partition is fully written.
    """
    spark = cleaned.sparkSession
    completed_months = {
        name.partition("=")[2]
        for name in files.list_dirs_with_marker(spark, path, _MONTH_DONE)
    }
    df = with_month(cleaned)
    pending = df.filter(~df["decl_month"].isin(sorted(completed_months - set(redo))))
    with scratch_scope():
        if not completed_months or not pending.isEmpty():
            flagged = flag_per_group(pending, ["decl_month"], settings)
            materialized = snapshot(flagged, months="collect_set(decl_month)")
            if not materialized.rows:
                return spark.read.schema(flagged.schema).parquet()
            writer = materialized.df.hint("rebalance", "decl_month").write.partitionBy(
                "decl_month"
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(path)
            for month in materialized.metrics["months"]:
                files.write_json(spark, f"{path}/decl_month={month}/{_MONTH_DONE}", {})
    return spark.read.parquet(path)


def find_flag_changes(
    cleaned: DataFrame, messages: DataFrame, settings: Settings = MODEL_FREE_SETTINGS
) -> DataFrame:
    """Return the stored rows whose flag changes when they are rescored with the cleaned ``messages``."""
    new_rows = messages.withColumnRenamed("message_id", "row_id").select(
        *cleaned.columns
    )
    combined = with_columns(cleaned, is_message="false").union(
        with_columns(new_rows, is_message="true")
    )
    stored_first_settings = replace(settings, id_columns=("is_message", "row_id"))
    before, after = run_concurrently(
        cleaned.sparkSession,
        partial(score, cleaned, settings, ["row_id", "risk_score", "flag"]),
        partial(
            score,
            combined,
            stored_first_settings,
            ["row_id", "risk_score", "flag", "is_message"],
        ),
    )
    baseline = before.rows.toDF("row_id", "risk_before", "was_flagged")
    changed = baseline.join(after.rows.filter("NOT is_message"), "row_id").filter(
        "flag != was_flagged"
    )
    return changed.selectExpr(
        "row_id",
        "IF(flag, 'raised', 'cleared') AS flag_change",
        "risk_before",
        "risk_score AS risk_after",
    )
