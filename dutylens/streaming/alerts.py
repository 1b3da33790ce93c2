"""Score streaming declarations against statistics and models fitted on historical data."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.config import MODEL_FREE_SETTINGS, Settings
from dutylens.functions.sql import aggregate, with_columns, double, double_array_literal
from dutylens.models.pricer import PricingPipeline
from dutylens.operators.cleaning import prepare
from dutylens.operators.features import PRICE_FEATURES, with_price_features
from dutylens.operators.feed import clean_messages
from dutylens.operators.histograms import with_bucket_index
from dutylens.operators.joins import lookup
from dutylens.operators.peers import join_peer_stats
from dutylens.operators.ranks import rank_column, build_rank_table
from dutylens.operators.risk import with_explanation, with_risk_score
from dutylens.scoring import score, with_signals
from dutylens.sources.stores import AppendTable, get_or_build
from dutylens.streaming.runner import run_stream
from dutylens.workspace import MaterializedTable, measure, scratch_scope, snapshot

RANKED_SIGNALS = ("residual_score", "iqr_score", "rarity_score")

_SCORED_SCHEMA = """message_id bigint, declaration_id bigint, residual_score double, iqr_score double,
    rarity_score double, risk_score double, alert boolean, explanation string"""
_RESIDUAL_SCHEMA = """message_id bigint, peer_count bigint, log_price_per_kg double,
    expected_log_price double, residual double"""
_PAGE_SCHEMA = (
    "value double, ties bigint, up_to bigint, page bigint, signal string, shelf bigint"
)
_SMALLEST_PAGE = 8192
_SHELVES = 256


@dataclass(frozen=True)
class ReferenceRanking:
    """A persisted model-free scoring run, used as a read-only reference for ranking new rows.

    Each signal's distinct values are stored in sorted pages of roughly ``sqrt(row_count)`` values.
    A new value is assigned to a page using the pages' lower bounds, then ranked within that page.
    Pages are partitioned by ``signal`` and ``shelf`` (a range of consecutive pages), so a batch
    reads only the partitions it needs.
    """

    medians: dict[str, float]
    row_count: int
    cutoff: float | None
    shelf_pages: int
    page_starts: dict[str, list[tuple[float, int]]]
    peers: MaterializedTable
    pages: DataFrame

    @staticmethod
    def write(declarations: DataFrame, path: str, settings: Settings) -> None:
        """Score historical declarations and write their statistics, ranks and risk cutoff to ``path``."""
        spark = declarations.sparkSession
        cleaned = prepare(declarations, settings)
        scores = score(cleaned.rows, settings, [*RANKED_SIGNALS, "risk_score", "flag"])
        scores.peers.df.write.parquet(f"{path}/peers")
        page_size = max(_SMALLEST_PAGE, math.isqrt(scores.row_count))
        pages_per_partition = scores.row_count // (page_size * _SHELVES) + 1
        ranks = with_columns(
            build_rank_table(scores.rows, RANKED_SIGNALS),
            page=f"(up_to - ties) DIV {page_size}",
        )
        sorted_ranks = with_columns(
            ranks, shelf=f"page DIV {pages_per_partition}"
        ).sortWithinPartitions("signal", "shelf", "value")
        sorted_ranks.write.partitionBy("signal", "shelf").parquet(f"{path}/pages")
        pages = spark.read.schema(_PAGE_SCHEMA).parquet(f"{path}/pages")
        lower_bounds = aggregate(pages, ["signal", "page"], start="min(value)")
        page_starts = aggregate(
            lower_bounds,
            ["signal"],
            starts="sort_array(collect_list(struct(start, page)))",
        )
        metadata = {
            "medians": cleaned.medians,
            "row_count": scores.row_count,
            "cutoff": scores.rows.filter("flag")
            .selectExpr("min(risk_score)")
            .first()[0],
            "shelf_pages": pages_per_partition,
            "page_starts": dict(page_starts.collect()),
        }
        files.write_json(spark, f"{path}/ranking.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReferenceRanking:
        """Load a reference ranking saved by :meth:`write`."""
        return cls(
            **files.read_json(spark, f"{path}/ranking.json"),
            peers=measure(spark.read.parquet(f"{path}/peers")),
            pages=spark.read.schema(_PAGE_SCHEMA).parquet(f"{path}/pages"),
        )

    def with_ranks(self, signals: DataFrame) -> DataFrame:
        """Add each signal's rank relative to the historical values, capped at ``row_count``."""
        probes = reduce(
            DataFrame.union, (self._probes(signals, name) for name in RANKED_SIGNALS)
        )
        page_metrics = {
            name: f"collect_set(page) FILTER (WHERE signal = '{name}')"
            for name in RANKED_SIGNALS
        }
        probes = snapshot(probes, **page_metrics)
        reference = reduce(
            DataFrame.union,
            (self._read_pages(name, probes.metrics[name]) for name in RANKED_SIGNALS),
        )
        by_page = "PARTITION BY signal, page"
        cum_count = f"coalesce(max(up_to) OVER ({by_page} ORDER BY value), min(up_to - ties) OVER ({by_page}), 0)"
        reference_first_window = f"OVER ({by_page} ORDER BY value, asked NULLS FIRST)"
        tie_count = f"IF(lag(value) {reference_first_window} = value, lag(ties) {reference_first_window}, 0)"
        combined = with_columns(
            reference.unionByName(probes.df, allowMissingColumns=True),
            up_to=cum_count,
            equal=tie_count,
        )
        rank = f"least({self.row_count}D, up_to - (equal - 1) / 2D)"
        ranks = snapshot(with_columns(combined.filter("asked IS NOT NULL"), rank=rank))
        for name in RANKED_SIGNALS:
            signal_ranks = ranks.df.filter(f"signal = '{name}'")
            signal_ranks = signal_ranks.selectExpr(
                f"value AS {name}", "asked", f"rank AS {rank_column(name)}"
            )
            signals = lookup(
                signals, ranks.narrowed(signal_ranks), [name], weight="asked"
            ).drop("asked")
        return signals

    def _read_pages(self, name: str, pages: list[int]) -> DataFrame:
        partitions = {page // self.shelf_pages for page in pages}
        predicate = f"shelf IN ({', '.join(map(str, partitions))}) AND page IN ({', '.join(map(str, pages))})"
        return self.pages.filter(
            f"signal = '{name}' AND {predicate}" if pages else "false"
        ).drop("shelf")

    def _probes(self, signals: DataFrame, name: str) -> DataFrame:
        """Return a signal's distinct values, each with its row count (``asked``) and page number."""
        starts, pages = zip(*self.page_starts.get(name, [(0.0, 0)]))
        bucketed = with_bucket_index(
            aggregate(signals, [name], asked="count(*)"), name, starts[1:], "index"
        )
        page = f"bigint(get({double_array_literal(pages)}, index))"
        return bucketed.selectExpr(
            f"'{name}' AS signal", f"{name} AS value", "asked", f"{page} AS page"
        )


def raise_risk_alerts(
    feed: DataFrame,
    declarations: DataFrame,
    folder: str,
    settings: Settings = MODEL_FREE_SETTINGS,
) -> DataFrame:
    """Append each message's risk score to ``scored``, and to ``alerts`` if it meets the fixed historical cutoff."""
    spark = feed.sparkSession
    with scratch_scope():
        write_ranking = partial(ReferenceRanking.write, declarations, settings=settings)
        ranking = ReferenceRanking.load(
            spark, get_or_build(spark, f"{folder}/history", write_ranking)
        )
    features = with_price_features(clean_messages(feed, ranking.medians, settings))
    scored, alerts = (
        AppendTable(spark, f"{folder}/{name}", _SCORED_SCHEMA)
        for name in ("scored", "alerts")
    )

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        signals = with_signals(
            join_peer_stats(snapshot(batch).df, ranking.peers, settings),
            False,
            settings=settings,
        )
        signals = snapshot(
            signals.select("message_id", "declaration_id", *RANKED_SIGNALS)
        ).df
        ranked = with_columns(
            ranking.with_ranks(signals), **{rank_column("z_score"): "0D"}
        )
        risk_scores = with_risk_score(ranked, ranking.row_count, settings.weights)
        flagged = with_columns(
            risk_scores,
            alert=f"coalesce(risk_score >= {double(ranking.cutoff)}, false)",
        )
        appended = scored.append(batch_id, with_explanation(flagged, settings, "alert"))
        alerts.append(batch_id, appended.filter("alert"))

    run_stream(
        features.select(
            "message_id", "declaration_id", *settings.peer_keys, *PRICE_FEATURES
        ),
        folder,
        process_batch,
    )
    return scored.read()


def predict_message_prices(
    feed: DataFrame, pricer: PricingPipeline, folder: str
) -> DataFrame:
    """Append each message's expected price and residual to ``residuals``."""
    messages = clean_messages(
        feed.drop("goods_description"), pricer.medians, pricer.settings
    )
    table = AppendTable(feed.sparkSession, f"{folder}/residuals", _RESIDUAL_SCHEMA)
    run_stream(
        messages,
        folder,
        lambda batch_id, batch: table.append(
            batch_id, pricer.price(snapshot(batch).df)
        ),
    )
    return table.read()
