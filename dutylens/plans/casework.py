"""Jobs that turn the model-free flags into reports, inspection queues and cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.analysis import evidence, reports, traders
from dutylens.plans.inputs import load_scored_history
from dutylens.sources.tables import read_table
from dutylens.workspace import job

_ITEM_COLUMNS = ("row_id", "product_code", "origin")
_RISK_COLUMNS = ("risk_score", "flag")


@job
def comparable_declarations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each flagged row, find the unflagged declarations closest in mass with the same product and origin."""
    scored_df = load_scored_history(
        spark, data_dir, *_ITEM_COLUMNS, "net_mass", "price_per_kg", "flag"
    )
    return evidence.find_nearest_unflagged_peers(scored_df, count)


@job
def duty_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value and duty shortfall on flagged declarations priced below their peer median."""
    input_columns = (
        "net_mass",
        "tax_rate",
        "price_per_kg",
        "peer_median_price",
        "flag",
    )
    scored_df = load_scored_history(spark, data_dir, *_ITEM_COLUMNS, *input_columns)
    gaps_df = evidence.estimate_duty_gaps(
        scored_df, read_table(spark, data_dir, "tariff_codes")
    )
    return gaps_df.select(*_ITEM_COLUMNS, "value_gap", "applied_rate", "duty_gap")


@job
def office_inspection_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly queue of each office's highest-risk rows, instead of applying one national cutoff."""
    scored_df = load_scored_history(
        spark, data_dir, "row_id", "office_id", "decl_date", *_RISK_COLUMNS
    )
    return reports.build_weekly_office_queues(scored_df).selectExpr(
        "office_id",
        "week_start",
        "queue_rank",
        "row_id",
        "risk_score",
        "flag AS national_flag",
    )


@job
def flag_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flag counts, flagged value and mean risk by district, office and chapter, with subtotals."""
    scored_df = load_scored_history(
        spark, data_dir, "office_id", "product_code", "item_price", *_RISK_COLUMNS
    )
    return reports.build_flag_rollup(
        scored_df, read_table(spark, data_dir, "customs_offices")
    )


@job
def monthly_risk_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the flag rate and risk score distribution against the full history."""
    return reports.compute_risk_drift(
        load_scored_history(spark, data_dir, "decl_date", *_RISK_COLUMNS)
    )


@job
def importer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by importer, to identify repeatedly flagged importers for post-clearance audits."""
    scored_df = load_scored_history(
        spark, data_dir, *_ITEM_COLUMNS, "importer_id", "decl_date", *_RISK_COLUMNS
    )
    return reports.build_importer_profiles(scored_df)


@job
def flagged_trader_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group importers and sellers linked by flagged declarations into cases (connected components)."""
    return traders.find_flagged_networks(
        load_scored_history(spark, data_dir, "importer_id", "seller_id", "flag")
    )


@job
def trader_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk over the trader graph, to identify importers that share sellers with high-risk importers."""
    return traders.propagate_risk(
        load_scored_history(spark, data_dir, "importer_id", "seller_id", "flag")
    )
