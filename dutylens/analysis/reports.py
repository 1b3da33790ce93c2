"""Reports that aggregate scored rows by month, office and importer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutylens.config import DEFAULT_SETTINGS, UNKNOWN, Settings
from dutylens.functions.dates import parse_date, month_index
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    alias_exprs,
    quoted,
    text,
)
from dutylens.operators.features import with_month
from dutylens.operators.selection import top_fraction_per_group
from dutylens.workspace import snapshot

ALL = "ALL"

_RISK_BINS = 10
_MIN_BIN_SHARE = 0.0001


def subtotal_labels(*columns: str) -> dict[str, str]:
    """Return SQL expressions that label the aggregated dimensions of a rollup or cube row as 'ALL'."""
    return {
        f"_{name}": f"IF(grouping({name}) = 1, {text(ALL)}, {name})" for name in columns
    }


def compute_risk_drift(scored_df: DataFrame) -> DataFrame:
    """Return each month's flag rate, mean risk and population stability index (PSI) against all months."""
    # Compare against the bin edges, since multiplying the score by ten introduces floating-point error.
    bin_index_expr = " + ".join(
        f"int(risk_score > {double(b / _RISK_BINS)})" for b in range(1, _RISK_BINS)
    )
    bin_count_exprs = {f"_bin_{b}": f"count_if(_bin = {b})" for b in range(_RISK_BINS)}
    monthly_df = aggregate(
        with_columns(with_month(scored_df), _bin=bin_index_expr),
        ["decl_month"],
        row_count="count(*)",
        flag_rate="count_if(flag) / count(*)",
        mean_risk="avg(risk_score)",
        **bin_count_exprs,
    )
    monthly_stats = snapshot(
        monthly_df,
        **{name: f"sum({name}) / sum(row_count)" for name in bin_count_exprs},
    )
    psi_terms = []
    for name in bin_count_exprs:
        month_share = f"greatest({name} / row_count, {double(_MIN_BIN_SHARE)})"
        overall_share = double(max(monthly_stats.metrics[name] or 0, _MIN_BIN_SHARE))
        psi_terms.append(
            f"({month_share} - {overall_share}) * ln({month_share} / {overall_share})"
        )
    return with_columns(monthly_stats.df, stability_index=" + ".join(psi_terms)).drop(
        *bin_count_exprs
    )


def build_weekly_office_queues(
    scored_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the highest-risk fraction of dated rows per office and week, ranked by ``queue_rank``."""
    dated_df = with_columns(scored_df, _day=parse_date()).filter("_day IS NOT NULL")
    weekly_df = with_columns(dated_df, week_start="date_sub(_day, weekday(_day))").drop(
        "_day"
    )
    queues_df = top_fraction_per_group(
        weekly_df,
        ["office_id", "week_start"],
        "risk_score",
        settings.flagged_share,
        settings.id_columns,
    )
    return with_columns(queues_df, queue_rank="int(position)").drop("position")


def build_flag_rollup(scored_df: DataFrame, offices_df: DataFrame) -> DataFrame:
    """Roll up flag counts, flagged value and mean risk by district, office and chapter, with subtotals."""
    dimensions = ("district", "office_id", "chapter")
    preaggregated_df = aggregate(
        with_columns(scored_df, chapter="left(product_code, 2)"),
        ["office_id", "chapter"],
        rows="count(*)",
        flags="count_if(flag)",
        value="sum(IF(flag, item_price, 0D))",
        risk="sum(risk_score)",
    )
    joined_df = preaggregated_df.join(
        offices_df.select("office_id", "district"), "office_id", "left"
    )
    agg_exprs = {
        "report_level": "array('chapter', 'office', 'district', 'total')[bit_count(grouping_id())]",
        **subtotal_labels(*dimensions),
        "row_count": "sum(rows)",
        "flagged_count": "sum(flags)",
        "flag_rate": "sum(flags) / sum(rows)",
        "flagged_value": "sum(value)",
        "mean_risk": "sum(risk) / sum(rows)",
    }
    rollup_df = (
        joined_df.fillna(UNKNOWN, ["district"])
        .rollup(*dimensions)
        .agg(*map(F.expr, alias_exprs(agg_exprs)))
    )
    return rollup_df.selectExpr(
        *(f"{name} AS {name.lstrip('_')}" for name in agg_exprs)
    )


def build_importer_profiles(
    scored_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each importer's risk, including its number of flagged rows, peer groups and months."""
    group_key_expr = f"struct({', '.join(map(quoted, settings.peer_keys))})"
    keyed_df = with_columns(
        scored_df.filter("importer_id IS NOT NULL"),
        _group=f"IF(flag, {group_key_expr}, NULL)",
        _month=f"IF(flag, {month_index(parse_date())}, NULL)",
    )
    # Pre-aggregate unflagged rows to one per importer, since the distinct counts expand every input row.
    preaggregated_df = aggregate(
        keyed_df,
        ["importer_id", "_group", "_month"],
        rows="count(*)",
        flags="count_if(flag)",
        risk="sum(risk_score)",
        riskiest="min(struct(-risk_score, row_id))",
    )
    return aggregate(
        preaggregated_df,
        ["importer_id"],
        row_count="sum(rows)",
        flagged_count="sum(flags)",
        mean_risk="sum(risk) / sum(rows)",
        flagged_groups="count(DISTINCT _group)",
        flagged_months="count(DISTINCT _month)",
        riskiest_row_id="min(riskiest).row_id",
    )


def hit_rates_by_reason(flagged_df: DataFrame) -> DataFrame:
    """Return the flag count and inspection hit rate for each explanation."""
    return aggregate(
        flagged_df,
        ["explanation"],
        flagged_count="count(*)",
        labelled_count="count(label)",
        confirmed_count="count_if(label = 1)",
        hit_rate="avg(label)",
    )
