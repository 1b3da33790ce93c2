"""Inject labelled synthetic anomalies into a copy of the table to evaluate the detector."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.draws import standard_normal, uniform
from dutylens.functions.sql import with_columns, double, text
from dutylens.operators.features import UNIT_PRICE
from dutylens.operators.peers import join_baselines, borderline_price, robust_baselines
from dutylens.operators.sampling import exact_sample
from dutylens.operators.selection import build_top_k_conditions, top_count
from dutylens.workspace import MaterializedTable, snapshot

KINDS = ("undervalued", "noisy", "rare", "borderline")
UNTOUCHED = "none"


@dataclass(frozen=True)
class PartialInjection:
    """Labelled rows with all anomalies injected except borderline prices, and the baselines to compute those."""

    rows: DataFrame
    baselines: MaterializedTable


def allocate_anomaly_counts(rows: int, share: float) -> list[int]:
    """Split a ``share`` of ``rows`` evenly across :data:`KINDS`. Earlier kinds get the remainder."""
    per_kind, remainder = divmod(top_count(rows, share), len(KINDS))
    return [per_kind + (index < remainder) for index in range(len(KINDS))]


def assign_anomalies(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``kind`` and the ``ground_truth`` label, marking an exact, uniformly sampled share of rows as anomalies."""
    options = settings.injection
    randomized = with_columns(
        df, _draw=uniform(settings.id_columns, options.seed, "anomaly")
    )
    conditions = build_top_k_conditions(
        randomized,
        ["_draw"],
        lambda rows: list(
            itertools.accumulate(allocate_anomaly_counts(rows, options.share))
        ),
        settings.id_columns,
    )
    kind_cases = [
        F.when(condition, kind) for condition, kind in zip(conditions["_draw"], KINDS)
    ]
    assigned = randomized.withColumn(
        "kind", F.coalesce(*kind_cases, F.lit(UNTOUCHED))
    ).drop("_draw")
    return with_columns(assigned, ground_truth=f"int(kind != {text(UNTOUCHED)})")


def _scale_price(df: DataFrame, kind: str, factor: str) -> DataFrame:
    scaled_price = f"coalesce(item_price, 0D) * {factor}"
    return with_columns(
        df, item_price=f"IF(kind = {text(kind)}, {scaled_price}, item_price)"
    )


def inject_undervaluation(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scale down the price of 'undervalued' rows by a uniformly distributed factor."""
    low, high = settings.injection.undervaluation_range
    random_expr = uniform(
        settings.id_columns, settings.injection.seed, "undervaluation"
    )
    return _scale_price(
        df, "undervalued", f"({double(low)} + {double(high - low)} * {random_expr})"
    )


def inject_noise(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Multiply the price of 'noisy' rows by a normally distributed factor centred on 1."""
    options = settings.injection
    random_expr = standard_normal(settings.id_columns, options.seed, "noise")
    factor = f"1 + {double(options.noise_deviation)} * {random_expr}"
    return _scale_price(
        df, "noisy", f"greatest({double(options.noise_floor)}, {factor})"
    )


def inject_rare_keys(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Assign nonexistent product and origin codes to 'rare' rows."""
    rare_codes = {
        "product_code": settings.injection.rare_product,
        "origin": settings.injection.rare_origin,
    }
    replacements = {key: code for key, code in rare_codes.items() if key in df.columns}
    return with_columns(
        df,
        **{
            key: f"IF(kind = 'rare', {text(code)}, string({key}))"
            for key, code in replacements.items()
        },
    )


def _compute_baselines(df: DataFrame, settings: Settings) -> MaterializedTable:
    priced = with_columns(df, price_per_kg=UNIT_PRICE)
    return snapshot(
        robust_baselines(priced, settings.peer_keys),
        priced_groups="count(baseline_median)",
    )


def inject_borderline(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    baselines: MaterializedTable | None = None,
) -> DataFrame:
    """Price 'borderline' rows at the low end of their peer range. ``baselines`` defaults to those of ``df``."""
    keys = settings.peer_keys
    baselines = baselines or _compute_baselines(df, settings)
    fallback = (
        with_columns(df, price_per_kg=UNIT_PRICE)
        if baselines.metrics["priced_groups"] < baselines.rows
        else None
    )
    price_expr = borderline_price(settings.injection.borderline_factor)
    injected = with_columns(
        join_baselines(df, baselines, keys, fallback),
        item_price=f"IF(kind = 'borderline' AND net_mass > 0, {price_expr}, item_price)",
    )
    return injected.drop("baseline_source", "baseline_median", "baseline_iqr")


def draw_anomalies(
    cleaned: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> PartialInjection:
    """Run the steps of :func:`inject_anomalies` that do not depend on the borderline factor."""
    options = settings.injection
    sampled = exact_sample(cleaned, options.max_rows, settings.id_columns, options.seed)
    injected = (
        with_columns(sampled, original_price="item_price")
        .transform(assign_anomalies, settings)
        .transform(inject_undervaluation, settings)
        .transform(inject_noise, settings)
        .transform(inject_rare_keys, settings)
    )
    return PartialInjection(injected, _compute_baselines(injected, settings))


def inject_anomalies(
    cleaned: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    partial: PartialInjection | None = None,
) -> DataFrame:
    """Return a materialized copy of the rows with all four anomaly kinds, labels and the original price.

    No rows are added. With ``max_rows`` set, the copy is a random sample of that size. Runs that
    differ only in the borderline factor can reuse one :func:`draw_anomalies` result as ``partial``.
    """
    partial = partial or draw_anomalies(cleaned, settings)
    return snapshot(inject_borderline(partial.rows, settings, partial.baselines)).df
