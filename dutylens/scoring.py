"""End-to-end scoring pipeline that computes risk scores, flags and explanations for cleaned declarations."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from dutylens.config import DEFAULT_SETTINGS, MODEL_FREE_SETTINGS, Settings
from dutylens.functions.sql import aggregate, with_columns, quoted
from dutylens.models.price_model import (
    PEER_MEAN,
    PriceModel,
    fit_imputation,
    fit_price_model,
)
from dutylens.operators.cleaning import IMPUTED_COLUMNS, CleaningResult, prepare
from dutylens.operators.features import (
    PRICE_FEATURES,
    with_date_parts,
    with_price_features,
)
from dutylens.operators.injection import PartialInjection, inject_anomalies
from dutylens.operators.joins import ONE_ROW_PER_KEY, fits_broadcast, lookup
from dutylens.operators.metrics import compute_precision_recall_at_k
from dutylens.operators.peers import (
    PEER_STATISTICS,
    join_peer_stats,
    gaussian_gate_aggregates,
    materialize_peer_stats,
)
from dutylens.operators.risk import (
    NORMALIZED_SIGNALS,
    with_explanation,
    with_risk_score,
    with_signal_ranks,
)
from dutylens.operators.selection import flag_top_fraction, top_fraction_per_group
from dutylens.operators.signals import SIGNALS, with_statistical_signals
from dutylens.workspace import MaterializedTable, snapshot

log = logging.getLogger(__name__)

# Columns that scoring appends to the input, in order.
SCORE_COLUMNS = (
    *PRICE_FEATURES,
    *PEER_STATISTICS,
    "peer_gaussian_ok",
    "z_score",
    "iqr_score",
    "residual",
    "residual_score",
    "rarity_score",
    "rank_score",
    *NORMALIZED_SIGNALS,
    "risk_score",
    "flag",
    "explanation",
)

# Columns that can be recomputed from a row's mass, price and peer statistics.
_DERIVED = {
    *PRICE_FEATURES,
    *PEER_STATISTICS,
    "peer_gaussian_ok",
    "z_score",
    "iqr_score",
    "rarity_score",
}


@dataclass(frozen=True)
class Scores:
    """Scored rows, along with the statistics and model fitted during scoring.

    ``ranking`` is the materialized part of ``rows``, with the input columns and risk score. Reading it needs no join.
    """

    rows: DataFrame
    row_count: int
    gaussian_valid: bool
    peers: MaterializedTable
    model: PriceModel
    ranking: DataFrame


@dataclass(frozen=True)
class Trial:
    """Scores for an anomaly-injected copy, and a single row of detection metrics."""

    scores: Scores
    metrics: DataFrame


def prepare_for_model(
    raw_df: DataFrame, settings: Settings, extra_columns: Sequence[str] = ()
) -> CleaningResult:
    """Clean ``raw_df``, keeping only ``extra_columns`` and the columns that scoring and the model require."""
    uses_fitted_model = settings.model.is_fitted
    optional_columns = {
        "tax_rate": uses_fitted_model,
        "decl_date": uses_fitted_model and settings.model.use_dates,
    }
    return prepare(
        raw_df,
        settings,
        [
            *extra_columns,
            *(name for name, is_used in optional_columns.items() if is_used),
        ],
    )


def with_features(
    cleaned: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the unit price and log features, plus date parts if the model is configured to use them."""
    features_df = with_price_features(cleaned)
    use_dates = settings.model.use_dates and "decl_date" in cleaned.columns
    return with_date_parts(features_df) if use_dates else features_df


def prepare_peer_features(
    cleaned: DataFrame, settings: Settings = DEFAULT_SETTINGS, reread: bool = False
) -> tuple[DataFrame, MaterializedTable]:
    """Return the rows with their features and peer statistics, along with the peer statistics table.

    The rows are materialized if ``reread`` is set and joining the statistics requires a shuffle.
    """
    features_df = with_features(cleaned, settings)
    peer_stats = materialize_peer_stats(features_df, settings)
    joined_df = join_peer_stats(features_df, peer_stats, settings, own=True)
    return (
        snapshot(joined_df).df
        if reread and not fits_broadcast(peer_stats)
        else joined_df
    ), peer_stats


def fit_with_peer_features(
    cleaned: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, MaterializedTable, PriceModel]:
    """Return the outputs of :func:`prepare_peer_features` and a price model fitted on those rows."""
    uses_fitted_model = settings.model.is_fitted
    features_df, peer_stats = prepare_peer_features(
        cleaned, settings, reread=uses_fitted_model
    )
    imputation_result = (
        fit_imputation(with_features(cleaned, settings), settings, peer_stats)
        if uses_fitted_model
        else None
    )
    return (
        features_df,
        peer_stats,
        fit_price_model(features_df, settings, imputation_result),
    )


def with_signals(
    rows: DataFrame,
    gate: bool | str,
    model: PriceModel = PEER_MEAN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add all four signals, unranked, to rows already joined with their peer statistics."""
    return model.with_residuals(with_statistical_signals(rows, gate, settings))


def score(
    cleaned: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Sequence[str] | None = None,
) -> Scores:
    """Score every row, flag the highest-risk fraction and add explanations.

    The result has the input columns followed by :data:`SCORE_COLUMNS`. Passing ``columns``
    prunes the others from the shuffle and the materialized result. ``cleaned`` is scanned
    several times, so it should be materialized, like the output of ``prepare``.
    """
    cleaned = cleaned.drop(*SCORE_COLUMNS)
    columns = list(columns or [*cleaned.columns, *SCORE_COLUMNS])
    features_df, peer_stats, model = fit_with_peer_features(cleaned, settings)
    gate = peer_stats.metrics["gaussian_valid"]

    signals_df = with_signals(features_df, gate, model, settings)
    required_columns = {*columns, *settings.id_columns, "risk_score"}
    # If the peer statistics can be broadcast, join them back later to keep them out of the ranking shuffles and snapshots.
    deferred_stats = (
        [name for name in PEER_STATISTICS if name in required_columns]
        if fits_broadcast(peer_stats)
        else []
    )
    # Derived columns can also be dropped and recomputed, if mass and price are retained anyway.
    recompute_derived = bool(deferred_stats) and required_columns >= set(
        IMPUTED_COLUMNS
    )
    if deferred_stats:
        required_columns = (
            required_columns - (_DERIVED if recompute_derived else set(deferred_stats))
        ) | set(settings.peer_keys)
    ranked_df, row_count = with_signal_ranks(
        snapshot(_keep_columns(signals_df, {*required_columns, *SIGNALS})).df
    )
    risk_df = with_risk_score(ranked_df, row_count, settings.weights)
    scored_df = snapshot(
        _keep_columns(
            risk_df,
            {
                *required_columns,
                *(NORMALIZED_SIGNALS if "explanation" in required_columns else ()),
            },
        )
    ).df

    if required_columns & {"flag", "explanation"}:
        scored_df = flag_top_fraction(
            scored_df, "risk_score", settings.flagged_share, settings.id_columns
        )
        scored_df = with_explanation(scored_df, settings)
    ranking_df = scored_df
    if recompute_derived:
        joined_df = join_peer_stats(
            with_price_features(scored_df), peer_stats, settings, own=True
        )
        scored_df = with_statistical_signals(joined_df, gate, settings)
    elif deferred_stats:
        scored_df = lookup(
            scored_df,
            peer_stats.narrowed(
                _keep_columns(peer_stats.df, {*settings.peer_keys, *deferred_stats})
            ),
            settings.peer_keys,
        )
    metadata = {"gaussian_valid": gate, "price_model": model.algorithm}
    log.info("Scored %d rows: %s", row_count, metadata)
    result_df = scored_df.withMetadata("risk_score", metadata).selectExpr(
        *map(quoted, columns)
    )
    return Scores(result_df, row_count, gate, peer_stats, model, ranking_df)


def flag_per_group(
    cleaned: DataFrame, by: Sequence[str], settings: Settings = MODEL_FREE_SETTINGS
) -> DataFrame:
    """Score each ``by`` group independently, without a model, and return the flagged rows.

    All groups are scored together, so the number of passes does not depend on the number of groups.
    """
    group_settings = replace(settings, peer_keys=(*by, *settings.peer_keys))
    features_df, peer_stats = prepare_peer_features(cleaned, group_settings)
    gate_expr = gaussian_gate_aggregates(settings.gaussian)["gaussian_valid"]
    group_stats = snapshot(
        aggregate(peer_stats.df, by, _rows="sum(peer_count)", _gate=gate_expr)
    )
    signals_df = with_signals(
        lookup(features_df, group_stats, by, weight="_rows"), "_gate", settings=settings
    )

    # Rank only the IDs and signals; the other columns are joined back to the flagged rows at the end.
    id_columns = settings.id_columns
    ranked_df, _ = with_signal_ranks(
        snapshot(_keep_columns(signals_df, {*id_columns, *by, *SIGNALS, "_rows"})).df,
        by,
    )
    risk_columns = {*id_columns, "rank_score", *NORMALIZED_SIGNALS, "risk_score"}
    risk_df = snapshot(
        _keep_columns(
            with_risk_score(ranked_df, "_rows", settings.weights), {*risk_columns, *by}
        )
    ).df
    top_rows = snapshot(
        _keep_columns(
            top_fraction_per_group(
                risk_df, by, "risk_score", settings.flagged_share, id_columns
            ),
            risk_columns,
        )
    )
    flagged_df = with_columns(
        lookup(signals_df, top_rows, id_columns, "inner", weight=ONE_ROW_PER_KEY),
        flag="true",
    )
    return with_explanation(flagged_df, settings).selectExpr(
        *map(quoted, [*cleaned.columns, *SCORE_COLUMNS])
    )


def run_trial(
    cleaned: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Sequence[str] | None = None,
    drawn: PartialInjection | None = None,
) -> Trial:
    """Inject anomalies, score the copy from scratch and compute precision and recall at k.

    Labels are only passed through: no signal or model feature reads them, so there is no label leakage.
    """
    if columns is not None:
        columns = list(
            dict.fromkeys(
                [*columns, *settings.id_columns, "ground_truth", "risk_score"]
            )
        )
    scores = score(inject_anomalies(cleaned, settings, drawn), settings, columns)
    metrics_df = compute_precision_recall_at_k(
        scores.ranking,
        ["risk_score"],
        "ground_truth",
        [settings.evaluated_share],
        settings.id_columns,
    )
    return Trial(
        scores,
        metrics_df.withColumnRenamed("row_count", "rows_scored").drop("score", "share"),
    )


def _keep_columns(df: DataFrame, columns: set[str]) -> DataFrame:
    return df.drop(*(name for name in df.columns if name not in columns))
