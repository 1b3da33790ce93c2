"""A common interface to the algorithms that predict a declaration's expected log unit price."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.sql import with_columns, double
from dutylens.models import boosting, least_squares, mllib
from dutylens.models.imputation import (
    NUMERIC_FEATURES,
    PEER_FEATURES,
    TARGET,
    Imputation,
    compute_category_fill_values,
    filled,
    numeric_features,
)
from dutylens.operators.features import DATE_PARTS
from dutylens.operators.histograms import Histogram, grid_histograms
from dutylens.operators.peers import join_peer_stats
from dutylens.operators.quantiles import compute_medians
from dutylens.operators.signals import with_residual
from dutylens.workspace import MaterializedTable

log = logging.getLogger(__name__)

EXPECTED = "expected_log_price"
UNFITTED = "unfitted"

# Relative binning resolution: trees can distinguish feature values that differ by one part in this many.
_FEATURE_RESOLUTION = 256

_REGRESSORS = {
    "boosted": boosting.BoostedTrees,
    "mllib_boosted": mllib.MllibTrees,
    "linear": least_squares.LinearModel,
}


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. ``algorithm`` is the one actually used, which may differ from the configured one."""

    algorithm: str
    imputation: Imputation = Imputation({}, {})
    regressor: (
        boosting.BoostedTrees | mllib.MllibTrees | least_squares.LinearModel | None
    ) = None
    typical_target: float = 0.0

    def with_residuals(self, df: DataFrame) -> DataFrame:
        """Add ``expected_log_price``, ``residual`` and ``residual_score``. Supports streaming DataFrames.

        A missing price is replaced by the training median when computing the residual. An unfitted
        model predicts the declared price, so its residuals are 0.
        """
        actual_expr = f"coalesce({TARGET}, {double(self.typical_target)})"
        if self.regressor:
            predicted_df = self.regressor.predict(self.imputation.apply(df), EXPECTED)
            predicted_df = predicted_df.drop(*map(filled, self.imputation.features))
        else:
            expected_expr = (
                actual_expr if self.algorithm == UNFITTED else "peer_mean_log_price"
            )
            predicted_df = with_columns(df, **{EXPECTED: expected_expr})
        return with_residual(predicted_df, actual_expr)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, its encoding and its fill values to the new directory ``path``."""
        if self.regressor:
            self.regressor.save(spark, path)
        metadata = {
            "algorithm": self.algorithm,
            "imputation": asdict(self.imputation),
            "typical_target": self.typical_target,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Read a model written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        regressor_cls = _REGRESSORS.get(metadata["algorithm"])
        return cls(
            metadata["algorithm"],
            Imputation(**metadata["imputation"]),
            regressor_cls.load(spark, path) if regressor_cls else None,
            metadata["typical_target"],
        )


PEER_MEAN = PriceModel("peer_mean")

ImputationFit = tuple[Imputation, dict[str, Histogram], float]


def fit_imputation(
    rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    peers: MaterializedTable | None = None,
) -> ImputationFit:
    """Compute fill values, feature and target histograms, and the target median from the rows with a price.

    The features are the mass, tax rate, peer statistic and peer key columns that are present in ``rows``
    and not entirely NULL. The peer statistics of ``rows`` may be passed separately as ``peers``. They are
    then read once per group, which avoids a join in each pass over the rows.
    """
    training_df = rows.filter(f"{TARGET} IS NOT NULL")
    histograms, medians = _compute_histograms_and_medians(
        training_df, [*numeric_features(rows, settings.model), TARGET]
    )
    target_median = medians.pop(TARGET, 0.0)
    if peers:
        peer_histograms, peer_medians = _compute_histograms_and_medians(
            peers.df, PEER_FEATURES, "peer_count"
        )
        # A group's count excludes rows whose unit price overflows, but the model trains on them.
        if peer_histograms["peer_count"].total != histograms[TARGET].total:
            peer_histograms, peer_medians = _compute_histograms_and_medians(
                join_peer_stats(training_df, peers, settings, own=True), PEER_FEATURES
            )
        histograms, all_medians = histograms | peer_histograms, medians | peer_medians
        medians = {
            name: all_medians[name]
            for name in (*NUMERIC_FEATURES, *DATE_PARTS)
            if name in all_medians
        }
    categories = [key for key in settings.peer_keys if key in rows.columns]
    imputation = Imputation(
        medians,
        compute_category_fill_values(
            training_df, categories, settings.model.category_fill
        ),
    )
    return (
        imputation,
        {name: histograms[name] for name in (*medians, TARGET)},
        target_median,
    )


def fit_price_model(
    rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    described: ImputationFit | None = None,
) -> PriceModel:
    """Fit the configured model on all rows that have a price, using the features from :func:`fit_imputation`.

    If boosting fails, logs a warning and falls back to least squares. Pass a :func:`fit_imputation`
    result as ``described`` to reuse it across models with the same rows and features.
    """
    model_settings = settings.model
    if not model_settings.is_fitted:
        return PEER_MEAN

    imputation, histograms, target_median = described or fit_imputation(rows, settings)
    histograms = dict(histograms)
    target_histogram = histograms.pop(TARGET)
    if (
        target_histogram.total < max(1, model_settings.min_rows)
        or not imputation.features
    ):
        log.warning(
            "Too little to fit a price model on (%d rows); residuals are 0",
            target_histogram.total,
        )
        return PriceModel(UNFITTED, imputation, None, target_median)

    training_df = imputation.apply(rows.filter(f"{TARGET} IS NOT NULL"))
    categories = list(map(filled, imputation.categories))
    algorithm = model_settings.algorithm
    regressor = None
    try:
        if algorithm == "boosted":
            feature_histograms = {
                filled(name): histogram
                for name, histogram in _align_mass_bins(histograms).items()
            }
            id_columns = settings.id_columns
            regressor = boosting.fit_boosted_trees(
                training_df,
                feature_histograms,
                categories,
                TARGET,
                target_histogram.total,
                model_settings,
                id_columns,
            )
        elif algorithm == "mllib_boosted":
            regressor = mllib.fit_mllib_trees(
                training_df,
                list(map(filled, histograms)),
                categories,
                TARGET,
                model_settings,
            )
    except Exception:
        log.warning(
            "The boosted fit failed; falling back to least squares", exc_info=True
        )
    if regressor is None:
        column_histograms = {
            filled(name): histogram for name, histogram in histograms.items()
        } | {TARGET: target_histogram}
        bounds = {
            name: (histogram.low[0], histogram.high[-1])
            for name, histogram in column_histograms.items()
        }
        algorithm = "linear"
        regressor = least_squares.fit_least_squares(
            training_df, bounds, categories, TARGET
        )
    log.info("Fitted the %s price model on %d rows", algorithm, target_histogram.total)
    return PriceModel(algorithm, imputation, regressor, target_median)


def _compute_histograms_and_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> tuple[dict[str, Histogram], dict[str, float]]:
    histograms = grid_histograms(df, columns, DATE_PARTS, _FEATURE_RESOLUTION, weight)
    return histograms, compute_medians(df, columns, histograms, weight)


def _align_mass_bins(histograms: dict[str, Histogram]) -> dict[str, Histogram]:
    """Derive the ``log_mass`` bins from ``net_mass``. Two sets of edges on one quantity would double the cell count."""
    if not {"net_mass", "log_mass"} <= histograms.keys():
        return histograms
    mass_histogram = histograms["net_mass"]
    return histograms | {
        "log_mass": Histogram(
            np.log1p(mass_histogram.low.clip(0)),
            np.log1p(mass_histogram.high.clip(0)),
            mass_histogram.count,
        )
    }
