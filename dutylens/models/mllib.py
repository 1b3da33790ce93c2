"""Boosted trees from Spark ML, which suit low-cardinality categories and allow any depth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from dutylens.config import ModelSettings
from dutylens.models.encoding import FEATURES_COLUMN, FeatureEncoding, fit_encoding

_PREDICTION_COLUMN = "_prediction"


@dataclass(frozen=True)
class MllibTrees:
    """A fitted Spark ML regressor and its feature encoding."""

    encoding: FeatureEncoding
    model: GBTRegressionModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column. Features must not be NULL; an unseen category is encoded as all zeros."""
        predicted_df = self.model.transform(self.encoding.with_vector(df))
        return predicted_df.drop(FEATURES_COLUMN, output_col).withColumnRenamed(
            _PREDICTION_COLUMN, output_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the directory ``path``."""
        self.encoding.save(spark, path)
        self.model.save(f"{path}/regressor")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MllibTrees:
        """Read a model written by :meth:`save`."""
        return cls(
            FeatureEncoding.load(spark, path),
            GBTRegressionModel.load(f"{path}/regressor"),
        )


def fit_mllib_trees(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categories: Sequence[str],
    target_col: str,
    settings: ModelSettings,
) -> MllibTrees:
    """Fit ``GBTRegressor``. It has no leaf penalty and fits trees to twice the residual, so the step size is halved."""
    encoding = fit_encoding(df, numeric_cols, categories)
    estimator = GBTRegressor(
        featuresCol=FEATURES_COLUMN,
        labelCol=target_col,
        predictionCol=_PREDICTION_COLUMN,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=repr(float(settings.feature_share)),
        seed=settings.seed,
    )
    return MllibTrees(encoding, estimator.fit(encoding.with_vector(df)))
