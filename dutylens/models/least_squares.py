"""Ordinary least squares on numeric features and one-hot encoded categories.

Spark ML would iterate over every row about a hundred times. However, rows with the same labels differ
only in their numeric features, so their squared error decomposes into the error at the group mean and
a within-group scatter matrix whose size is independent of the row count. One pass computes both, and
Spark ML then iterates over one weighted row per group, plus a few synthetic rows encoding the scatter.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    alias_exprs,
    quoted,
    records,
)
from dutylens.models.encoding import (
    FEATURES_COLUMN,
    FeatureEncoding,
    join_label_values,
    fit_encoding,
)
from dutylens.workspace import MaterializedTable, checkpoint, measure, snapshot


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: a ``baseline`` at the feature means (``centres``), ``slopes`` and label coefficients."""

    baseline: float
    slopes: Mapping[str, float]
    centres: Mapping[str, float]
    categories: Sequence[str]
    labels: MaterializedTable

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column. Features must not be NULL; an unseen label contributes 0."""
        return self._with_formula(
            df, output_col, " + ".join([double(self.baseline), *self._terms()])
        )

    def explain(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of each feature's contribution relative to the baseline, numeric features first."""
        return self._with_formula(df, output_col, f"array({', '.join(self._terms())})")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the directory ``path``."""
        self.labels.df.write.parquet(f"{path}/labels")
        files.write_json(
            spark,
            f"{path}/linear.json",
            {k: v for k, v in vars(self).items() if k != "labels"},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Read a model written by :meth:`save`."""
        labels = measure(spark.read.parquet(f"{path}/labels"))
        return cls(**files.read_json(spark, f"{path}/linear.json"), labels=labels)

    def _terms(self) -> list[str]:
        return [
            *(
                f"({double(slope)} * {quoted(name)} - {double(slope * self.centres[name])})"
                for name, slope in self.slopes.items()
            ),
            *(
                f"coalesce({quoted(f'{name}_coefficient')}, 0D)"
                for name in self.categories
            ),
        ]

    def _with_formula(self, df: DataFrame, output_col: str, formula: str) -> DataFrame:
        joined_df = join_label_values(df, self.labels, self.categories, "coefficient")
        return with_columns(joined_df, **{output_col: formula}).drop(
            *(f"{category}_coefficient" for category in self.categories)
        )


def solve_weighted_least_squares(
    df: DataFrame,
    encoding: FeatureEncoding,
    target_col: str,
    weight_col: str,
    tolerance: float,
) -> np.ndarray:
    """Return weighted least-squares coefficients without an intercept. Uses L-BFGS, which tolerates collinearity."""
    regression = LinearRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol=target_col,
        weightCol=weight_col,
        fitIntercept=False,
        solver="l-bfgs",
        maxIter=2000,
        tol=tolerance,
    )
    # Every iteration ships the plan to the tasks, so truncate the lineage and drop the slot name metadata.
    vectors_df = (
        encoding.with_vector(df)
        .select(FEATURES_COLUMN, target_col, weight_col)
        .withMetadata(FEATURES_COLUMN, {})
    )
    return regression.fit(checkpoint(vectors_df)).coefficients.toArray()


def fit_least_squares(
    df: DataFrame,
    bounds: Mapping[str, tuple[float, float]],
    categories: Sequence[str],
    target_col: str,
) -> LinearModel:
    """Fit unregularized least squares with an intercept on all rows.

    ``bounds`` holds the minimum and maximum of each numeric feature and of the target. Each column
    is min-max scaled to [0, 1], so that its products neither overflow nor lose precision.
    """
    numeric_cols = [name for name in bounds if name != target_col]
    columns = [*numeric_cols, target_col]
    low, high = np.array([bounds[name] for name in columns]).T
    half_range = high / 2 - low / 2
    scales = np.divide(
        0.5,
        half_range,
        out=np.zeros(len(columns)),
        where=half_range > sys.float_info.min,
    )
    scaled_exprs = {
        name: f"{quoted(name)} * {double(scale)} - {double(minimum * scale)}"
        for name, minimum, scale in zip(columns, low, scales)
    }
    group_stats, means, scatter = _compute_group_stats(
        with_columns(df, **scaled_exprs), columns, categories
    )

    encoding = fit_encoding(group_stats.df, numeric_cols, categories, weight="_rows")
    coefficients = np.zeros(encoding.size)
    if scales[-1]:
        centred_exprs = {
            name: f"{quoted(name)} - {double(mean)}"
            for name, mean in zip(columns, means)
        }
        training_df = group_stats.df.selectExpr(
            *map(quoted, categories), "_rows", *alias_exprs(centred_exprs)
        ).unionByName(
            _scatter_matrix_to_rows(
                df.sparkSession, scatter, columns, group_stats.metrics["_total"]
            ),
            allowMissingColumns=True,
        )
        coefficients = (
            solve_weighted_least_squares(
                training_df, encoding, target_col, "_rows", tolerance=1e-6
            )
            / scales[-1]
        )
        coefficients[: len(numeric_cols)] *= scales[:-1]
    *centres, baseline = (low * (1 - means) + high * means).tolist()
    slopes = dict(zip(numeric_cols, coefficients[: len(numeric_cols)].tolist()))
    return LinearModel(
        baseline,
        slopes,
        dict(zip(numeric_cols, centres)),
        list(categories),
        encoding.labelled(coefficients),
    )


def _compute_group_stats(
    df: DataFrame, columns: Sequence[str], categories: Sequence[str]
) -> tuple[MaterializedTable, np.ndarray, np.ndarray]:
    """Return per-group counts and means, the overall means, and the within-group scatter divided by the row count."""
    upper_indices = np.triu_indices(len(columns))
    product_exprs = {
        f"_product_{i}_{j}": f"{quoted(columns[i])} * {quoted(columns[j])}"
        for i, j in zip(*upper_indices)
    }
    aggregated_df = aggregate(
        df,
        categories,
        _rows="count(*)",
        **{name: f"sum({quoted(name)}) / count(*)" for name in columns},
        **{name: f"sum({product})" for name, product in product_exprs.items()},
    )
    group_stats = snapshot(
        aggregated_df,
        _total="sum(_rows)",
        **{name: f"sum(_rows * {quoted(name)}) / sum(_rows)" for name in columns},
        **{
            name: f"sum({name} - _rows * {product}) / sum(_rows)"
            for name, product in product_exprs.items()
        },
    )
    scatter = np.zeros((len(columns), len(columns)))
    scatter[upper_indices] = scatter.T[upper_indices] = [
        group_stats.metrics[name] for name in product_exprs
    ]
    return (
        group_stats,
        np.array([group_stats.metrics[name] for name in columns]),
        scatter,
    )


def _scatter_matrix_to_rows(
    spark: SparkSession, scatter: np.ndarray, columns: Sequence[str], weight: int
) -> DataFrame:
    """Return synthetic rows without category labels whose outer products sum to ``scatter`` (a matrix square root)."""
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    matrix_sqrt = (eigenvectors * np.sqrt(eigenvalues.clip(0))).T * (
        scatter.diagonal() > 0
    )
    rows_expr = records(
        {"_rows": f"{weight}L", **dict(zip(columns, map(double, row)))}
        for row in matrix_sqrt
    )
    return spark.sql(f"SELECT {rows_expr}")
