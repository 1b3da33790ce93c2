"""The price model's feature columns and the imputation of their missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dutylens.config import UNKNOWN, ModelSettings
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    double,
    quoted,
    records,
    text,
)
from dutylens.operators.features import DATE_PARTS

TARGET = "log_price_per_kg"
PEER_FEATURES = ("peer_mean_log_price", "peer_std_log_price", "peer_count")
NUMERIC_FEATURES = ("net_mass", "tax_rate", "log_mass", *PEER_FEATURES)


def filled(feature: str) -> str:
    """Return the name of a feature's imputed column. The original column keeps its NULLs."""
    return f"filled_{feature}"


@dataclass(frozen=True)
class Imputation:
    """Fill values for numeric and categorical features, learned from the training data."""

    medians: Mapping[str, float]
    categories: Mapping[str, str]

    @property
    def features(self) -> list[str]:
        """All feature names, numeric features first."""
        return [*self.medians, *self.categories]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add an imputed column, named by :func:`filled`, for every feature."""
        numeric_exprs = {
            filled(name): f"coalesce(double({quoted(name)}), {double(median)})"
            for name, median in self.medians.items()
        }
        categorical_exprs = {
            filled(name): f"coalesce(string({quoted(name)}), {text(label)})"
            for name, label in self.categories.items()
        }
        return with_columns(df, **numeric_exprs, **categorical_exprs)


def numeric_features(df: DataFrame, settings: ModelSettings) -> list[str]:
    """Return the numeric model features present in ``df``."""
    candidates = (*NUMERIC_FEATURES, *(DATE_PARTS if settings.use_dates else ()))
    return [name for name in candidates if name in df.columns]


def compute_category_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, str]:
    """Return the fill value for each categorical column: 'UNKNOWN' or its most frequent value.

    Ties are broken by the smallest value. Grouping by value distributes the counting across the
    cluster, whereas ``mode`` would hold every distinct value in one task.
    """
    fill_values = dict.fromkeys(columns, UNKNOWN)
    if strategy == "constant" or not columns:
        return fill_values
    unpivoted_df = df.selectExpr(
        records(
            {"feature": text(name), "label": f"string({quoted(name)})"}
            for name in columns
        )
    )
    counts_df = aggregate(
        unpivoted_df.filter("label IS NOT NULL"), ["feature", "label"], size="count(*)"
    )
    return fill_values | dict(
        aggregate(
            counts_df, ["feature"], top="min(struct(-size, label)).label"
        ).collect()
    )
