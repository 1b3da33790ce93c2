"""One-hot encoding into sparse feature vectors for Spark ML models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.functions.sql import (
    aggregate,
    with_columns,
    alias_exprs,
    quoted,
    records,
    text,
)
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_row_number
from dutylens.workspace import MaterializedTable, measure, snapshot

FEATURES_COLUMN = "_features"


def slot_column(category: str) -> str:
    """Return the name of the column that holds the vector slot of a row's ``category``."""
    return f"{category}_slot"


def join_label_values(
    df: DataFrame, labels: MaterializedTable, categories: Iterable[str], value_col: str
) -> DataFrame:
    """Join ``<category>_<value_col>`` from the label table for each category. It is NULL for an unseen label."""
    for name in categories:
        columns = alias_exprs(
            {name: "label", "_size": "size", f"{name}_{value_col}": value_col}
        )
        category_labels = labels.narrowed(
            labels.df.filter(f"category = {text(name)}").selectExpr(*columns)
        )
        # New data may be skewed on different labels, so probe it for hot keys. Streams use the training counts.
        df = lookup(
            df, category_labels, [name], weight="_size" if df.isStreaming else None
        ).drop("_size")
    return df


@dataclass(frozen=True)
class FeatureEncoding:
    """The feature vector layout: numeric features first, then one slot per label of each category, in order.

    Labels are stored in a table and joined to the rows, so they never have to be collected on one machine.
    """

    numeric: Sequence[str]
    label_counts: Mapping[str, int]
    labels: MaterializedTable

    @property
    def size(self) -> int:
        """Number of slots in the vector."""
        return len(self.numeric) + sum(self.label_counts.values())

    def _first_slot(self, category: str) -> int:
        preceding_counts = list(self.label_counts.values())[
            : list(self.label_counts).index(category)
        ]
        return len(self.numeric) + sum(preceding_counts)

    def slots(self) -> DataFrame:
        """Return one row per ``category`` and ``label``, with its training row count (``size``) and ``slot``."""
        offset_terms = (
            f"IF(category = {text(name)}, {self._first_slot(name)}, 0) + "
            for name in self.label_counts
        )
        return with_columns(
            self.labels.df, slot=f"int({''.join(offset_terms)}position - 1)"
        )

    def labelled(self, coefficients: np.ndarray) -> MaterializedTable:
        """Join each slot's fitted ``coefficient`` to :meth:`slots` and materialize the result."""
        coefficient_table = pa.table(
            {"slot": np.arange(self.size, dtype=np.int32), "coefficient": coefficients}
        )
        return snapshot(
            self.slots().join(
                self.labels.df.sparkSession.createDataFrame(coefficient_table), "slot"
            )
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add each category's one-hot slot index, which is NULL for an unseen label."""
        return join_label_values(
            df, self.labels.narrowed(self.slots()), self.label_counts, "slot"
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector. An unseen label maps to the encoder's last index, which is dropped."""
        cardinalities = {
            category: count for category, count in self.label_counts.items() if count
        }
        index_cols = {
            f"_index_{position}": category
            for position, category in enumerate(cardinalities)
        }
        one_hot_cols = [f"{index_col}_indicators" for index_col in index_cols]
        if index_cols:
            unseen_indexes = {
                index_col: str(cardinalities[category])
                for index_col, category in index_cols.items()
            }
            encoder = OneHotEncoder(
                inputCols=list(index_cols), outputCols=one_hot_cols, dropLast=True
            )
            encoder_model = encoder.fit(
                df.sparkSession.range(0, 1, 1, 1).selectExpr(
                    *alias_exprs(unseen_indexes)
                )
            )
            index_exprs = {
                index_col: f"coalesce({quoted(slot_column(name))} - {self._first_slot(name)}, {cardinalities[name]})"
                for index_col, name in index_cols.items()
            }
            df = encoder_model.transform(
                with_columns(self.with_slots(df), **index_exprs)
            )
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *one_hot_cols], outputCol=FEATURES_COLUMN
        )
        slot_cols = map(slot_column, self.label_counts)
        return assembler.transform(df).drop(*slot_cols, *index_cols, *one_hot_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding to the directory ``path``."""
        self.labels.df.write.parquet(f"{path}/labels")
        layout = {"numeric": self.numeric, "label_counts": self.label_counts}
        files.write_json(spark, f"{path}/encoding.json", layout)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoding:
        """Read an encoding written by :meth:`save`."""
        layout = files.read_json(spark, f"{path}/encoding.json")
        return cls(**layout, labels=measure(spark.read.parquet(f"{path}/labels")))


def fit_encoding(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categories: Sequence[str],
    weight: str = "1",
) -> FeatureEncoding:
    """Index each category's labels in code point order. ``weight`` is a SQL expression for the row weight."""
    label_records = [
        {"category": text(name), "label": quoted(name)} for name in categories
    ]
    placeholder_records = [{"category": "''", "label": "string(NULL)"}]
    unpivoted_df = df.selectExpr(
        f"{weight} AS weight", records(label_records or placeholder_records)
    )
    counts_df = aggregate(
        unpivoted_df.dropna(), ["category", "label"], size="sum(weight)"
    )
    labels = snapshot(
        with_row_number(counts_df, ["category"], ["label"]),
        **{name: f"count_if(category = {text(name)})" for name in categories},
    )
    return FeatureEncoding(
        list(numeric_cols), {name: labels.metrics[name] for name in categories}, labels
    )
