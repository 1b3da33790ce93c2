"""Text quality classifier: an additive model that uses only document-level text statistics."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutylens.functions.sql import aggregate, quoted
from dutylens.llm.additive_model import (
    AdditiveModel,
    AdditiveSettings,
    fit_additive_model,
)
from dutylens.llm.batches import iter_bytes, iter_word_chunks
from dutylens.llm.documents import DocumentColumns
from dutylens.operators.joins import lookup
from dutylens.workspace import scratch_scope, snapshot

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": string.whitespace.encode(),
    "line_ends": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@\\^_`~",
    "separators": b"|/<>[]{}",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    float,
)
_SHORT_WORD_BYTES = 3

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_words",
    "commonest_word",
    "vocabulary_growth",
    "repeated_trigrams",
    "words_per_line",
    "repeated_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    columns: DocumentColumns = DocumentColumns(),
    max_examples: int = 50_000,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Train a quality model on up to ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` must contain the id column and a label of 0 or 1. Other label values, NULL ids and ids
    with no matching document are skipped, and multiple labels for one id are averaged. Duplicate
    rows count as one example. With no training examples, the model scores every text 0.5.
    """

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.FixedSizeListArray.from_arrays(
                extract_text_features(batch["text"]).ravel(), len(FEATURES)
            )
            yield batch.drop_columns("text").append_column(
                "features", features.cast(pa.list_(pa.float64()))
            )

    labels_df = labels.selectExpr(
        columns.doc_id, f"double({quoted(label_column)}) AS label"
    ).filter("label IN (0, 1)")
    labels_df = aggregate(labels_df, ["doc_id"], label="avg(label)")
    labels_df = labels_df.join(
        docs.selectExpr(columns.doc_id).distinct(), "doc_id", "semi"
    )
    with scratch_scope():
        sampled_labels = snapshot(
            labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        texts_df = lookup(
            docs.selectExpr(columns.doc_id, f"{columns.content} AS text"),
            sampled_labels,
            ["doc_id"],
            "inner",
        )
        texts_df = texts_df.selectExpr(
            "xxhash64(doc_id, text) AS draw", "label", "text"
        )
        examples = texts_df.mapInArrow(
            featurise_batches, "draw long, label double, features array<double>"
        ).distinct()
        examples = examples.orderBy("draw").limit(max_examples).toArrow()
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), settings)


def quality_score(
    model: AdditiveModel, columns: DocumentColumns = DocumentColumns()
) -> Column:
    """Return a column with the predicted probability that each row's text has label 1.

    NULL text is scored as empty, long texts are not truncated, and identical texts get the same score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return F.arrow_udf(score_batch, "double")(F.expr(columns.content))


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float,
    columns: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. A model trained on no examples keeps all rows."""
    return (
        docs.filter(quality_score(model, columns) >= threshold)
        if model.examples
        else docs
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURES` per text. An empty text yields all zeros."""
    return np.array([_compute_feature_row(text) for text in iter_bytes(texts)]).reshape(
        -1, len(FEATURES)
    )


def _compute_feature_row(text: bytes) -> list[float]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        1, len(text)
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]

    vocabulary: Counter[bytes] = Counter()
    word_bytes = short_words = repeated_trigrams = 0
    # Repeated trigrams are counted per chunk of words to bound memory usage on very large texts.
    for chunk in iter_word_chunks(text):
        vocabulary.update(chunk)
        lengths = np.fromiter(map(len, chunk), np.int64, len(chunk))
        word_bytes += lengths.sum()
        short_words += np.count_nonzero(lengths <= _SHORT_WORD_BYTES)
        repeated_trigrams += max(0, len(chunk) - 2) - len(
            set(zip(chunk, chunk[1:], chunk[2:]))
        )
    word_count = vocabulary.total()
    safe_word_count = max(1, word_count)
    lines = list(filter(None, text.splitlines()))
    return [
        *(_BYTE_CLASS_MATRIX @ byte_freqs),
        -(nonzero_freqs * np.log2(nonzero_freqs)).sum(),
        math.log1p(word_count),
        word_bytes / safe_word_count,
        short_words / safe_word_count,
        (max(vocabulary.values(), default=1) - 1) / safe_word_count,
        math.log1p(len(vocabulary)) / math.log1p(safe_word_count),
        repeated_trigrams / safe_word_count,
        word_count / max(1, len(lines)),
        (len(lines) - len(set(lines))) / max(1, len(lines)),
    ]
