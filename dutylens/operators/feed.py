"""Transformations for filing gateway messages. Each supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.operators.cleaning import clean

IS_CANCELLATION = "change_type <=> 'cancel'"
IS_NEW = "change_type <=> 'new'"

# Ordering key for a declaration's messages: the highest version is the latest.
VERSION = "struct(revision, received_at, message_id)"


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per value of ``key_col``, which must not be NULL.

    A batch query drops most duplicates before the shuffle, but a streaming query would send them all
    to the task that holds the key's state. Streams are therefore deduplicated per Arrow batch first.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys, return_index=True)[1]] = True
        return pa.array(mask)

    if df.isStreaming:
        df = df.filter(
            F.arrow_udf(is_first_occurrence, BooleanType()).asNondeterministic()(
                key_col
            )
        )
    return df.dropDuplicates([key_col])


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, regardless of how late they arrive."""
    return deduplicate_by_key(messages, "message_id")


def clean_messages(
    messages: DataFrame,
    medians: Mapping[str, float],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate and clean filings and amendments, imputing with fixed historical medians."""
    return clean(
        deduplicate_messages(messages.filter(f"NOT {IS_CANCELLATION}")),
        settings,
        medians,
    )
