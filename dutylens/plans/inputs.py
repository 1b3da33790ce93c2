"""Input loaders shared by the jobs, each pruned to the columns a job requests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from dutylens.config import DEFAULT_SETTINGS, MODEL_FREE_SETTINGS, Settings
from dutylens.operators.cleaning import CleaningResult, coerce_numeric, prepare
from dutylens.operators.features import with_price_features
from dutylens.operators.feed import clean_messages
from dutylens.scoring import prepare_for_model, score
from dutylens.sources.tables import read_table
from dutylens.sources.uploads import parse_folder, parse_uploads

# Train/test split: ML jobs train on declarations before this date and test on those on or after it.
FIRST_TEST_DAY = datetime.date(2024, 7, 1)


def declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw declaration history."""
    return read_table(spark, data_dir, "declarations")


def load_parsed_uploads(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Parse the CSV file or files at ``csv_path`` if given, otherwise the uploads in ``data_dir``."""
    if csv_path:
        return parse_folder(spark, csv_path)
    return parse_uploads(read_table(spark, data_dir, "declaration_files"))


def load_uncleaned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history with parsed numeric columns and price features, without dropping any rows."""
    return with_price_features(coerce_numeric(declarations(spark, data_dir)))


def load_cleaned_history(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> CleaningResult:
    """Load and clean the history, passing through ``extra_columns``."""
    return prepare(declarations(spark, data_dir), settings, extra_columns)


def load_priced_history(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the cleaned history and add price features."""
    return with_price_features(
        load_cleaned_history(spark, data_dir, *extra_columns).rows
    )


def load_scored_history(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    settings: Settings = MODEL_FREE_SETTINGS,
) -> DataFrame:
    """Score the history (model-free by default) and return the requested input and score columns."""
    history = prepare_for_model(declarations(spark, data_dir), settings, columns)
    return score(history.rows, settings, columns).rows


def load_cleaned_feed(
    spark: SparkSession, data_dir: str, history: CleaningResult
) -> DataFrame:
    """Batch-read the feed's filings, deduplicate them and clean them using the historical medians."""
    return clean_messages(
        read_table(spark, data_dir, "declaration_feed"), history.medians
    )
