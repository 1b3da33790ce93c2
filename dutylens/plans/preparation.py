"""Jobs that load, validate and clean declarations and derive their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.analysis import quality
from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.sql import alias_exprs, text
from dutylens.models.imputation import compute_category_fill_values
from dutylens.operators.cleaning import (
    IS_RETAINED,
    clean,
    compute_history_medians,
    with_cleaning_outcome,
)
from dutylens.operators.features import DATE_PARTS, PRICE_FEATURES, with_date_parts
from dutylens.operators.sampling import exact_sample
from dutylens.plans.inputs import (
    load_cleaned_history,
    declarations,
    load_parsed_uploads,
    load_uncleaned_prices,
)
from dutylens.sources import uploads
from dutylens.sources.tables import read_table
from dutylens.workspace import job, resolve_output_folder


def validate_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for the five required columns and list any that are missing."""
    validated_df = uploads.with_header_check(
        read_table(spark, data_dir, "declaration_files")
    )
    return validated_df.select("file_id", "file_name", "is_valid", "missing_columns")


@job
def load_declaration_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load the records of all valid uploads, or of the files in ``csv_folder``, into one raw table.

    Rejected files and records are written to ``rejected_uploads`` with a rejection reason.
    """
    return uploads.load_and_report(
        load_parsed_uploads(spark, data_dir, csv_folder),
        resolve_output_folder(spark, output_dir),
    )


def profile_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column: inferred type, nulls, non-numeric values and leading zeros a cast would lose."""
    return quality.profile_columns(declarations(spark, data_dir))


def clean_declarations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the scorable declarations with numeric columns parsed and missing values imputed."""
    return clean(declarations(spark, data_dir), settings)


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dropped, imputed and retained rows per office, and write the dropped rows to ``quarantine``."""
    raw_df = declarations(spark, data_dir)
    outcomes_df = with_cleaning_outcome(raw_df, compute_history_medians(raw_df))
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/quarantine"
    outcomes_df.filter(f"NOT {IS_RETAINED}").write.mode("overwrite").parquet(
        quarantine_path
    )
    return quality.count_outcomes_by_office(outcomes_df)


@job
def repeated_declaration_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate declaration IDs. One distinct version indicates resubmissions; more indicate a conflict."""
    return quality.find_duplicate_ids(declarations(spark, data_dir))


def unknown_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes missing from the tariff table, which inflate rarity scores, and suggest corrections."""
    tariff_df = read_table(spark, data_dir, "tariff_codes")
    return quality.find_unknown_product_codes(declarations(spark, data_dir), tariff_df)


def unit_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price per kilogram and the two log features for all rows, including those cleaning would drop."""
    return load_uncleaned_prices(spark, data_dir).select(
        "row_id", "net_mass", "item_price", *PRICE_FEATURES
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, year, month and day of week of every row; unparseable dates yield NULL."""
    return with_date_parts(declarations(spark, data_dir)).select(
        "row_id", "decl_day", *DATE_PARTS
    )


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product codes and origins using both the constant and most-frequent strategies."""
    raw_df = declarations(spark, data_dir)
    prefixes = {"product_code": "product", "origin": "origin"}
    imputed_exprs = {
        f"{prefixes[name]}_{suffix}": f"coalesce({name}, {text(fill_value)})"
        for suffix, strategy in (
            ("constant", "constant"),
            ("frequent", "most_frequent"),
        )
        for name, fill_value in compute_category_fill_values(
            raw_df, list(prefixes), strategy
        ).items()
    }
    return raw_df.selectExpr("row_id", *alias_exprs(imputed_exprs))


@job
def sample_rows(
    spark: SparkSession, data_dir: str, size: int | None = 5000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` cleaned rows for a cheaper evaluation run."""
    cleaned_df = load_cleaned_history(spark, data_dir, "declaration_id").rows
    return exact_sample(cleaned_df, size, DEFAULT_SETTINGS.id_columns, seed).select(
        "row_id", "declaration_id", "product_code", "origin", "net_mass", "item_price"
    )
