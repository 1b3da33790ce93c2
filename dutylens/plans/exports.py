"""End-to-end jobs that score raw input and export flagged declarations as CSV."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutylens import maintenance, production
from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.plans.inputs import declarations, load_parsed_uploads
from dutylens.sources.tables import read_table, table_path
from dutylens.sources.uploads import load_and_report
from dutylens.workspace import job, resolve_output_folder

_ITEM_COLUMNS = ("declaration_id", "product_code", "origin")
_MEASURE_COLUMNS = ("net_mass", "item_price")
_NORMALIZED_COLUMNS = ("residual_score_norm", "iqr_score_norm", "rarity_score_norm")
_RISK_COLUMNS = (*_NORMALIZED_COLUMNS, "risk_score", "explanation")


@job
def export_flagged_declarations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write flagged declarations to CSV with all columns and return the main columns read back from it."""
    folder = resolve_output_folder(spark, output_dir)
    df = production.export_flagged(declarations(spark, data_dir), folder, settings).rows
    return df.select(
        "row_id",
        *_ITEM_COLUMNS,
        "goods_description",
        *_MEASURE_COLUMNS,
        "iqr_score",
        *_RISK_COLUMNS,
    )


@job
def export_flagged_injected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the flagged rows of an anomaly-injected copy for reviewing true and false positives."""
    folder = resolve_output_folder(spark, output_dir)
    df = production.export_injected(
        declarations(spark, data_dir), folder, settings
    ).rows
    return df.select(
        "row_id", *_ITEM_COLUMNS, *_MEASURE_COLUMNS, "ground_truth", *_RISK_COLUMNS
    )


@job
def files_to_flagged_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the records of all uploaded files as one table and write the flagged rows to CSV."""
    df = production.export_uploads(
        load_parsed_uploads(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        settings,
    ).rows
    signal_columns = ("peer_count", "z_score", "iqr_score")
    return df.select(
        "file_id",
        "record_no",
        *_ITEM_COLUMNS,
        *_MEASURE_COLUMNS,
        *signal_columns,
        *_RISK_COLUMNS,
    )


@job
def repeatable_csv_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    csv_path: str | None = None,
) -> DataFrame:
    """Score the uploads (or the files at ``csv_path``) and an injected copy, reproducibly on any cluster."""
    parsed_df = load_parsed_uploads(spark, data_dir, csv_path)
    return production.score_original_and_injected(
        parsed_df, resolve_output_folder(spark, output_dir), settings
    ).select(
        *(
            "file_id",
            "record_no",
            production.POSITION_COLUMN,
            "product_code",
            "origin",
            *_MEASURE_COLUMNS,
            "gaussian_valid",
        ),
        *("z_score", "z_score_norm", "iqr_score", "rarity_score", "residual_score"),
        *("risk_score", "flag", "explanation"),
        *(
            "kind",
            "injected_price",
            "injected_residual_score",
            "injected_risk_score",
            "injected_flag",
        ),
    )


@job
def rescore_current_declarations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and publish the current version of every declaration across all sources (nightly job)."""
    folder = resolve_output_folder(spark, output_dir)
    current_df = maintenance.resolve_current_versions(
        declarations(spark, data_dir),
        load_and_report(load_parsed_uploads(spark, data_dir), folder),
        read_table(spark, data_dir, "declaration_files"),
        read_table(spark, data_dir, "declaration_feed"),
        f"{folder}/without_id",
    )
    scoring_settings = replace(settings, id_columns=("declaration_id",))
    return production.publish_scores(
        current_df, folder, scoring_settings, ["source", "tax_rate"]
    ).select(
        *(
            "declaration_id",
            "source",
            "product_code",
            "origin",
            "tax_rate",
            *_MEASURE_COLUMNS,
        ),
        *(
            "peer_count",
            "peer_median_price",
            "z_score",
            "iqr_score",
            "residual",
            *_NORMALIZED_COLUMNS,
        ),
        *("risk_score", "flag", "explanation"),
    )


def full_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline and return its summary metrics as a single row.

    The models that ran, the rejected records and the two output locations are in ``summary.json``.
    """
    input_path = table_path(data_dir, "declarations")
    summary = asdict(
        production.run(
            spark, input_path, resolve_output_folder(spark, output_dir), settings
        )
    )
    del summary["records_rejected"]
    metric_exprs = [
        F.lit(value).alias(name)
        for name, value in summary.items()
        if not isinstance(value, str)
    ]
    count_columns = ("rows_scored", "production_flagged", "injected_flagged")
    summary_df = spark.range(0, 1, 1, 1).select(*metric_exprs)
    return summary_df.withColumns(
        {name: summary_df[name].cast("bigint") for name in count_columns}
    )
