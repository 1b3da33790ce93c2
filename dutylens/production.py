"""Production pipelines that export flagged declarations as CSV for customs officers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.config import DEFAULT_SETTINGS, Settings
from dutylens.functions.sql import with_columns, quoted
from dutylens.operators.cleaning import CleaningResult, clean, require_columns
from dutylens.operators.joins import ONE_ROW_PER_KEY
from dutylens.operators.ordering import with_row_number
from dutylens.operators.risk import filter_flagged
from dutylens.operators.sieve import sparse_lookup
from dutylens.scoring import Scores, prepare_for_model, run_trial, score
from dutylens.sources.csv_files import export_csv, quarantine, read_declarations_csv
from dutylens.sources.uploads import load_and_report
from dutylens.workspace import run_concurrently, scratch_scope, snapshot

log = logging.getLogger(__name__)

FLAGGED_FOLDER = "flagged_declarations"
INJECTED_FOLDER = "flagged_injected"
SCORED_FOLDER = "scored_declarations"
SUMMARY_FILE = "summary.json"

POSITION_COLUMN = "row_position"
_UPLOAD_IDS = ("file_id", "record_no")


@dataclass(frozen=True)
class ExportResult:
    """Flagged rows read back from the CSV export, and the scoring result that produced them."""

    rows: DataFrame
    path: str
    scores: Scores
    metrics: DataFrame | None = None


@dataclass(frozen=True)
class RunSummary:
    """Summary metrics of a full run and the paths of its two exports."""

    rows_scored: int
    production_flagged: int
    injected_flagged: int
    production_gate: bool
    injected_gate: bool
    precision_at_k: float
    recall_at_k: float
    records_rejected: int
    production_model: str
    injected_model: str
    production_output: str
    injected_output: str


def assign_row_positions(
    cleaned: CleaningResult, order_by: Sequence[str], settings: Settings
) -> tuple[CleaningResult, Settings]:
    """Add a consecutive, zero-based ``row_position`` and return settings that use it for tie-breaking and sampling.

    The same records in the same order then give the same result, regardless of how they were split into files.
    """
    numbered_df = with_columns(
        with_row_number(cleaned.rows, [], order_by, POSITION_COLUMN),
        **{POSITION_COLUMN: f"{POSITION_COLUMN} - 1"},
    )
    return replace(cleaned, rows=snapshot(numbered_df).df), replace(
        settings, id_columns=(POSITION_COLUMN,)
    )


def _export_flagged(
    raw: DataFrame,
    cleaned: CleaningResult,
    scores: Scores,
    path: str,
    settings: Settings,
) -> ExportResult:
    """Write the flagged rows with all input columns, deferring the join so that it covers only those rows."""
    join_keys = cleaned.raw_ids
    flagged = snapshot(
        filter_flagged(scores.rows).drop(
            *(name for name in settings.id_columns if name not in join_keys)
        )
    )
    scored_columns = flagged.df.columns
    passthrough_df = clean(raw, settings, cleaned.medians).drop(
        *(name for name in scored_columns if name not in join_keys)
    )
    joined_df = sparse_lookup(
        passthrough_df, flagged, join_keys, "inner", weight=ONE_ROW_PER_KEY
    )
    output_columns = map(quoted, dict.fromkeys([*raw.columns, *scored_columns]))
    exported_df = export_csv(joined_df.selectExpr(*output_columns), path)
    log.info("Wrote %d flagged rows to %s", flagged.rows, path)
    return ExportResult(exported_df, path, scores)


def export_flagged(
    raw: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    cleaned: CleaningResult | None = None,
) -> ExportResult:
    """Clean and score raw declarations and write the flagged ones, overwriting any previous export."""
    cleaned = cleaned or prepare_for_model(raw, settings)
    scores = score(cleaned.rows, settings)
    return _export_flagged(
        raw, cleaned, scores, f"{output_dir}/{FLAGGED_FOLDER}", settings
    )


def export_injected(
    raw: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    cleaned: CleaningResult | None = None,
) -> ExportResult:
    """Score a copy with injected anomalies and write its flagged rows, with their labels."""
    cleaned = cleaned or prepare_for_model(raw, settings)
    trial = run_trial(cleaned.rows, settings)
    export = _export_flagged(
        raw, cleaned, trial.scores, f"{output_dir}/{INJECTED_FOLDER}", settings
    )
    return replace(export, metrics=trial.metrics)


def export_uploads(
    parsed_df: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> ExportResult:
    """Score parsed CSV uploads as one table, export the flagged rows and report load failures."""
    return export_flagged(
        load_and_report(parsed_df, output_dir),
        output_dir,
        replace(settings, id_columns=_UPLOAD_IDS),
    )


def score_original_and_injected(
    parsed_df: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score uploaded records and an anomaly-injected copy of them, and join the two results.

    Records are numbered by :func:`assign_row_positions`, ordered by file name, file ID and record number.
    Load failures are reported in ``output_dir``, and the copy's precision and recall in ``summary.json``.
    """
    raw = load_and_report(parsed_df, output_dir, "file_name")
    cleaned = prepare_for_model(
        raw, replace(settings, id_columns=_UPLOAD_IDS), ["file_name"]
    )
    cleaned, settings = assign_row_positions(
        cleaned, ["file_name", *_UPLOAD_IDS], settings
    )
    records_df = cleaned.rows.drop("file_name")
    injected_aliases = {"item_price": "injected_price"} | {
        name: f"injected_{name}" for name in ("residual_score", "risk_score", "flag")
    }
    scores, trial = run_concurrently(
        raw.sparkSession,
        partial(score, records_df, settings),
        partial(run_trial, records_df, settings, ["kind", *injected_aliases]),
    )
    summary = trial.metrics.first().asDict()
    files.write_json(raw.sparkSession, f"{output_dir}/{SUMMARY_FILE}", summary)
    log.info("The detector on the injected copy: %s", summary)
    original_df = with_columns(scores.rows, gaussian_valid=str(scores.gaussian_valid))
    return original_df.join(
        trial.scores.rows.withColumnsRenamed(injected_aliases), POSITION_COLUMN
    )


def publish_scores(
    raw: DataFrame,
    output_dir: str,
    settings: Settings,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Write all scored rows as Parquet and the flagged ones as CSV, then read back and return the Parquet table.

    A rerun overwrites both. The model used is logged and recorded in the metadata of ``risk_score``.
    """
    export = export_flagged(
        raw, output_dir, settings, prepare_for_model(raw, settings, extra_columns)
    )
    export.scores.rows.write.mode("overwrite").parquet(f"{output_dir}/{SCORED_FOLDER}")
    return raw.sparkSession.read.parquet(f"{output_dir}/{SCORED_FOLDER}")


def _infer_format(spark: SparkSession, input_path: str) -> str:
    lines_df = spark.read.text(input_path, recursiveFileLookup=True)
    first_row = lines_df.selectExpr("startswith(value, 'PAR1') AS is_parquet").first()
    return "parquet" if first_row and first_row.is_parquet else "csv"


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    file_format: str | None = None,
    strict: bool = False,
) -> RunSummary:
    """Run the full pipeline: score and export the declarations, and evaluate the detector on an injected copy.

    The input is ``parquet`` or ``csv`` with a header; by default the format is inferred from the content.
    Both exports and ``summary.json`` are written to ``output_dir`` and overwritten on a rerun. Malformed CSV
    records are counted and quarantined there too; in ``strict`` mode they fail the run before it writes anything.
    """
    with scratch_scope():
        if (file_format or _infer_format(spark, input_path)) == "parquet":
            raw, rejected_count = require_columns(spark.read.parquet(input_path)), 0
            cleaned = prepare_for_model(raw, settings)
        else:
            csv_table = read_declarations_csv(spark, input_path, strict)
            raw, rejected_count = csv_table.rows, quarantine(
                csv_table.rejected, output_dir
            )
            cleaned, settings = assign_row_positions(
                prepare_for_model(raw, settings), settings.id_columns, settings
            )
        export_args = (raw, output_dir, settings, cleaned)
        production, injected = run_concurrently(
            spark,
            partial(export_flagged, *export_args),
            partial(export_injected, *export_args),
        )
        metrics = injected.metrics.first()
    summary = RunSummary(
        rows_scored=production.scores.row_count,
        production_flagged=production.rows.count(),
        injected_flagged=injected.rows.count(),
        production_gate=production.scores.gaussian_valid,
        injected_gate=injected.scores.gaussian_valid,
        precision_at_k=metrics.precision_at_k,
        recall_at_k=metrics.recall_at_k,
        records_rejected=rejected_count,
        production_model=production.scores.model.algorithm,
        injected_model=injected.scores.model.algorithm,
        production_output=production.path,
        injected_output=injected.path,
    )
    files.write_json(spark, f"{output_dir}/{SUMMARY_FILE}", asdict(summary))
    log.info("Finished: %s", summary)
    return summary
