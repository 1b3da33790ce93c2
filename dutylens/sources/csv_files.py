"""Read and write CSV files with headers, preserving text values and reporting every rejected record."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dutylens.functions.sql import aggregate, with_columns, alias_exprs, text
from dutylens.operators.cleaning import REQUIRED_COLUMNS, MissingColumnsError
from dutylens.operators.joins import lookup
from dutylens.operators.ordering import with_running_totals
from dutylens.sources.csv_dialect import IS_REJECTED, split_fields_expr
from dutylens.sources.csv_records import (
    RECORD_COLUMNS,
    audit,
    read_file_records,
    with_status,
)
from dutylens.sources.tables import CSV_HEADERS
from dutylens.workspace import snapshot

log = logging.getLogger(__name__)

QUARANTINE_FOLDER = "rejected_records"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark reads a quoted empty field as NULL unless ``nullValue`` is set to another string.
_SENTINEL_CHAR = "\ufdd0"


class MalformedCsvError(ValueError):
    """Raised when a strict read encounters a malformed record."""


@dataclass(frozen=True)
class CsvTable:
    """The loaded ``rows``, and the ``rejected`` records with their raw text, location and rejection reason."""

    rows: DataFrame
    rejected: DataFrame


def read_declarations_csv(
    spark: SparkSession, path: str, strict: bool = False
) -> CsvTable:
    """Read raw declarations from a CSV file or directory, in parallel even with multiline quoted fields.

    All fields are read as strings, so codes keep their leading zeros and the country code 'NA' is
    preserved. Columns are matched by header; known columns are renamed and the rest pass through.
    Unless the files provide a ``row_id``, records are numbered from 0 across files in path order.
    A record with a malformed quote or too many fields is rejected but still consumes a row ID; in
    ``strict`` mode it raises :class:`MalformedCsvError`. Missing trailing fields are NULL.
    """
    _validate_first_header(spark, path)
    records, _ = read_file_records(spark, path)
    header_expr = split_fields_expr("first(record) FILTER (WHERE record_no = 0)")
    file_metadata = aggregate(
        records, ["file_id"], header=header_expr, size="max(record_no)"
    )
    file_metadata = snapshot(
        with_columns(file_metadata, header=_column_names_expr("header"))
    )
    header_columns = file_metadata.df.selectExpr(
        "file_id", "posexplode(header) AS (place, name)"
    )
    column_stats = aggregate(
        header_columns, ["name"], first="min(struct(file_id, place))", files="count(*)"
    )
    file_counts = dict(column_stats.orderBy("first").select("name", "files").collect())
    _check_required_columns(
        name for name, count in file_counts.items() if count == file_metadata.rows
    )

    positions_sql = ", ".join(
        f"int(array_position(header, {text(name)})) - 1" for name in file_counts
    )
    layouts = with_running_totals(file_metadata.df, [], ["file_id"], up_to="size")
    layouts = snapshot(
        with_columns(
            layouts, width="size(header)", places=f"array({positions_sql})"
        ).drop("header")
    )
    column_exprs = {
        name: f"get(fields, places[{i}])" for i, name in enumerate(file_counts)
    }
    row_id_expr = (
        f"bigint({column_exprs.pop('row_id', 'up_to - size + record_no - 1')})"
    )
    validated_df = with_status(
        lookup(records.filter("record_no > 0"), layouts, ["file_id"], weight="size")
    )
    materialized_df = snapshot(
        validated_df.selectExpr(
            f"IF({IS_REJECTED}, struct({', '.join(RECORD_COLUMNS)}, reason), NULL) AS rejected",
            f"struct({', '.join(alias_exprs({'row_id': row_id_expr} | column_exprs))}) AS row",
        )
    ).df
    rejected_df = materialized_df.filter("rejected.reason IS NOT NULL").select(
        "rejected.*"
    )
    if strict:
        _raise_if_rejected(rejected_df)
    return CsvTable(
        materialized_df.filter("rejected.reason IS NULL").select("row.*"), rejected_df
    )


def audit_records(
    records: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Return the line range, ``field_count`` and ``status`` of every record.

    Rejected records are quarantined under ``output_dir``. In ``strict`` mode, the first rejected
    record raises :class:`MalformedCsvError` instead, before any output is written.
    """
    validated_df = with_columns(
        audit(records),
        field_count="size(fields)",
        record=f"IF({IS_REJECTED}, record, NULL)",
    )
    materialized_df = snapshot(validated_df.drop("fields", "width")).df
    rejected_df = materialized_df.filter(IS_REJECTED).select(*RECORD_COLUMNS, "reason")
    if strict:
        _raise_if_rejected(rejected_df)
    quarantine(rejected_df, output_dir)
    return materialized_df.select(
        "file_id", "record_no", "first_line", "last_line", "field_count", "status"
    )


def quarantine(rejected_df: DataFrame, output_dir: str) -> int:
    """Write rejected records as CSV, overwriting any previous run's output, and return their count."""
    path = f"{output_dir}/{QUARANTINE_FOLDER}"
    write_csv(rejected_df, path)
    if count := rejected_df.count():
        log.warning(
            "%d malformed records were left out; they are listed in %s", count, path
        )
    return count


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing or partial output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, distinguishing empty strings from NULL."""
    options = {**_CSV_OPTIONS, "multiLine": True, "lineSep": "\n"}
    return (
        spark.read.schema(schema).options(**options, nullValue=_SENTINEL_CHAR).csv(path)
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return a DataFrame that reads the written files."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def _column_names_expr(header_col: str) -> str:
    """Return a SQL expression for a header's column names, disambiguating empty or duplicate ones by position."""
    map_args = ", ".join(text(item) for pair in CSV_HEADERS.items() for item in pair)
    names_expr = f"transform({header_col}, (title, i) -> coalesce(map({map_args})[title], title, '_c' || i))"
    is_duplicate_expr = f"array_position(transform({names_expr}, other -> lower(other)), lower(name)) <= place"
    return f"transform({names_expr}, (name, place) -> IF({is_duplicate_expr}, name || place, name))"


def _check_required_columns(column_names: Iterable[str]) -> None:
    present = set(column_names)
    if missing := [name for name in REQUIRED_COLUMNS if name not in present]:
        raise MissingColumnsError(missing)


def _validate_first_header(spark: SparkSession, path: str) -> None:
    """Fail fast, before a full scan, if the first line is a complete header that lacks required columns."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    parsed_lines = with_status(
        lines.selectExpr("value AS record", "int(NULL) AS width")
    )
    for status, column_names in parsed_lines.selectExpr(
        "status", _column_names_expr("fields")
    ).take(1):
        if status == "ok":
            _check_required_columns(column_names)


def _raise_if_rejected(rejected_df: DataFrame) -> None:
    for row in rejected_df.drop("record").orderBy("file_id", "record_no").take(1):
        raise MalformedCsvError(
            f"{row.file_name}, line {row.first_line}, record {row.record_no}: {row.reason}"
        )
