"""Parse CSV uploads in which each file has its own column layout.

Uploads are either files in a directory, or rows with ``file_id``, ``file_name`` and the whole file as
``content``. Each file is parsed against its own header, so a malformed file cannot affect another.

Parsing returns one DataFrame with a row for each record and for each file that lacks required columns.
Split it with :func:`select_valid_records` and :func:`select_rejections`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutylens.functions.sql import with_columns, alias_exprs, text
from dutylens.operators.cleaning import REQUIRED_COLUMNS
from dutylens.operators.joins import lookup
from dutylens.sources.csv_dialect import RECORD_PATTERN, split_fields_expr
from dutylens.sources.csv_files import write_csv
from dutylens.sources.csv_records import extract_headers, read_file_records, with_status
from dutylens.sources.tables import CSV_HEADERS, DECLARATION_FIELDS
from dutylens.workspace import snapshot

log = logging.getLogger(__name__)

REJECTED_FOLDER = "rejected_uploads"
REQUIRED_HEADERS = tuple(
    header for header, name in CSV_HEADERS.items() if name in REQUIRED_COLUMNS
)
RECORD_SCHEMA = "file_id bigint, record_no int, " + ", ".join(
    f"{f} string" for f in DECLARATION_FIELDS
)
REJECTION_SCHEMA = (
    "file_id bigint, file_name string, record_no int, reason string, content string"
)

_COLUMN_POSITIONS = ", ".join(
    f"int(array_position(header, {text(name)})) - 1" for name in CSV_HEADERS
)
_FILE_LAYOUT_EXPRS = {
    "width": "size(header)",
    "places": f"array({_COLUMN_POSITIONS})",
    "fault": "IF(is_valid, NULL, 'missing columns: ' || array_join(missing_columns, ', '))",
}

# Records from files above this size are repartitioned across the cluster before their fields are parsed.
_LARGE_FILE_BYTES = 2**20
_RECORDS_PER_CHUNK = 512


def with_header_check(uploads: DataFrame) -> DataFrame:
    """Add each file's ``header``, its ``missing_columns`` and an ``is_valid`` flag."""
    raw_header_df = with_columns(
        uploads, header=f"regexp_extract(coalesce(content, ''), r'{RECORD_PATTERN}')"
    )
    return _check_header(
        with_columns(raw_header_df, header=split_fields_expr("header"))
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse files stored as table rows, using only built-in Spark expressions."""

    def explode_records(files_df: DataFrame) -> DataFrame:
        records_expr = f"IF(is_valid, regexp_extract_all(content, r'{RECORD_PATTERN}'), array(content))"
        layouts_df = with_columns(with_header_check(files_df), **_FILE_LAYOUT_EXPRS)
        records = layouts_df.selectExpr(
            "file_id",
            "file_name",
            *_FILE_LAYOUT_EXPRS,
            f"posexplode({records_expr}) AS (record_no, record)",
        )
        return records.filter("fault IS NOT NULL OR (record_no > 0 AND record != '')")

    is_large_expr = f"coalesce(octet_length(content), 0) > {_LARGE_FILE_BYTES}"
    repartitioned_df = explode_records(uploads.filter(is_large_expr)).repartition(
        "file_id", F.expr(f"record_no DIV {_RECORDS_PER_CHUNK}")
    )
    return _read_fields(
        explode_records(uploads.filter(f"NOT {is_large_expr}")).union(repartitioned_df)
    )


def parse_folder(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV file of any size, or all CSV files under a directory, numbered from 1 in path order."""
    records, file_listing = read_file_records(spark, path, "*.csv")
    headers_df = with_columns(
        file_listing.df.join(extract_headers(records), "file_id", "left"),
        header="coalesce(header, array())",
    )
    layouts = snapshot(
        _check_header(headers_df).selectExpr(
            "file_id", "file_name", *alias_exprs(_FILE_LAYOUT_EXPRS)
        )
    )
    valid_layouts = layouts.narrowed(
        layouts.df.filter("fault IS NULL").drop("file_name")
    )
    data_records = lookup(
        records.filter("record_no > 0"), valid_layouts, ["file_id"], "inner"
    )
    return _read_fields(
        data_records.unionByName(
            layouts.df.filter("fault IS NOT NULL"), allowMissingColumns=True
        )
    )


def select_valid_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records of all valid files as raw string columns, keyed by file and record number.

    Missing columns and missing trailing fields are NULL. Rejected records leave gaps in ``record_no``.
    """
    return parsed_df.filter("reason IS NULL").select(
        "file_id", "record_no", *extra_columns, *DECLARATION_FIELDS
    )


def select_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and records with their reasons. ``record_no`` is NULL for a rejected file."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "file_name", "record_no", "reason", "content"
    )


def load_and_report(
    parsed_df: DataFrame, output_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize the parsed uploads once, overwrite the CSV rejection report and return the valid records."""
    materialized_df = snapshot(parsed_df).df
    path = f"{output_dir}/{REJECTED_FOLDER}"
    write_csv(select_rejections(materialized_df).drop("content"), path)
    log.info("Rejected files and records are listed in %s", path)
    return select_valid_records(materialized_df, *extra_columns)


def _check_header(files_df: DataFrame) -> DataFrame:
    required_expr = f"array({', '.join(map(text, REQUIRED_HEADERS))})"
    checked_df = with_columns(
        files_df, missing_columns=f"array_except({required_expr}, header)"
    )
    return with_columns(checked_df, is_valid="size(missing_columns) = 0")


def _read_fields(records: DataFrame) -> DataFrame:
    return with_status(records).selectExpr(
        "file_id",
        "file_name",
        "IF(fault IS NULL, record_no, NULL) AS record_no",
        "coalesce(fault, reason) AS reason",
        "IF(coalesce(fault, reason) IS NULL, NULL, record) AS content",
        *alias_exprs(
            {
                name: f"get(fields, places[{i}])"
                for i, name in enumerate(DECLARATION_FIELDS)
            }
        ),
    )
