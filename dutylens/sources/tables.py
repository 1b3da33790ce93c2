"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dutylens import files
from dutylens.operators.cleaning import require_columns

# Maps the CSV header of each declaration field to its internal column name.
CSV_HEADERS = {
    "Declaration ID": "declaration_id",
    "Date": "decl_date",
    "Office ID": "office_id",
    "Process Type": "process_type",
    "Import Type": "import_type",
    "Import Use": "import_use",
    "Payment Type": "payment_type",
    "Mode of Transport": "transport_mode",
    "HS6 Code": "product_code",
    "Country of Departure": "departure",
    "Country of Origin": "origin",
    "Tax Rate": "tax_rate",
    "Tax Type": "tax_type",
    "Country of Origin Indicator": "origin_indicator",
    "Net Mass": "net_mass",
    "Item Price": "item_price",
    "Importer ID": "importer_id",
    "Seller ID": "seller_id",
    "Goods Description": "goods_description",
}
DECLARATION_FIELDS = tuple(CSV_HEADERS.values())

_INTEGER_FIELDS = ("declaration_id", "importer_id", "seller_id")
DECLARATION_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in _INTEGER_FIELDS else 'string'}"
    for name in DECLARATION_FIELDS
)

STREAM_SCHEMAS = {
    "declaration_feed": "message_id bigint, change_type string, revision int, "
    f"filed_at timestamp_ntz, received_at timestamp_ntz, {DECLARATION_SCHEMA}",
    "declaration_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "inspections": "inspection_id bigint, declaration_id bigint, inspected_at timestamp_ntz, "
    "check_type string, ground_truth int",
}

BATCH_BYTES = "spark.dutylens.batchBytes"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table as a file stream with an explicit schema and size-limited micro-batches.

    A schema column that is missing from the files would silently read as NULL, so any existing
    files are checked for ``required_columns`` first.
    """
    path = table_path(data_dir, name)
    if (
        required_columns
        and spark.read.schema(STREAM_SCHEMAS[name]).parquet(path).inputFiles()
    ):
        require_columns(spark.read.parquet(path), required_columns)
    if files.is_file(spark, path):
        # A streaming source path must be a directory or a glob pattern.
        path = table_path(files.escape_glob(str(data_dir)), f"{{{name}}}")
    batch_bytes = spark.conf.get(BATCH_BYTES, str(2**30))
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)
