"""Detect record boundaries and assign record numbers in CSV files that are split across tasks.

Whether a line starts a record depends on the preceding quotes, and whether a quoted field can continue
onto the next line depends on the next quote. A task knows neither at the boundaries of a block of
lines, so it speculatively parses the block under all four boundary states. A second pass over one
row per block resolves the actual state and the line and record offsets. Only multiline records are
shuffled.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutylens import files
from dutylens.functions.sql import aggregate, add_pushdown_barrier, with_columns
from dutylens.operators.joins import ONE_ROW_PER_KEY, lookup
from dutylens.operators.ordering import with_row_number
from dutylens.sources.csv_dialect import (
    QUOTED_TEXT,
    REJECTION_REASON_EXPR,
    VALID_FIELD,
    STATUS_EXPR,
    split_fields_expr,
)
from dutylens.workspace import MaterializedTable, snapshot

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_COLUMNS = (
    "file_id",
    "file_name",
    "record_no",
    "first_line",
    "last_line",
    "record",
)

_ENDS_IN_OPEN_QUOTE = rf'\A(?:{VALID_FIELD},)*+"{QUOTED_TEXT}\z'
_SCAN_TYPE = """struct<block: long, offset: long, is_last: boolean, first_close: boolean,
    open_before: long, open_after: long, begun: array<long>>"""


def read_file_records(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> tuple[DataFrame, MaterializedTable]:
    """Read a file or directory into :data:`RECORD_COLUMNS` and a file listing numbered from 1 in path order."""
    glob_filter = "*" if files.is_file(spark, path) else name_pattern
    text_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter=glob_filter, recursiveFileLookup=True
    )
    paths_df = with_columns(
        files.list_input_files(text_df), path="url_decode(replace(file, '+', '%2B'))"
    )
    numbered_df = with_row_number(paths_df, [], ["path"], "file_id")
    file_listing = snapshot(
        numbered_df.selectExpr(
            "file", "file_id", "substring_index(path, '/', -1) AS file_name"
        )
    )
    lines = text_df.selectExpr(
        "input_file_name() AS file",
        "input_file_block_start() AS split",
        "value AS line",
    )
    return _assemble_records(lines, file_listing), file_listing.narrowed(
        file_listing.df.drop("file")
    )


def split_upload_records(uploads: DataFrame) -> DataFrame:
    """Split files stored as ``file_id, file_name, content`` rows into records with :data:`RECORD_COLUMNS`."""
    file_listing = snapshot(
        uploads.selectExpr("file_id AS file", "file_id", "file_name")
    )
    lines_expr = (
        r"explode(split(regexp_replace(content, r'\A\x{FEFF}', ''), '\n')) AS line"
    )
    return _assemble_records(
        uploads.selectExpr("file_id AS file", "0L AS split", lines_expr), file_listing
    )


def extract_headers(records: DataFrame) -> DataFrame:
    """Return ``file_id, header`` for each file with at least one record."""
    return records.filter("record_no = 0").selectExpr(
        "file_id", f"{split_fields_expr('record')} AS header"
    )


def with_status(records: DataFrame) -> DataFrame:
    """Add ``fields``, ``status`` and the rejection ``reason``. Requires the header's field count in ``width``."""
    parsed_df = add_pushdown_barrier(
        with_columns(records, fields=split_fields_expr("record")), ["fields"]
    )
    return with_columns(
        add_pushdown_barrier(with_columns(parsed_df, status=STATUS_EXPR), ["status"]),
        reason=REJECTION_REASON_EXPR,
    )


def audit(records: DataFrame) -> DataFrame:
    """Validate every record, including headers, against its file's header using :func:`with_status`."""
    header_widths = snapshot(
        extract_headers(records).selectExpr("file_id", "size(header) AS width")
    )
    return with_status(lookup(records, header_widths, ["file_id"]))


def _assemble_records(lines: DataFrame, file_listing: MaterializedTable) -> DataFrame:
    """Build records from ``file, split, line`` rows. A split's lines must be consecutive within one partition."""
    has_quote_expr = """contains(line, '"')"""
    udf_arg_exprs = (
        "xxhash64(file, split)",
        "serial",
        r"line IN ('', '\r')",
        f"{has_quote_expr} AND line RLIKE r'{_ENDS_IN_OPEN_QUOTE}'",
        f"""NOT {has_quote_expr} OR ('"' || line) RLIKE r'{_ENDS_IN_OPEN_QUOTE}'""",
        rf"""CASE WHEN {has_quote_expr} AND line RLIKE r'\A{QUOTED_TEXT}"' THEN line RLIKE r'\A{QUOTED_TEXT}"(,|\r?\z)' END""",
    )
    scan_col = F.arrow_udf(_scan, _SCAN_TYPE).asNondeterministic()(
        *map(F.expr, udf_arg_exprs)
    )
    scanned_df = with_columns(lines, serial="monotonically_increasing_id()").withColumn(
        "scan", scan_col
    )
    scanned_df = snapshot(scanned_df.select("file", "split", "line", "scan.*")).df
    blocks = snapshot(
        lookup(
            _resolve_block_states(scanned_df.filter("is_last")),
            file_listing,
            ["file"],
            "inner",
        ).drop("file")
    )

    numbered_df = with_columns(
        lookup(scanned_df, blocks, ["block"], "inner", weight=ONE_ROW_PER_KEY),
        line_no="lines_before + offset + 1",
        record_no="records_before + begun[guess] - 1",
        shared="getbit(open_before | open_after, guess) = 1",
    )
    single_line_df = with_columns(
        numbered_df.filter(r"NOT shared AND line NOT IN ('', '\r')"),
        first_line="line_no",
        last_line="line_no",
    )
    multiline_df = aggregate(
        numbered_df.filter("shared"),
        ["file_id", "file_name", "record_no"],
        first_line="min(line_no)",
        last_line="max(line_no)",
        line=r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')",
    )
    records = single_line_df.select(*multiline_df.columns).union(multiline_df)
    return with_columns(
        records, record=r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    ).drop("line")


def _resolve_block_states(last_lines: DataFrame) -> DataFrame:
    """Return each block's actual boundary state (``guess``) and its counts of preceding lines and records.

    A block either resets the open-quote state to a fixed value or propagates it, possibly inverted.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    file_window = "PARTITION BY file ORDER BY split, block"
    next_close_expr = f"last(first_close, true) OVER (PARTITION BY file ORDER BY split DESC, block DESC {preceding_frame})"
    blocks = with_columns(last_lines, closes=f"int(coalesce({next_close_expr}, false))")
    blocks = with_columns(blocks, flips="getbit(open_after, closes)")
    blocks = with_columns(
        blocks,
        stretch=f"count_if(flips = getbit(open_after, 2 + closes)) OVER ({file_window})",
    )
    blocks = with_columns(
        blocks,
        ends_open="sum(flips) OVER (PARTITION BY file, stretch ORDER BY split, block) % 2",
    )
    blocks = with_columns(
        blocks, guess=f"int(2 * lag(ends_open, 1, 0) OVER ({file_window}) + closes)"
    )
    return blocks.selectExpr(
        "file",
        "block",
        "guess",
        f"coalesce(sum(offset + 1) OVER ({file_window} {preceding_frame}), 0) AS lines_before",
        f"coalesce(sum(begun[guess]) OVER ({file_window} {preceding_frame}), 0) AS records_before",
    )


def _scan(
    split: pa.Array,
    serial: pa.Array,
    blank: pa.Array,
    opens: pa.Array,
    stays_open: pa.Array,
    closes: pa.Array,
) -> pa.Array:
    """Parse each block (the lines of one split in this Arrow batch) under all four boundary states.

    ``opens`` is true if a line ends inside a quoted field when it starts a record, and ``stays_open``
    if it does so when it starts inside a quoted field. ``closes`` is true if the line's first
    unescaped quote is a valid closing quote, and NULL if there is none. Bit 1 of a state means the
    block starts inside a quoted field; bit 0 means the next quote after the block is a valid closing quote.
    """
    split_ids, is_blank, opens_mask, stays_open_mask = (
        a.to_numpy(zero_copy_only=False) for a in (split, blank, opens, stays_open)
    )
    row_idx = np.arange(len(split_ids))
    is_first = np.append(True, split_ids[1:] != split_ids[:-1])
    block_start = np.maximum.accumulate(row_idx * is_first)

    # For each line, find the first line at or after it with a quote. A sentinel marks the end of the batch.
    has_quote = np.append(closes.is_valid().to_numpy(zero_copy_only=False), True)
    next_quote_idx = np.flatnonzero(has_quote)[np.cumsum(has_quote) - has_quote]
    block_ids = np.append(block_start, -1)
    is_valid_close = np.append(
        closes.fill_null(False).to_numpy(zero_copy_only=False), False
    )

    open_before, open_after, record_counts = 0, 0, []
    for state, (starts_open, closes_later) in enumerate(
        itertools.product((False, True), repeat=2)
    ):
        can_continue = np.where(
            block_ids[next_quote_idx[1:]] == block_start,
            is_valid_close[next_quote_idx[1:]],
            closes_later,
        )
        toggles = can_continue & np.where(
            is_first & starts_open, stays_open_mask, opens_mask
        )
        last_reset_idx = np.maximum.accumulate(
            row_idx * (is_first | (toggles == (can_continue & stays_open_mask)))
        )
        open_at_end = (
            toggles.cumsum() - (toggles.cumsum() - toggles)[last_reset_idx]
        ) % 2
        open_at_start = np.where(is_first, starts_open, np.roll(open_at_end, 1))
        starts_record = (open_at_start == 0) & ~is_blank
        record_counts.append(
            starts_record.cumsum()
            - (starts_record.cumsum() - starts_record)[block_start]
        )
        open_before = open_before | open_at_start << state
        open_after = open_after | open_at_end << state
    columns = {
        "block": serial.take(block_start),
        "offset": row_idx - block_start,
        "is_last": np.roll(is_first, -1),
        "first_close": pa.array(
            is_valid_close[next_quote_idx[block_start]],
            mask=block_ids[next_quote_idx[block_start]] != block_start,
        ),
        "open_before": open_before,
        "open_after": open_after,
        "begun": pa.ListArray.from_arrays(
            np.arange(len(row_idx) + 1) * len(record_counts),
            np.ravel(record_counts, order="F"),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
