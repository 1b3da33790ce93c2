"""Exact deduplication using counting quotient filters, with byte-for-byte verification.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space. A
shard's filters are merged in a single task, where a duplicate group takes one counter regardless of
its size. Only texts whose fingerprint occurs more than once are re-read and compared.

Texts are compared after collapsing each run of ASCII whitespace to a single space.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, with_columns
from dutylens.llm.batches import run_start_mask
from dutylens.llm.documents import (
    DOC_KEY_COLUMNS,
    DEDUP_ORDER_EXPRS,
    DocumentColumns,
    deduplicate_by_group,
    choose_num_partitions,
)
from dutylens.llm.quotient_filter import QuotientFilter
from dutylens.operators.joins import ONE_ROW_PER_KEY, lookup
from dutylens.operators.sieve import prefilter_by_ids
from dutylens.workspace import MaterializedTable, job, snapshot

# Matches any whitespace run except a single space, which is already normalised.
_UNTIDY_BLANKS = r"[\t-\r][ \t-\r]*| [ \t-\r]+"

_FILTER_ROWS = 2_000_000
_MERGE_FAN_IN = 256


@job
def find_exact_copies(
    docs: DataFrame, columns: DocumentColumns = DocumentColumns(), spare_bits: int = 12
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for each input row.

    In each duplicate group, the row with the smallest id is ``kept``. ``text_sha256`` is the digest
    of the normalised text, and ``text_hash`` distinguishes rows that share an id. The filters have a
    false positive rate of about one in ``2 ** spare_bits``, which affects cost but not the result.

    NULL text is treated as empty, and texts are compared in full regardless of length. NULL ids sort
    last. Identical rows are counted individually, and exactly one of them is kept. Other columns are
    ignored, and empty input produces an empty result.
    """
    sha256 = f"unhex(sha2({_normalise_whitespace(columns.content)}, 256)) AS sha256"
    digests = snapshot(
        docs.selectExpr(
            *columns.identity, sha256, "monotonically_increasing_id() AS serial"
        )
    )
    shard_bits = (
        choose_num_partitions(docs, digests.rows, _FILTER_ROWS) - 1
    ).bit_length()
    bits = min(62, max(digests.rows.bit_length() + spare_bits, shard_bits + 2))
    rows = with_columns(
        digests.df, fingerprint=f"shiftrightunsigned(xxhash64(sha256), {64 - bits})"
    )

    counted = lookup(
        rows,
        _find_duplicate_fingerprints(rows, bits, shard_bits),
        ["fingerprint"],
        weight="seen",
    )
    unique = with_columns(
        counted.filter("seen IS NULL"), keep_id="doc_id", group_size="1L", kept="true"
    )
    candidates = snapshot(counted.filter("seen > 1").drop("seen")).df
    grouped = lookup(
        candidates,
        _verify_duplicates(docs, candidates, columns),
        ["sha256"],
        "inner",
        weight="group_size",
    )
    verified = with_columns(grouped, kept="serial = keep_serial")

    output_exprs = [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(sha256)) AS text_sha256",
        "text_hash",
    ]
    return unique.selectExpr(*output_exprs).union(verified.selectExpr(*output_exprs))


@job
def drop_exact_copies(
    docs: DataFrame, columns: DocumentColumns = DocumentColumns()
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by :func:`find_exact_copies` with all columns unchanged."""
    duplicates = find_exact_copies(docs, columns).filter("group_size > 1")
    members = snapshot(
        duplicates.selectExpr(
            *DOC_KEY_COLUMNS,
            "struct(keep_id, unhex(text_sha256) AS sha256) AS original",
        )
    )
    return deduplicate_by_group(docs, members.df, "original", columns)


def _normalise_whitespace(text: str) -> str:
    return f"binary(regexp_replace({text}, r'{_UNTIDY_BLANKS}', ' '))"


def _find_duplicate_fingerprints(
    rows: DataFrame, bits: int, shard_bits: int
) -> MaterializedTable:
    """Return the fingerprints that occur more than once, with their counts in ``seen``."""
    build = functools.partial(_build_filters, bits=bits - shard_bits)
    merge = functools.partial(_merge_filters, bits=bits - shard_bits)
    filters = rows.select("fingerprint").mapInArrow(build, "shard int, filter binary")
    by_shard = filters.repartitionById(1 << shard_bits, "shard")
    return snapshot(by_shard.mapInArrow(merge, "fingerprint long, seen long"))


def _build_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Build one filter per shard for a partition. Very large partitions yield several sets of filters."""
    for first_batch in filter(len, batches):
        buffered = [
            first_batch,
            *itertools.islice(batches, _FILTER_ROWS // len(first_batch)),
        ]
        fingerprints, counts = np.unique(
            pa.concat_batches(buffered)["fingerprint"].to_numpy(), return_counts=True
        )
        starts = np.flatnonzero(run_start_mask(fingerprints >> bits))
        shards = zip(
            np.split(fingerprints & ((1 << bits) - 1), starts[1:]),
            np.split(counts, starts[1:]),
        )
        filters = [QuotientFilter.of(*shard, bits).to_bytes() for shard in shards]
        yield pa.record_batch(
            {
                "shard": (fingerprints[starts] >> bits).astype(np.int32),
                "filter": filters,
            }
        )


def _merge_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Merge the filters for this task's shard and yield the fingerprints with a count above one."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, filters in itertools.groupby(rows, key=lambda row: row["shard"]):
        merged: list[QuotientFilter] = []
        for chunk in itertools.batched(filters, _MERGE_FAN_IN):
            merged = [
                QuotientFilter.merged(
                    [
                        *merged,
                        *(QuotientFilter.from_bytes(row["filter"]) for row in chunk),
                    ]
                )
            ]
        fingerprints, counts = merged[0].items()
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[counts > 1] | (shard << bits),
                "seen": counts[counts > 1],
            }
        )


def _verify_duplicates(
    docs: DataFrame, candidates: DataFrame, columns: DocumentColumns
) -> MaterializedTable:
    """Return ``sha256, keep_id, keep_serial, group_size`` for each group of byte-identical candidates.

    With partial aggregation, each task shuffles each distinct text once, along with its count. Groups
    are then keyed by digest, so no text is materialised or broadcast.
    """
    candidate_keys = snapshot(
        aggregate(
            candidates, DOC_KEY_COLUMNS, keep_serial="min(serial)", repeats="count(*)"
        )
    )
    texts = prefilter_by_ids(
        docs.selectExpr(*columns.identity, f"{columns.content} AS text"),
        candidate_keys,
        DOC_KEY_COLUMNS,
        "repeats",
    )
    texts = with_columns(texts, text=_normalise_whitespace("text"))
    groups = aggregate(
        texts,
        ["text"],
        senior=f"min(struct({DEDUP_ORDER_EXPRS}))",
        group_size="count(*)",
    )
    canonical_docs = groups.selectExpr(
        "unhex(sha2(text, 256)) AS sha256", "senior.*", "group_size"
    )
    canonical_docs = lookup(
        canonical_docs, candidate_keys, DOC_KEY_COLUMNS, "inner", weight=ONE_ROW_PER_KEY
    )
    return snapshot(
        canonical_docs.selectExpr(
            "sha256", "doc_id AS keep_id", "keep_serial", "group_size"
        )
    )
