"""Exact substring deduplication using a suffix array built bucket by bucket.

Suffixes are compared by their first ``length`` bytes, called a *window*. Each window is anchored at
its minimizer, a q-gram selected by content, which determines its initial bucket across the cluster.
Adjacent windows that share an anchor are shuffled as one *piece* of text rather than individually.

1. Buckets with a single piece are dropped. This covers most buckets, so their bytes are never shuffled.
2. Identical pieces are counted and deduplicated, and one copy of each is extracted from its document.
3. Tasks sort the suffixes of whole buckets by bucket-pointer refinement. A window is a duplicate if
   its final bucket has a count greater than one.
4. Buckets too large for one task are first split across the cluster, using more bytes around the anchor.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dutylens.functions.sql import aggregate, with_columns
from dutylens.llm.batches import (
    rebatch_by_size,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from dutylens.llm.documents import (
    DOC_KEY_COLUMNS,
    DocumentColumns,
    choose_num_partitions,
)
from dutylens.llm.suffix_buckets import compute_bucket_pointers, find_window_anchors
from dutylens.operators.joins import lookup
from dutylens.operators.sieve import sparse_lookup
from dutylens.workspace import MaterializedTable, job, snapshot

_PIECE_SCHEMA = (
    "start int, size int, repeats int, anchor int, bucket long, piece binary"
)
_SCAN_BYTES = 2**19
_ANCHOR_BYTES = 2**15
_SORT_BYTES = 2**16
_TASK_BYTES = 2**26
_REFINEMENT_FACTOR = 8


@dataclass(frozen=True)
class SubstringSettings:
    """Settings for substring deduplication.

    ``length`` is the minimum duplicate length in bytes. ``bucket_pieces`` is the number of pieces
    above which a bucket is split; it bounds task size and does not affect the result.
    """

    length: int = 400
    bucket_pieces: int = 500

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 2**20 or self.bucket_pieces < 1:
            raise ValueError(
                "length must be from 1 to 2 ** 20, and bucket_pieces positive"
            )

    @property
    def gram(self) -> int:
        """Anchor size in bytes: long enough to be selective, short enough for many windows to share it."""
        return -(-self.length // 6)


@job
def remove_repeats(
    docs: DataFrame,
    columns: DocumentColumns = DocumentColumns(),
    settings: SubstringSettings = SubstringSettings(),
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id, n_bytes, spans, kept`` for each input row.

    A byte is removed if it belongs to a substring of ``length`` bytes that also occurs at another
    position, in the same document or a different one. All occurrences are removed. ``spans`` lists
    the maximal removed ranges as ``start`` and exclusive ``end`` byte offsets in the UTF-8 text.
    ``kept`` holds the remaining bytes and is binary because a span may split a character.

    NULL text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    searched in full. IDs may be NULL or non-unique, and duplicate rows count as separate occurrences.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.selectExpr(*columns.identity, f"binary({columns.content}) AS text")
    locations = _find_candidate_locations(texts, settings)
    runs = _find_repeated_runs(
        _extract_distinct_pieces(texts, locations),
        settings.length - settings.gram + 1,
        settings,
    )
    matches = lookup(locations, runs, ["piece"], "inner")
    with_spans = sparse_lookup(
        texts, _merge_runs(matches, settings.length), DOC_KEY_COLUMNS
    )
    with_spans = with_columns(
        with_spans, starts="coalesce(starts, array())", ends="coalesce(ends, array())"
    )
    slice_expr = "(since, until) -> string(substring(text, since + 1, until - since))"
    return with_spans.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "zip_with(starts, ends, (since, until) -> struct(since AS start, until AS end)) AS spans",
        f"binary(array_join(zip_with(array(0) || ends, starts || array(length(text)), {slice_expr}), '')) AS kept",
    )


def _find_candidate_locations(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Return the locations of pieces whose bucket contains more than one piece."""
    schema = StructType(
        [*texts.select(*DOC_KEY_COLUMNS).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    locations = snapshot(
        texts.mapInArrow(functools.partial(_list_pieces, settings=settings), schema)
    ).df
    candidate_buckets = snapshot(
        aggregate(locations, ["bucket"], pieces="sum(repeats)").filter("pieces > 1")
    )
    return snapshot(
        lookup(locations, candidate_buckets, ["bucket"], "semi", weight="pieces")
    ).df


def _extract_distinct_pieces(
    texts: DataFrame, locations: DataFrame
) -> MaterializedTable:
    """Extract the ``bytes`` of each distinct piece, with its occurrence count in ``copies``."""
    min_location = "min(struct(text_hash, doc_id, start))"
    distinct = aggregate(
        locations,
        ["piece", "bucket", "anchor", "size"],
        copies="sum(repeats)",
        place=min_location,
    )
    slice_struct = "struct(start, size, anchor, bucket, copies)"
    doc_slices = aggregate(
        distinct.select("*", "place.*"),
        DOC_KEY_COLUMNS,
        orders=f"collect_list({slice_struct})",
    )
    extract_expr = "o -> struct(o.bucket, o.anchor, o.copies, substring(text, o.start + 1, o.size) AS bytes)"
    source_docs = sparse_lookup(texts, snapshot(doc_slices), DOC_KEY_COLUMNS, "inner")
    return snapshot(
        _add_content_hash(
            source_docs.selectExpr(f"inline(transform(orders, {extract_expr}))")
        )
    )


def _add_content_hash(pieces: DataFrame) -> DataFrame:
    return with_columns(pieces, piece="unhex(left(sha2(bytes, 256), 32))")


def _find_repeated_runs(
    pieces: MaterializedTable, band_width: int, settings: SubstringSettings
) -> MaterializedTable:
    """Return the runs of duplicate windows in each piece as ``piece, first, last``.

    Within a bucket, the windows' offsets from their anchors take at most ``band_width`` values.
    Skewed buckets are split recursively. Once ``band_width`` reaches 1, each bucket holds a single
    distinct string and needs no further splitting.
    """
    bucket_sizes = aggregate(pieces.df, ["bucket"], size="count(*)")
    skewed = snapshot(
        bucket_sizes.filter(f"size > {settings.bucket_pieces} AND {band_width} > 1")
    )
    unskewed = (
        lookup(pieces.df, skewed, ["bucket"], "anti", weight="size")
        if skewed.rows
        else pieces.df
    )
    num_partitions = choose_num_partitions(
        unskewed, 2 * settings.length * pieces.rows, _TASK_BYTES
    )
    partitioned = (
        unskewed.drop("anchor")
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )
    sort_partition = functools.partial(_sort_buckets, length=settings.length)
    runs = partitioned.mapInArrow(sort_partition, "piece binary, first int, last int")
    if skewed.rows:
        band_width = -(-band_width // _REFINEMENT_FACTOR)
        refined = _refine_buckets(
            lookup(pieces.df, skewed, ["bucket"], "semi", weight="size"),
            band_width,
            settings.length,
        )
        distinct = aggregate(
            refined, ["piece", "bucket", "anchor", "bytes"], copies="sum(copies)"
        )
        matches = lookup(
            refined.drop("bytes"),
            _find_repeated_runs(snapshot(distinct), band_width, settings),
            ["piece"],
            "inner",
        )
        runs = runs.union(matches.selectExpr("whole", "shift + first", "shift + last"))
    return snapshot(runs.distinct())


def _refine_buckets(pieces: DataFrame, band_width: int, length: int) -> DataFrame:
    """Split buckets by grouping windows into bands of ``band_width`` offsets from the anchor.

    All windows in a band cover the same ``length - band_width + 1`` bytes around the anchor, which
    form their new bucket key. Identical windows fall in the same band, so they still share a bucket.
    """
    last_window = f"length(bytes) - {length}"
    bands = with_columns(
        pieces,
        band=f"explode(sequence((anchor - ({last_window})) DIV {band_width}, anchor DIV {band_width}))",
    )
    bands = with_columns(bands, core=f"int(anchor - band * {band_width})")
    bands = with_columns(bands, shift=f"greatest(core - {band_width - 1}, 0)")
    refined = bands.selectExpr(
        "piece AS whole",
        "shift",
        "copies",
        "anchor - shift AS anchor",
        f"xxhash64(band, substring(bytes, core + 1, {length - band_width + 1})) AS bucket",
        f"substring(bytes, shift + 1, least(core, {last_window}) - shift + {length}) AS bytes",
    )
    return _add_content_hash(refined)


def _merge_runs(matches: DataFrame, length: int) -> MaterializedTable:
    """Merge each document's duplicate windows into maximal spans, returned as ``starts`` and ``ends``."""
    last_start = f"start + (repeats - 1) * (size - {length - 1})"
    span_struct = (
        f"struct(start + first AS since, {last_start} + last + {length} AS until)"
    )
    runs = aggregate(
        matches, DOC_KEY_COLUMNS, runs=f"sort_array(collect_set({span_struct}))"
    )
    starts = (
        "filter(runs, (run, i) -> i = 0 OR get(runs, i - 1).until < run.since).since"
    )
    ends = "filter(runs, (run, i) -> i = size(runs) - 1 OR run.until < get(runs, i + 1).since).until"
    return snapshot(
        runs.selectExpr(*DOC_KEY_COLUMNS, f"{starts} AS starts", f"{ends} AS ends")
    )


def _list_pieces(
    batches: Iterator[pa.RecordBatch], settings: SubstringSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces of a partition, scanning its concatenated texts in chunks of bounded size."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        for chunk_start in range(0, len(data) - settings.length + 1, _SCAN_BYTES):
            chunk = data[chunk_start : chunk_start + _SCAN_BYTES + settings.length - 1]
            rows, pieces = _split_into_pieces(chunk, offsets - chunk_start, settings)
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS} | pieces
            )


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, settings: SubstringSettings
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Split the texts delimited by ``offsets`` into pieces: runs of windows with the same anchor.

    Returns the row index of each piece's text, and the piece columns. Consecutive identical pieces,
    as produced by periodic text, are run-length encoded with their count in ``repeats``.
    """
    overlap = settings.length - 1
    change_points, anchors, buckets = _find_anchor_changes(data, settings)
    # Also split at text boundaries, and where windows start to cross into the next text.
    boundaries = np.unique(
        np.concatenate([change_points, offsets, offsets - overlap]).clip(
            0, len(data) - overlap
        )
    )
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + overlap < offsets[rows + 1]
    rows, starts, ends = (
        rows[in_bounds],
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds] + overlap,
    )

    view = memoryview(data)
    digests = [
        hashlib.sha256(view[start:end]).digest()[:16]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    hashes = pa.array(digests, pa.binary())
    run_starts = np.flatnonzero(
        run_start_mask(rows)
        | run_start_mask(hashes.dictionary_encode().indices.to_numpy())
    )
    rows, starts, ends = rows[run_starts], starts[run_starts], ends[run_starts]
    anchor_idx = np.searchsorted(change_points, starts, "right") - 1
    return rows, {
        "start": pa.array(starts - offsets[rows], pa.int32()),
        "size": pa.array(ends - starts, pa.int32()),
        "repeats": pa.array(np.diff(run_starts, append=len(hashes)), pa.int32()),
        "anchor": pa.array(anchors[anchor_idx] - starts, pa.int32()),
        "bucket": pa.array(buckets[anchor_idx]),
        "piece": hashes.take(run_starts),
    }


def _find_anchor_changes(data: np.ndarray, settings: SubstringSettings) -> np.ndarray:
    """Return the window positions where the anchor changes, the new anchors' positions and their hashes."""
    block_changes = []
    for block_start in range(0, len(data) - settings.length + 1, _ANCHOR_BYTES):
        block = data[block_start : block_start + _ANCHOR_BYTES + settings.length - 1]
        anchors, hashes = find_window_anchors(block, settings.length, settings.gram)
        changes = np.flatnonzero(run_start_mask(anchors))
        block_changes.append(
            [
                block_start + changes,
                block_start + anchors[changes],
                hashes[anchors[changes]],
            ]
        )
    changes = np.concatenate(block_changes, axis=1)
    return changes[:, run_start_mask(changes[1])]


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a few whole buckets at a time and yield the runs of duplicate windows."""
    for batch in rebatch_by_key(
        rebatch_by_size(batches, "bytes", _SORT_BYTES), "bucket"
    ):
        data, offsets = flatten_bytes(batch["bytes"])
        window_counts = np.diff(offsets) - length + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        pointers = compute_bucket_pointers(data, length)[starts]
        is_duplicate = (
            np.bincount(pointers, np.repeat(batch["copies"].to_numpy(), window_counts))[
                pointers
            ]
            > 1
        )
        starts = starts[is_duplicate]
        rows = np.repeat(np.arange(len(batch)), window_counts)[is_duplicate]
        is_run_start = run_start_mask(starts + rows - np.arange(len(starts)))
        local_starts = (starts - offsets[rows]).astype(np.int32)
        runs = {
            "piece": batch["piece"].take(rows[is_run_start]),
            "first": local_starts[is_run_start],
            "last": local_starts[np.roll(is_run_start, -1)],
        }
        yield pa.record_batch(runs)
