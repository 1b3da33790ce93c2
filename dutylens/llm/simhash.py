"""Near-duplicate detection using SimHash and pivot-based filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. Each task therefore precomputes the distances to many pivots,
prunes the pairs whose largest difference exceeds the threshold, and computes the exact Hamming
distance only for the remaining candidates.

To keep the pivot tables small, fingerprints are bucketed into cells that agree on a subset of bits.
By the pigeonhole principle, fingerprints ``d`` bits apart agree on at least one of any ``d + 1``
disjoint bit masks, so every close pair shares a cell. Oversized cells are split recursively in the
same way, using the bits that still vary within them.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from dutylens.functions.sql import aggregate, with_columns
from dutylens.llm.batches import iter_bytes, rebatch_by_key, iter_word_chunks
from dutylens.llm.documents import (
    DOC_KEY_COLUMNS,
    DocumentColumns,
    deduplicate_by_group,
)
from dutylens.operators.graphs import with_connected_component
from dutylens.operators.joins import lookup
from dutylens.workspace import job, snapshot

_PIVOTS_PER_STEP = 8


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for fingerprinting and matching. ``pivots`` and ``cell_size`` only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    pivots: int = 32
    cell_size: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.pivots) < 1
            or not 1 <= 2**self.max_distance <= self.cell_size
        ):
            raise ValueError(
                "shingle_words and pivots must be positive, and cell_size at least 2 ** max_distance"
            )


@job
def find_near_copies(
    docs: DataFrame,
    columns: DocumentColumns = DocumentColumns(),
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, or NULL if all of its ids are
    NULL. NULL, empty and blank texts have fingerprint zero and are matched like any other text. Long
    texts are not truncated, and duplicate rows are preserved. Other columns are ignored, and empty
    input returns an empty result.
    """
    members_df = _assign_component_roots(docs, columns, settings)
    component_ids = snapshot(
        aggregate(members_df, ["root"], smallest="min(doc_id)", size="count(*)").filter(
            "size > 1"
        )
    )
    joined_df = lookup(members_df, component_ids, ["root"], weight="size")
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest, doc_id) AS component_id"
    )


@job
def drop_near_copies(
    docs: DataFrame,
    columns: DocumentColumns = DocumentColumns(),
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one unchanged row per component: the smallest id, NULLs last."""
    return deduplicate_by_group(
        docs, _assign_component_roots(docs, columns, settings), "root", columns
    )


def compute_simhash(text: bytes, settings: SimHashSettings = SimHashSettings()) -> int:
    """Compute the SimHash: the bits set in over half of the shingle hashes. A short text is a single shingle."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for chunk in _iter_shingle_chunks(text.lower(), settings.shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, chunk, itertools.repeat(settings.seed)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def link_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``a, b`` between ``fingerprint`` values that yield the same components as all close pairs."""
    search_fn = functools.partial(_search_cells, settings=settings)
    num_masks = settings.max_distance + 1
    mask_exprs = (
        " | ".join(f"shiftleft(1L, {bit})" for bit in range(mask_index, 64, num_masks))
        for mask_index in range(num_masks)
    )
    pending_df = with_columns(
        fingerprints_df.select("fingerprint").distinct(),
        cell="0L",
        masks=f"array({', '.join(mask_exprs)})",
    )
    small_cell_dfs = []
    while True:
        cells_df = pending_df.selectExpr(
            "fingerprint", "cell", "explode(masks) AS mask"
        )
        cells_df = snapshot(
            cells_df.selectExpr(
                "fingerprint", "xxhash64(cell, mask, fingerprint & mask) AS cell"
            )
        ).df
        cell_stats_df = aggregate(
            cells_df,
            ["cell"],
            size="count(*)",
            varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
        )
        oversized_cells = snapshot(
            with_columns(
                cell_stats_df.filter(f"size > {settings.cell_size}"),
                masks=_split_bits_expr("varying", num_masks),
            )
        )
        if not oversized_cells.rows:
            break
        small_cell_dfs.append(
            lookup(cells_df, oversized_cells, ["cell"], "anti", weight="size")
        )
        pending_df = lookup(cells_df, oversized_cells, ["cell"], "inner", weight="size")
    partitioned_df = (
        functools.reduce(DataFrame.union, small_cell_dfs, cells_df)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return partitioned_df.mapInArrow(search_fn, "a long, b long")


def _assign_component_roots(
    docs: DataFrame, columns: DocumentColumns, settings: SimHashSettings
) -> DataFrame:
    """Return each row's key columns, its fingerprint and the ``root`` fingerprint of its component."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.fromiter(
                (compute_simhash(text, settings) for text in iter_bytes(batch["text"])),
                np.uint64,
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    texts_df = docs.selectExpr(*columns.identity, f"{columns.content} AS text")
    fingerprints_df = snapshot(
        texts_df.mapInArrow(
            fingerprint_batches,
            texts_df.select(*DOC_KEY_COLUMNS).schema.add("fingerprint", "long"),
        )
    ).df
    return snapshot(
        with_connected_component(
            fingerprints_df,
            "fingerprint",
            link_fingerprints(fingerprints_df, settings),
            "root",
        )
    ).df


def _iter_shingle_chunks(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield the word shingles of a text in chunks of bounded size."""
    words: list[bytes] = []
    word_count = 0
    for chunk in iter_word_chunks(text):
        words = words[max(0, len(words) - length + 1) :] + chunk
        word_count += len(chunk)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    if 0 < word_count < length:
        yield iter([b" ".join(words)])


def _split_bits_expr(bits: str, num_masks: int) -> str:
    """Return a SQL expression that distributes the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    set_bits_expr = f"filter(sequence(0, 63), place -> getbit({bits}, place) = 1)"
    assigned_bits_expr = (
        f"filter({set_bits_expr}, (place, turn) -> turn % {num_masks} = hand)"
    )
    mask_expr = f"aggregate({assigned_bits_expr}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    return f"transform(sequence(0, {num_masks - 1}), hand -> {mask_expr})"


def _search_cells(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the close pairs in each cell, so that dense cells produce few edges."""
    pivots = np.random.default_rng(settings.seed).integers(
        0, 2**64, settings.pivots, np.uint64
    )
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        fingerprints = fingerprints[
            np.lexsort([np.bitwise_count(fingerprints ^ pivots[0]), cells])
        ]
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(
            cells, fingerprints, pivots, settings.max_distance
        ):
            _union_pairs(roots, left, right)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "a": fingerprints[is_non_root].view(np.int64),
                "b": fingerprints[roots[is_non_root]].view(np.int64),
            }
        )


def _find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs. Input must be sorted by cell, then by distance to the first pivot."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).view(np.int8)
    active = np.arange(len(fingerprints))
    for offset in itertools.count(1):
        active = active[active + offset < len(fingerprints)]
        right = active + offset
        active = active[
            (cells[right] == cells[active])
            & (pivot_distances[0, right] - pivot_distances[0, active] <= max_distance)
        ]
        if not len(active):
            return
        left = active
        for start in range(1, len(pivots), _PIVOTS_PER_STEP):
            chunk = pivot_distances[start : start + _PIVOTS_PER_STEP]
            left = left[
                np.abs(
                    chunk.take(left, axis=1) - chunk.take(left + offset, axis=1)
                ).max(axis=0)
                <= max_distance
            ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        yield left, left + offset


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in the union-find array ``roots``, in place and with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
