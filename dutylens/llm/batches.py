"""Task-side Arrow helpers for limiting record batch sizes and viewing columns as NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITESPACE_PATTERN = re.compile(rb"\s")
_WORD_LIST_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. NULL is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_bytes(values: pa.Array) -> Iterator[bytes]:
    """Iterate over a string or binary column as bytes. NULL is treated as empty."""
    return (value.as_py() or b"" for value in values.cast(pa.large_binary()))


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace and yield the words in chunks of about one megabyte."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _WORD_LIST_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:end].split()
        start = end


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``size_bytes`` by at most one value per batch."""
    for batch in batches:
        start_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(start_offsets // size_bytes)),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that rows with the same key share a batch. Input must be sorted by the integer ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
