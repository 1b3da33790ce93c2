"""NumPy routines for substring deduplication: minimizer selection and per-task suffix sorting."""

from __future__ import annotations

import numpy as np

from dutylens.llm.batches import run_start_mask

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_GRAM_BYTES = 5
_POSITION_BITS = 24


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``data`` by their first ``depth`` bytes, using bucket-pointer refinement.

    Returns each suffix's bucket pointer: the suffix array index of the first suffix with the same
    ``depth``-byte prefix. The data is treated as zero-padded.

    Suffixes are initially bucketed by their leading q-gram. Each pass sorts a bucket by the pointers
    of the suffixes at a later offset and splits it where they differ. The updated pointers are the
    sort keys of the next pass, which doubles the prefix length. Singleton buckets are skipped.
    """
    prefix_len = min(_FIRST_GRAM_BYTES, depth)
    size = len(data) + depth
    padded = np.concatenate([data, np.zeros(depth + prefix_len, np.uint8)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= 8
        keys |= padded[shift : shift + size]

    pointers = np.empty(size, np.int64)
    suffixes = ranks = np.arange(size)
    while True:
        keys, suffixes = _sort_by_key(keys, suffixes, size)
        is_bucket_start = run_start_mask(keys)
        pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start)
        tied = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if prefix_len == depth or not len(tied):
            return pointers[: len(data)]
        suffixes, ranks = suffixes[tied], ranks[tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = pointers[suffixes] * size + pointers.take(suffixes + offset, mode="clip")
        prefix_len += offset


def find_window_anchors(
    data: np.ndarray, length: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor position for each window of ``length`` bytes, and the hashes of all q-grams.

    The anchor is the window's minimizer: the leftmost q-gram of ``gram_size`` bytes with the smallest
    hash. It depends only on the window's content, so identical windows have the same anchor at the
    same offset.
    """
    hashes, width = data.astype(np.uint64), 1
    while width < gram_size:
        offset = min(width, gram_size - width)
        mixed = hashes[:-offset] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[offset:]
        hashes, width = mixed, width + offset
    hashes = (hashes + _HASH_MULTIPLIER) * _HASH_MULTIPLIER

    position_mask = np.uint64(2**_POSITION_BITS - 1)
    minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < length - gram_size + 1:
        offset = min(width, length - gram_size + 1 - width)
        minimizers = np.minimum(minimizers[:-offset], minimizers[offset:])
        width = width + offset
    return (minimizers & position_mask).view(np.int64), hashes.view(np.int64)


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key.

    When a key and a suffix fit in one 64-bit word, they are packed and sorted together, which is
    several times faster than ``argsort``.
    """
    suffix_bits = size.bit_length()
    if int(keys.max()).bit_length() + suffix_bits < 64:
        packed = (keys << suffix_bits) | suffixes
        packed.sort()
        return packed >> suffix_bits, packed & ((1 << suffix_bits) - 1)
    order = np.argsort(keys)
    return keys[order], suffixes[order]
