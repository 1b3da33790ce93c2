"""A counting quotient filter that is built and merged in bulk."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from dutylens.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask

_HEADER_FORMAT = "<BBQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints of ``quotient_bits + remainder_bits`` bits.

    A fingerprint's quotient is the index of its home slot, which is flagged in ``occupied``. Only the
    remainder is stored. Remainders with the same quotient form a sorted run that starts at the home
    slot or the next free slot, and whose last slot is flagged in ``run_ends``. A repeated fingerprint
    is followed by counter slots, flagged in ``counters``, that encode its count minus one.
    """

    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build the smallest filter for one or more distinct, sorted ``fingerprints`` below ``2 ** bits``."""
        quotient_bits = min(
            bits - 1, int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length()
        )
        remainder_bits = bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits
        extra_counts = counts - 1
        counter_lengths = -(-np.frexp(extra_counts)[1] // remainder_bits)
        packed_offsets = lengths_to_offsets(counter_lengths + 1)[:-1]
        starts = np.maximum.accumulate(quotients - packed_offsets) + packed_offsets

        num_slots = max(1 << quotient_bits, int(starts[-1] + counter_lengths[-1] + 1))
        slots = np.zeros(num_slots, np.min_scalar_type(mask))
        occupied, run_ends, counters = np.zeros((3, num_slots), bool)
        occupied[quotients] = True
        run_ends[(starts + counter_lengths)[np.roll(run_start_mask(quotients), -1)]] = (
            True
        )
        slots[starts] = fingerprints & mask
        counters[concat_ranges(starts + 1, counter_lengths)] = True
        slots[counters] = (
            np.repeat(extra_counts, counter_lengths)
            >> (concat_ranges(0, counter_lengths) * remainder_bits)
        ) & mask
        return cls(quotient_bits, remainder_bits, slots, occupied, run_ends, counters)

    @classmethod
    def merged(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size, summing their counts exactly.

        Each filter yields its entries in fingerprint order, so this is a merge of sorted runs. The
        result is resized by moving bits from the remainder to the quotient, which is lossless.
        """
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends[:-1]]))
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots].astype(np.int64)
        is_counter = self.counters[used_slots]
        entry_starts = np.flatnonzero(~is_counter)
        digit_positions = np.maximum(
            np.arange(len(used_slots)) - entry_starts[np.cumsum(~is_counter) - 1] - 1, 0
        )
        extra_counts = np.add.reduceat(
            np.where(is_counter, values << (digit_positions * self.remainder_bits), 0),
            entry_starts,
        )
        return (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
        ) | values[entry_starts], extra_counts + 1

    def to_bytes(self) -> bytes:
        """Serialise the filter as a header, the slots, and three metadata bits per slot."""
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        return (
            header
            + self.slots.tobytes()
            + np.packbits([self.occupied, self.run_ends, self.counters]).tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialise a filter written by :meth:`to_bytes`."""
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        slots = np.frombuffer(
            data,
            np.min_scalar_type((1 << remainder_bits) - 1),
            num_slots,
            _HEADER_BYTES,
        )
        metadata_bits = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + slots.nbytes),
            count=3 * num_slots,
        )
        return cls(
            quotient_bits,
            remainder_bits,
            slots,
            *metadata_bits.view(bool).reshape(3, num_slots),
        )
