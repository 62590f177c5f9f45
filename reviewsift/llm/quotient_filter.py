"""Counting quotient filters (Pandey et al., 2017) with vectorised construction and decoding.

A fingerprint's high bits (the quotient) select its home slot, and only the low bits (the remainder)
are stored. Remainders with the same quotient form a sorted run, which starts at the home slot or is shifted
right by earlier runs. Fingerprints are therefore stored in order, and filters can be merged like sorted lists.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MAX_LOAD_FACTOR = 0.9
HEADER_FORMAT = "<BBBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints of up to 63 bits.

    ``occupied`` marks each run's home slot and ``run_end`` marks its last slot. A fingerprint
    added more than once is followed by a counter slot, marked by ``is_count``.
    """

    bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_end: np.ndarray
    is_count: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> CountingQuotientFilter:
        """Build a filter from a non-empty array of fingerprints of the given bit width."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(
        cls, filters: Iterable[CountingQuotientFilter], bits: int
    ) -> CountingQuotientFilter:
        """Merge filters of any size, summing counts. Resizing is lossless: remainder bits move to the quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # A stable sort detects the presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        return cls._from_sorted(
            fingerprints[group_starts],
            np.add.reduceat(counts[order], group_starts),
            bits,
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        has_counter = counts > 1
        widths = 1 + has_counter
        quotient_bits = min(bits, int(widths.sum() / MAX_LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        packed_offsets = np.cumsum(widths) - widths
        slot_indices = packed_offsets + np.maximum.accumulate(
            quotients - packed_offsets
        )

        num_slots = max(1 << quotient_bits, slot_indices[-1] + widths[-1])
        occupied, run_end, is_count = np.zeros((3, num_slots), bool)
        slots = np.zeros(num_slots, np.int64)
        occupied[quotients] = True
        run_end[(slot_indices + has_counter)[np.diff(quotients, append=-1) != 0]] = True
        is_count[slot_indices[has_counter] + 1] = True
        slots[slot_indices] = fingerprints & ((1 << remainder_bits) - 1)
        slots[is_count] = counts[has_counter]
        return cls(bits, remainder_bits, occupied, run_end, is_count, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        # The n-th run belongs to the n-th occupied slot, and no run starts before its home slot.
        run_indices = np.cumsum(self.run_end) - self.run_end
        home_slots = np.append(np.flatnonzero(self.occupied), len(self.slots))[
            run_indices
        ]
        slot_indices = np.flatnonzero(
            (np.arange(len(self.slots)) >= home_slots) & ~self.is_count
        )
        counts = np.append(np.where(self.is_count, self.slots, 1), 1)[slot_indices + 1]
        return (
            home_slots[slot_indices] << self.remainder_bits | self.slots[slot_indices],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialise the filter, storing each slot as three flag bits and the fewest bytes that fit the largest value."""
        byte_width = (int(self.slots.max()).bit_length() + 7) // 8
        packed_flags = np.packbits([self.occupied, self.run_end, self.is_count])
        values = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :byte_width]
        header = struct.pack(
            HEADER_FORMAT, self.bits, self.remainder_bits, byte_width, len(self.slots)
        )
        return header + packed_flags.tobytes() + values.tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> CountingQuotientFilter:
        """Deserialise a filter from the output of :meth:`to_bytes`."""
        bits, remainder_bits, byte_width, num_slots = struct.unpack_from(
            HEADER_FORMAT, content
        )
        body = np.frombuffer(content, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
        packed_flags, values = np.split(body, [(3 * num_slots + 7) // 8])
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, :byte_width] = values.reshape(num_slots, byte_width)
        flags = (
            np.unpackbits(packed_flags, count=3 * num_slots)
            .astype(bool)
            .reshape(3, num_slots)
        )
        return cls(bits, remainder_bits, *flags, slots.view("<i8").ravel())
