"""Elias-Fano encoded sequences with vectorised lookups directly on the compressed data."""

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16
_MAX_LOW_BITS = 56
_SKIP_BITS = 3
# Sized so that a batch's working arrays fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 13


def encode(values: np.ndarray) -> bytes:
    """Encode n non-decreasing integers below U in about 2 + log2(U / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: a one per value, and
    a zero to terminate each bucket (each possible value of the high bits).
    """
    values = np.ascontiguousarray(values, "<i8")
    size = len(values)
    max_value = int(values.max(initial=0))
    low_width = min(max((max_value // max(size, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    low_bytes = values.view(np.uint8).reshape(size, 8)[:, : -(-low_width // 8)]
    low_bits = np.unpackbits(low_bytes.ravel(), bitorder="little")
    low_bits = low_bits.reshape(size, 8 * low_bytes.shape[1])[:, :low_width]
    high_bits = np.zeros(size + (max_value >> low_width) + 1, bool)
    high_bits[(values >> low_width) + np.arange(size)] = True
    header = np.array([size, low_width], "<i8")
    padding = np.zeros(8, np.uint8)
    packed = np.packbits(low_bits, bitorder="little"), np.packbits(
        high_bits, bitorder="little"
    )
    return b"".join(part.tobytes() for part in (header, *packed, padding))


class EliasFano:
    """A view of an encoded sequence. Only its select index and skip values are kept in memory."""

    def __init__(self, data: np.ndarray):
        self.size, self._width = (
            int(field) for field in data[:_HEADER_BYTES].view("<i8")
        )
        body = data[_HEADER_BYTES:]
        # Overlapping 64-bit words, one per byte offset, fetch any packed value in a single read.
        self._words = np.ndarray(len(body) - 7, "<i8", body, strides=(1,))
        high_bits = np.unpackbits(
            body[-(-self.size * self._width // 8) :], bitorder="little"
        ).view(bool)
        self._ones = np.flatnonzero(high_bits)
        self._zeros = np.concatenate([[-1], np.flatnonzero(~high_bits)])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._width | self._low(positions)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or ``size`` if there is none."""
        return self._search(targets)[0]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of each target, or -1 if absent. Fastest with ascending targets."""
        positions, found = self._search(targets)
        return np.where(found, positions, -1)

    @cached_property
    def _skips(self) -> np.ndarray:
        """Skip index holding the last value of each full block of ``2 ** _SKIP_BITS`` values."""
        return self[np.arange((1 << _SKIP_BITS) - 1, self.size, 1 << _SKIP_BITS)]

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each target's successor position and whether it is an exact match."""
        batches = np.array_split(targets, len(targets) // _SEARCH_BATCH_SIZE + 1)
        return tuple(map(np.concatenate, zip(*map(self._bisect, batches))))

    def _bisect(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = np.minimum(targets >> self._width, len(self._zeros) - 2)
        start = self._zeros[bucket] + 1 - bucket
        end = self._zeros[bucket + 1] - bucket
        target_low = targets & ((1 << self._width) - 1)
        # Clustering can put thousands of values in a bucket. The skip index narrows it to one block.
        in_large_bucket = np.flatnonzero(end - start >= 1 << _SKIP_BITS)
        block = np.searchsorted(self._skips, targets[in_large_bucket])
        start[in_large_bucket] = np.maximum(start[in_large_bucket], block << _SKIP_BITS)
        for bit in reversed(range(_SKIP_BITS)):
            probe = np.minimum(start + ((1 << bit) - 1), end)
            start += ((probe < end) & (self._low(probe) < target_low)) << bit
        return start, (start < end) & (self._low(start) == target_low)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (self._words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )
