"""NumPy helpers for tasks that process a batch of texts as a single byte array."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_ROWS = 4096
_SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def iter_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts to bound memory usage per slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        size_stop = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(size_stop), start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def concat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each newline-terminated, and their boundary offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, then the final end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given sizes."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(sizes), pa.int32()), values)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers, returning them ascending with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with the index packed into the low bits is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def _hash_powers(size: int) -> list[np.ndarray]:
    """Return the first ``size`` powers of the hash base and of its modular inverse."""
    return [
        np.cumprod(np.broadcast_to(base, size))
        for base in (GOLDEN_GAMMA, _GAMMA_INVERSE)
    ]


@cache
def _slice_hash_powers() -> list[np.ndarray]:
    return _hash_powers(_SLICE_BYTES + MAX_SLICE_ROWS + 1)


def hash_spans(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep_powers: bool = False
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``values[start:end]`` using prefix sums.

    ``keep_powers`` caches the power tables, which saves time over many slices but holds 8 MB for
    the life of the process.
    """
    use_cache = keep_powers and len(values) <= _SLICE_BYTES + MAX_SLICE_ROWS
    powers, inv_powers = (
        _slice_hash_powers() if use_cache else _hash_powers(len(values) + 1)
    )
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(powers[: len(values)], values, out=sums[1:])
    np.cumsum(sums, out=sums)
    lengths = (ends - starts).astype(np.uint64)
    return mix64(
        (sums[ends] - sums[starts]) * inv_powers[starts] + lengths * _MIX_FIRST
    )


def hash_words(
    texts: pa.Array, keep_powers: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's hash and each text's word count."""
    data, offsets = concat_utf8(texts)
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return hash_spans(data, starts, ends, keep_powers), np.diff(
        np.searchsorted(starts, offsets)
    )


def blank_non_ascii_non_letters(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII, non-letter character with a space, so bytes can be classified."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
