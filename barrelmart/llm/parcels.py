"""Pack integer columns into a single binary payload to reduce shuffle bytes per token."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_ESCAPE = 2**24 - 1
_HEADER_BYTES = 24
_MIN_FRAME_BYTES = 256


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of non-negative integers, optimised for small values."""
    values = np.concatenate(columns, dtype="<i8")
    byte_planes = (
        np.minimum(values, _ESCAPE).astype("<u4").view(np.uint8).reshape(-1, 4).T[:3]
    )
    large_values = values[values >= _ESCAPE]
    header = np.array([len(columns), len(values), len(large_values)], "<i8")
    # Each byte plane of each column has its own distribution, so compress it as a separate frame
    # when it is large enough to justify the overhead.
    codec = pa.Codec("zstd", 1)
    n_frames = 3 * len(columns) if len(columns[0]) >= _MIN_FRAME_BYTES else 1
    frames = np.ascontiguousarray(byte_planes).reshape(n_frames, -1)
    return b"".join(
        [
            header,
            large_values,
            *(codec.compress(frame, asbytes=True) for frame in frames),
        ]
    )


def unpack(payload: bytes) -> np.ndarray:
    """Decompress a payload into a matrix with one row per packed column."""
    n_columns, n_values, n_large = np.frombuffer(payload, "<i8", 3).tolist()
    byte_planes = pa.decompress(
        payload[_HEADER_BYTES + 8 * n_large :], 3 * n_values, "zstd"
    )
    low, middle, high = (
        np.frombuffer(byte_planes, np.uint8).reshape(3, -1).astype(np.int32)
    )
    values = (low | middle << 8 | high << 16).astype(np.int64)
    values[values == _ESCAPE] = np.frombuffer(payload, "<i8", n_large, _HEADER_BYTES)
    return values.reshape(n_columns, -1)


def pack_by_address(
    addresses: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct addresses and one payload of rows per address, preserving row order."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
    )
    starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
    groups = zip(*(np.split(column[order], starts[1:]) for column in columns))
    return addresses[order[starts]], [pack(group) for group in groups]


def unpack_in_batches(
    payloads: Iterable[bytes], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Unpack payloads in order into batches of at least ``min_rows`` rows, except for the last."""
    batch, n_rows = [], 0
    for payload in payloads:
        batch.append(unpack(payload))
        n_rows += batch[-1].shape[1]
        if n_rows >= min_rows:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch
