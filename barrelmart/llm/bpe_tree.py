"""Divide-and-conquer byte-level BPE: encode each half of a text, then join the results (a monoid).

The join relies on one invariant: a token sequence is the BPE encoding of its bytes if and only if
every adjacent pair is unchanged when re-encoded in isolation. (The first merge to cross a token
boundary would also occur in that pair alone.) Pairs within each half and within a re-encoded window
are already stable, so once the pairs at both window edges are too, nothing outside can change.
"""

from array import array
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex

Tokens = tuple[bytes, ...]

_LEAF_BYTES = 6
_LEAF_IDS = 4096
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 300_000, 64


class _BoundedCache(dict):
    """Memoises a function for short keys. The cache is cleared when it is full."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TreeEncoder:
    """BPE encoder that pre-tokenises text with a regex and encodes each match independently."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._merged = _BoundedCache(self._merge)
        self._packed_ids = _BoundedCache(self._encode_match)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids. Merges never span matches, so per-match ids are concatenated."""
        packed_ids = map(
            self._packed_ids.__getitem__, self._split(text, concurrent=False)
        )
        return np.frombuffer(b"".join(packed_ids), np.intc)

    def reduce(self, data: bytes) -> Tokens:
        """Tokenise ``data`` by recursively encoding and joining its two halves."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        mid = len(data) // 2
        return self.join(self.reduce(data[:mid]), self.reduce(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings, doubling a re-encoded boundary window until its edges are stable."""
        merge_cache, radius = self._merged, 1
        while True:
            prefix, suffix = left[:-radius], right[radius:]
            window = merge_cache[b"".join(left[-radius:] + right[:radius])]
            if (
                not prefix
                or merge_cache[prefix[-1] + window[0]] == (prefix[-1], window[0])
            ) and (
                not suffix
                or merge_cache[window[-1] + suffix[0]] == (window[-1], suffix[0])
            ):
                return prefix + window + suffix
            radius *= 2

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: merge the lowest-ranked pair, leftmost first."""
        ranks, size = self._ranks, len(data)
        parts = [data[i : i + 1] for i in range(size)]
        prev_start = list(range(-1, size))
        heap = [
            (ranks[pair], i, i + 1, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapify(heap)
        while heap:
            rank, start, boundary, end = heappop(heap)
            if (
                len(parts[start]) != boundary - start
                or len(parts[boundary]) != end - boundary
            ):
                continue
            token = parts[start] = self._tokens[rank]
            parts[boundary], prev_start[end] = b"", start
            if start and (pair := parts[prev_start[start]] + token) in ranks:
                heappush(heap, (ranks[pair], prev_start[start], start, end))
            if end < size and (pair := token + parts[end]) in ranks:
                heappush(heap, (ranks[pair], start, end, start + len(pair)))
        return tuple(filter(None, parts))


class TreeDecoder:
    """Decodes token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def decode(self, ids: pa.Array) -> bytes:
        """Decode ``ids``, recursively halving long inputs. Raise an error on null or unknown ids."""
        if len(ids) > _LEAF_IDS:
            mid = len(ids) // 2
            return self.decode(ids[:mid]) + self.decode(ids[mid:])
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        return (
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            if len(tokens)
            else b""
        )

    def decode_rows(self, rows: pa.Array) -> pa.Array:
        """Decode each list of ids. A null list decodes to empty bytes."""
        return pa.array(
            [self.decode(r.values) if r.is_valid else b"" for r in rows], pa.binary()
        )
