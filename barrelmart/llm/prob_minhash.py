"""ProbMinHash signatures and probability Jaccard similarity for a batch of texts.

Based on Ertl, "ProbMinHash" (IEEE TKDE 2020), and Moulton and Jiang, "Maximally consistent sampling
and the Jaccard index of probability distributions" (ICDM 2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barrelmart.llm import arrays

_OWNER_BITS = (arrays.MAX_SLICE_ROWS - 1).bit_length()
_HASH_BITS = 64 - _OWNER_BITS


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles, sorted by text and then by hash. ``sizes`` holds the count per text."""

    sizes: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def per_text(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the hashes and weights of each text."""
        split_points = arrays.group_offsets(self.sizes)[1:-1]
        return zip(
            np.split(self.hashes, split_points), np.split(self.weights, split_points)
        )


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract shingles of ``width`` lower-case words from one slice of texts.

    Each shingle is weighted by 1 + ln(occurrences). A text with fewer than ``width`` words,
    including an empty one, produces a single shingle of all its words.
    """
    words, n_words = arrays.hash_words(pc.utf8_lower(texts))
    word_offsets = arrays.group_offsets(n_words)
    n_shingles = np.maximum(n_words - width + 1, 1)
    text_idx = arrays.group_ids(n_shingles)
    starts = word_offsets[text_idx] + arrays.positions_in_group(n_shingles)
    hashes = arrays.hash_spans(
        words, starts, np.minimum(starts + width, word_offsets[text_idx + 1])
    )

    keys = text_idx.astype(np.uint64) << np.uint64(_HASH_BITS) | hashes >> np.uint64(
        _OWNER_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    sizes = np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64))
    return Shingles(sizes, keys & np.uint64(2**_HASH_BITS - 1), 1 + np.log(counts))


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` shingle hashes per text.

    The chance that two signatures match in a slot equals their texts' probability Jaccard.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random slots. Each slot keeps the shingle that arrives first. Sampling
    stops for a shingle once its elapsed time passes the latest arrival in any slot of its text.
    """
    n_texts = len(shingles.sizes)
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    text_idx = arrays.group_ids(shingles.sizes)
    hashes = shingles.hashes
    weights = shingles.weights
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts need many arrivals per shingle, so later passes draw several at once.
        draw_idx = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        random_bits = arrays.mix64(
            hashes + draw_idx[:, None] * arrays.GOLDEN_GAMMA
        ).view(np.int64)
        wait_times = -np.log(((random_bits & 0xFFFFFFFF) + 0.5) / 2**32) / weights
        times = elapsed + (
            np.cumsum(wait_times, axis=0) if len(draw_idx) > 1 else wait_times
        )
        slot_idx = (
            text_idx * n_slots + ((random_bits >> 32 & 0xFFFFFFFF) * n_slots >> 32)
        ).ravel()
        np.minimum.at(min_times, slot_idx, times.ravel())
        min_idx = np.flatnonzero(min_times[slot_idx] == times.ravel())
        signatures[slot_idx[min_idx]] = hashes[min_idx % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, n_slots).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        hashes = hashes[active]
        weights = weights[active]
        elapsed = times[-1][active]
        n_drawn += len(draw_idx)
    return signatures.reshape(n_texts, n_slots)


def probability_jaccard(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the exact probability Jaccard similarity for each pair of texts.

    This is the sum over shared shingles i of 1 / Σj max(xj / xi, yj / yi).
    """
    return np.array(
        [_pair_jaccard(*x, *y) for x, y in zip(left.per_text(), right.per_text())]
    )


def _pair_jaccard(
    x_hashes: np.ndarray,
    x_weights: np.ndarray,
    y_hashes: np.ndarray,
    y_weights: np.ndarray,
) -> float:
    y_idx = np.minimum(np.searchsorted(y_hashes, x_hashes), len(y_hashes) - 1)
    is_shared = y_hashes[y_idx] == x_hashes
    x = x_weights[is_shared]
    y = y_weights[y_idx[is_shared]]
    # Sorted by x / y, the maximum is the y term up to i and the x term after it, so two cumulative
    # sums are enough.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = x_weights.sum() - x.cumsum()
    y_prefix_sum = y_weights.sum() - y.sum() + y.cumsum()
    return round(float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y))), 12)
