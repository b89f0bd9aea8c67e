"""Language model vocabulary: token hashing, counts and compact integer codes."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelmart.llm import arrays
from barrelmart.llm.scratch import Store

# This bit distinguishes token hashes from ranks. The end-of-text token has only this bit set.
TOKEN_HASH_RANGE = 1 << 62
END_TOKEN = TOKEN_HASH_RANGE


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes with an end token per text, and per-text token counts."""
    lowercased = (pc.ascii_lower(texts[chunk]) for chunk in arrays.iter_slices(texts))
    hashed_chunks = [
        arrays.hash_words(chunk_texts, keep_powers=True) for chunk_texts in lowercased
    ]
    hashes, word_counts = map(np.concatenate, zip(*hashed_chunks))
    tokens = (hashes >> np.uint64(2)).view(np.int64) | TOKEN_HASH_RANGE
    return np.insert(tokens, np.cumsum(word_counts), END_TOKEN), word_counts + 1


class Vocabulary:
    """Training token totals and the most common tokens, in descending order of frequency.

    Common tokens are encoded by rank and all others by hash, so every word has a code. The
    end-of-text token is always treated as common. Rare word counts are stored in the model shards.
    """

    def __init__(
        self, n_tokens: int, n_types: int, common_tokens: np.ndarray, counts: np.ndarray
    ):
        self.n_tokens = n_tokens
        self.n_common = len(common_tokens)
        self.add_one_total = n_tokens + n_types + 1
        self._index = pd.Index(common_tokens)
        self._counts = np.append(counts, 0)

    @classmethod
    def count(cls, docs: DataFrame, n_common: int, store: Store) -> "Vocabulary":
        """Build a vocabulary by counting every token in ``docs``."""
        counts = store(
            docs.select("text")
            .mapInArrow(_count_tokens, "token long, n long")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
        n_tokens, n_types = counts.agg(F.sum("n"), F.count("*")).first()
        ranked = counts.orderBy(F.col("token") != END_TOKEN, F.desc("n"), "token")
        top_tokens = store(ranked.limit(max(n_common, 1))).toArrow()
        top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
        return cls(
            n_tokens or 0,
            n_types,
            top_tokens["token"].to_numpy(),
            top_tokens["n"].to_numpy(),
        )

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Encode each token as its rank if it is common, otherwise as its hash."""
        ranks = self._index.get_indexer(tokens)
        return np.where(ranks >= 0, ranks, tokens)

    def common_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each common token, or 0 for any other token."""
        return self._counts.take(codes, mode="clip")

    def unigrams(
        self, codes: np.ndarray, rare_counts: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return add-one smoothed probabilities. Rare words with no count are treated as unseen."""
        counts = np.where(
            codes < TOKEN_HASH_RANGE, self.common_counts(codes), rare_counts
        )
        return (counts + 1) / self.add_one_total


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_slices(batch["text"], 1 << 24):
            tokens, counts = np.unique(
                hash_tokens(batch["text"][chunk])[0], return_counts=True
            )
            yield pa.record_batch({"token": tokens, "n": counts})
