"""Encoding texts to token ids and back with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.llm import arrays
from barrelmart.llm.bpe_tree import TreeDecoder, TreeEncoder
from barrelmart.llm.frames import with_struct_fields

# Pre-tokenization pattern for the rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer defined by merge ranks and a split pattern.

    Token ids match tiktoken's without special tokens. Encoding and decoding are row-wise and need
    no shuffle, so duplicate rows get identical results, document ids are not used, and empty input
    gives empty output.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Read a ``.tiktoken`` rank file, by default the multilingual one in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return bpe_encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array decodes to no bytes."""

        @F.arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(TreeDecoder(self.ranks).decode_rows, batches)

        return bpe_decode(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add each text's token ``ids`` and the bytes ``decoded`` from them, in a single pass."""

        @F.arrow_udf("struct<ids:array<int>, decoded:binary>")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = TreeDecoder(self.ranks)
            for ids in self._encoded(batches):
                decoded = decoder.decode_rows(ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return with_struct_fields(docs, bpe_round_trip(F.col("text")))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(self.ranks, self.pattern)
        for texts in batches:
            for batch_slice in arrays.iter_slices(texts):
                ids = [
                    encoder.encode(text or "")
                    for text in texts[batch_slice].to_pylist()
                ]
                yield arrays.to_list_array(
                    np.array([len(row) for row in ids]), np.concatenate(ids)
                )
