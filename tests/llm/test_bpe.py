"""Tests for the BPE tree encoder, using tiktoken as the reference."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barrelmart.llm.bpe import Tokenizer
from barrelmart.llm.bpe_tree import TreeDecoder, TreeEncoder

CHARACTERS = "aabehnst'' \n\t\r\x0b\x1c\x85\xa0\u2003.,!019²ßéñ漢字😀\u0301\0"


def tiktoken_encoding(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def coders(tokenizer):
    ranks = tokenizer.ranks
    pattern = tokenizer.pattern
    return (
        TreeEncoder(ranks, pattern),
        TreeDecoder(ranks),
        tiktoken_encoding(ranks, pattern),
    )


@settings(max_examples=300, deadline=None)
@given(text=st.text(CHARACTERS, max_size=80) | st.text("aehinrst", max_size=300))
def test_token_ids_match_tiktoken_and_round_trip(coders, text):
    encoder, decoder, reference = coders
    ids = encoder.encode(text)
    assert ids.tolist() == reference.encode_ordinary(text)
    assert decoder.decode(pa.array(ids)) == text.encode()


@pytest.mark.parametrize("seed", range(20))
def test_join_matches_tiktoken_at_every_split_for_any_merge_order(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(combo) for size in (2, 3, 4, 5) for combo in product(b"ab", repeat=size)
    ]
    ranks = {
        token: i
        for i, token in enumerate([b"a", b"b", *rng.sample(multibyte_tokens, 45)])
    }
    encoder = TreeEncoder(ranks, ".+")
    data = bytes(rng.choices(b"aab", k=60))
    expected = tiktoken_encoding(ranks, ".+").encode_ordinary(data.decode())
    for split in range(1, len(data)):
        joined = encoder.join(
            encoder.reduce(data[:split]), encoder.reduce(data[split:])
        )
        assert [ranks[token] for token in joined] == expected


def test_decode_rejects_unknown_token_id(coders):
    with pytest.raises(IndexError):
        coders[1].decode(pa.array([1, 10**6]))


def test_handles_edge_case_rows(odd_results, tokenizer, coders):
    decoded_col = tokenizer.decode(tokenizer.encode(F.col("text")))
    rows = odd_results(
        lambda docs: tokenizer.round_trip(docs).withColumn("apart", decoded_col)
    )
    for text, row in rows.items():
        assert row.ids == coders[2].encode_ordinary(text or "")
        assert row.decoded == row.apart == (text or "").encode()
