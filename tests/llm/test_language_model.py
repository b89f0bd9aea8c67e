"""Tests for Elias-Fano encoding and the sharded trigram model, using in-memory references."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barrelmart.llm import arrays, language_model, parcels
from barrelmart.llm.elias_fano import EliasFano, encode
from barrelmart.llm.jobs import language_model_scores
from barrelmart.llm.language_model import fit_trigrams, score_texts
from barrelmart.llm.ngram_trie import (
    DISCOUNT,
    STEPS_PER_DECADE,
    PairTable,
    Trie,
    pair_costs,
)
from barrelmart.llm.vocabulary import TOKEN_HASH_RANGE
from tests.llm.texts import EDGE_CASE_ROWS, split_words

NUMBERS = st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))


@given(NUMBERS.map(sorted), NUMBERS)
def test_elias_fano_returns_values_and_successors(values, targets):
    sequence = EliasFano(np.frombuffer(encode(np.array(values, np.int64)), np.uint8))
    assert sequence[np.arange(len(values))].tolist() == values
    indices = sequence.successor(np.array(targets + values, np.int64))
    assert indices.tolist() == [
        bisect_left(values, target) for target in targets + values
    ]


def test_elias_fano_reads_are_bounded_for_clustered_values(monkeypatch):
    values = np.append(
        np.arange(0, 60_000, 3).repeat(2), [TOKEN_HASH_RANGE, TOKEN_HASH_RANGE + 5]
    )
    sequence = EliasFano(np.frombuffer(encode(values), np.uint8))
    targets = np.arange(60_010)
    assert (sequence.successor(targets) == np.searchsorted(values, targets)).all()

    read_counts, original_low = [], sequence._low
    monkeypatch.setattr(
        sequence,
        "_low",
        lambda indices: read_counts.append(len(indices)) or original_low(indices),
    )
    expected = np.where(np.isin(targets, values), np.searchsorted(values, targets), -1)
    assert (sequence.find(targets) == expected).all()
    assert sum(read_counts) <= 4 * len(targets)


@given(NUMBERS)
def test_sort_with_indices_is_stable(values):
    keys, indices = arrays.sort_with_indices(np.array(values, np.int64))
    assert list(zip(keys, indices)) == sorted(zip(values, range(len(values))))


@given(NUMBERS.filter(len))
def test_pack_unpack_round_trip(values):
    columns = np.array([values, values[::-1]], np.int64)
    assert (parcels.unpack(parcels.pack(columns)) == columns).all()


def trigrams(text):
    tokens = [
        "",
        "",
        *split_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")),
        "",
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_scorer(texts):
    unigrams = Counter()
    counts_by_context = defaultdict(Counter)
    for (prev2, prev1, word), n in Counter(
        trigram for t in texts for trigram in trigrams(t)
    ).items():
        unigrams[word] += n
        counts_by_context[prev1][word] += 1
        counts_by_context[prev2, prev1][word] += n
    total = unigrams.total() + len(unigrams) + 1

    def score(text):
        n_known = base_score = smoothed_score = 0
        for prev2, prev1, word in trigrams(text):
            p = (unigrams[word] + 1) / total
            n_known = n_known + (word in unigrams)
            base_score = base_score + log10(p)
            for counts in filter(
                None, (counts_by_context[prev1], counts_by_context[prev2, prev1])
            ):
                p = (
                    max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * p
                ) / counts.total()
            smoothed_score += log10(p)
        n = len(trigrams(text))
        approx_score = pytest.approx(smoothed_score, abs=1.5 * n / STEPS_PER_DECADE)
        return n, n_known, unigrams.total(), pytest.approx(base_score), approx_score

    return score


def babble(seed):
    rng = Random(seed)
    word_ids = [int(rng.paretovariate(0.7)) for _ in range(seed % 9)]
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def test_scores_match_reference_kneser_ney(corpus):
    texts = [babble(seed) for seed in range(900)]
    model = fit_trigrams(corpus(enumerate(texts[:600])), shard_tokens=100)
    reference = reference_scorer(texts[:600])
    for row in score_texts(corpus(enumerate(texts)), model).collect():
        assert row[1:] == reference(texts[row.doc_id])


def test_split_partitions_and_hashed_words_keep_counts_exact_and_probabilities_normalized(
    corpus,
):
    texts = [babble(seed) for seed in range(900)]
    model = fit_trigrams(
        corpus(enumerate(texts[:600])), lane_tokens=200, common_words=6
    )
    reference = reference_scorer(texts[:600])
    for row in score_texts(corpus(enumerate(texts)), model).collect():
        assert row[1:5] == reference(texts[row.doc_id])[:4]

    model = fit_trigrams(corpus(enumerate(texts)), lane_tokens=200)
    trie = Trie(f"{model.folder}/shard-0.trie")
    vocabulary = model.routing.vocabulary
    words = np.append(np.arange(vocabulary.n_common), TOKEN_HASH_RANGE + 1)
    partition_keys, prev2, _ = model.routing.trigrams(
        np.array([0, 0, 2, 0, 40, 3, 1]), np.array([7])
    )
    bigrams = PairTable(f"{model.folder}/shard-0.pairs")
    unigrams = vocabulary.unigrams
    for *context, split_word in zip(
        partition_keys, prev2, model.routing.split_words(partition_keys)
    ):
        costs, _, bigram_found = trie.look_up(
            *np.broadcast_arrays(*context, words), unigrams
        )
        if split_word >= 0:
            unresolved = np.broadcast_arrays(split_word, words[~bigram_found])
            costs[~bigram_found] += pair_costs(
                bigrams, *unresolved, model.split_totals, unigrams
            )
        assert np.sum(10 ** (-costs / STEPS_PER_DECADE)) == pytest.approx(1, abs=0.08)


def test_scores_do_not_depend_on_partition_size(corpus):
    texts = [babble(seed) for seed in range(900)]
    train = corpus(enumerate(texts[:600]))
    docs = corpus(enumerate(texts))
    default_scores, split_scores = (
        {
            row.doc_id: row.score
            for row in score_texts(docs, fit_trigrams(train, **options)).collect()
        }
        for options in ({}, {"lane_tokens": 5, "shard_tokens": 20})
    )
    assert split_scores == default_scores


def test_scores_do_not_depend_on_the_number_of_common_words(corpus):
    texts = [babble(seed) for seed in range(900)]
    train = corpus(enumerate(texts[:600]))
    docs = corpus(enumerate(texts))
    default_scores, *hashed_scores = (
        {
            row.doc_id: row.score
            for row in score_texts(docs, fit_trigrams(train, **options)).collect()
        }
        for options in (
            {},
            {"common_words": 1},
            {"common_words": 4, "lane_tokens": 100, "shard_tokens": 400},
        )
    )
    assert hashed_scores == [default_scores, default_scores]


def test_lookup_opens_shard_once_and_batches_unresolved_bigrams(corpus, monkeypatch):
    model = fit_trigrams(corpus(enumerate(map(babble, range(300)))), lane_tokens=20)
    unseen_bigram_query = model.routing.trigrams(
        np.array([0, TOKEN_HASH_RANGE + 1, 1]), np.array([3])
    )
    payload = parcels.pack([*unseen_bigram_query, np.zeros(3, np.int64)])
    requests = (
        pa.record_batch({"block": [n], "shard": [0], "parcel": [payload]})
        for n in range(50)
    )
    opened_uris = []
    monkeypatch.setattr(
        language_model, "Trie", lambda uri: opened_uris.append(uri) or Trie(uri)
    )
    responses = pa.Table.from_batches(
        language_model._process_lookup_requests(model, requests)
    )
    assert sorted(responses["address"].to_pylist()) == [*range(-50, 0), 0]
    assert len(opened_uris) == 1


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert 0.9 * base_score < score < 0


def test_handles_edge_case_rows(odd_docs):
    model = fit_trigrams(odd_docs)
    reference = reference_scorer([text for _, text in EDGE_CASE_ROWS])
    rows = [tuple(row) for row in score_texts(odd_docs, model).collect()]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all((doc_id, *reference(text)) in rows for doc_id, text in EDGE_CASE_ROWS)
    assert score_texts(odd_docs.limit(0), model).collect() == []
    untrained = score_texts(odd_docs, fit_trigrams(odd_docs.limit(0))).collect()
    assert {row[2:] for row in untrained} == {(0, 0, 0, 0)}
