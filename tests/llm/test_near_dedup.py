"""Tests for ProbMinHash and near-duplicate clustering, using brute-force references."""

from collections import Counter
from functools import cache
from math import log
from random import Random

import pyarrow as pa
import pytest

from barrelmart.llm import linking
from barrelmart.llm.near_dedup import near_duplicates
from barrelmart.llm.prob_minhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from barrelmart.llm.scratch import scratch_tables
from barrelmart.llm.union_find import find_roots
from tests.llm.texts import (
    brute_force_components,
    replace_random_words,
    make_text,
    split_words,
)


@cache
def weights(text, width):
    words = split_words(text.lower())
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return {shingle: 1 + log(n) for shingle, n in counts.items()}


def reference_similarity(left, right, width=5):
    x, y = weights(left, width), weights(right, width)
    pairs = Counter((x.get(j, 0), y.get(j, 0)) for j in x | y)
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in pairs.items())
        for (xi, yi), n in pairs.items()
        if xi and yi
    )


@pytest.mark.parametrize("seed", range(6))
def test_signatures_estimate_probability_jaccard(seed):
    rng = Random(seed)
    left, right = (
        " ".join(rng.choices("aaaaabbcdefghij", k=3 + 9 * seed)) for _ in range(2)
    )
    x, y = (weighted_shingles(pa.array([text]), 1) for text in (left, right))
    exact = reference_similarity(left, right, 1)
    assert probability_jaccard(x, y)[0] == pytest.approx(exact)
    assert (
        compute_signatures(x, 4096) == compute_signatures(y, 4096)
    ).mean() == pytest.approx(exact, abs=0.03)


def test_signature_does_not_depend_on_batch():
    texts = [make_text(1, 500), "few words", None, make_text(2, 30)]
    batch_signatures = compute_signatures(weighted_shingles(pa.array(texts), 5), 64)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(weighted_shingles(pa.array([text], "string"), 5), 64)
            == signature
        ).all()


def test_clusters_match_brute_force_components(corpus, monkeypatch):
    monkeypatch.setattr(linking, "TILE_ROWS", 16)
    variants = [replace_random_words(make_text(0, 150), i, i % 7) for i in range(90)]
    edited_variants = [
        replace_random_words(text, 500 + i, 1) for i, text in enumerate(variants[::4])
    ]
    sliding_windows = [
        " ".join(split_words(make_text(1, 400))[i : i + 100]) for i in range(0, 300, 9)
    ]
    texts = [
        *variants,
        *edited_variants,
        *sliding_windows,
        variants[5].upper(),
        *(make_text(i, 50) for i in range(2, 20)),
    ]
    components = brute_force_components(
        range(len(texts)), lambda i, j: reference_similarity(texts[i], texts[j]) >= 0.8
    )
    for row in near_duplicates(corpus(enumerate(texts))).collect():
        component = components[row.doc_id]
        assert (row.class_id, row.class_size) == (min(component), len(component))
        assert row.kept == (row.doc_id == min(component))


def test_union_find_merges_long_chains_and_stars(spark, frame):
    shuffled = Random(0).sample(range(1000, 1040), 40)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (1, 0),
    ]
    edges += [(5000, leaf) for leaf in range(4000, 4100)]
    with scratch_tables(spark, "test") as store:
        roots = dict(find_roots(frame("a long, b long", edges), store).collect())
    nodes = {node for edge in edges for node in edge} - {0, 1000, 4000}
    assert roots == {node: min(node // 1000 * 1000, 4000) for node in nodes}


def test_handles_edge_case_rows(odd_results):
    rows = odd_results(near_duplicates)
    assert (rows[""].class_id, rows[""].class_size, rows[""].kept) == (1, 4, False)
    assert (rows[make_text(5, 40)].n_repeats, rows[make_text(5, 40)].kept) == (2, True)
    assert rows[make_text(7, 40)].class_id == 2**62
    assert (rows["word"].class_size, rows["word"].kept) == (1, True)
