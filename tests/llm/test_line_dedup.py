"""Tests for fuzzy line deduplication, using all-pairs comparison as the reference."""

from functools import cache
from random import Random

import numpy as np
import pytest

from barrelmart.llm import linking
from barrelmart.llm.line_dedup import band_layout, dedup_lines, compute_line_signatures
from tests.llm.texts import brute_force_components, replace_random_words, make_text


@cache
def shingles(line):
    return {line[i : i + 10] for i in range(max(len(line) - 9, 1))}


def similar(one, other):
    return (
        len(shingles(one) & shingles(other)) / len(shingles(one) | shingles(other))
        >= 0.8
    )


def test_overlapping_bands_match_recall_of_twelve_independent_bands():
    hash_matches = np.random.default_rng(0).random((400_000, 32)) < 0.8
    is_candidate = hash_matches[:, band_layout(16, 4)].all(axis=2).any(axis=1)
    assert is_candidate.mean() == pytest.approx(1 - (1 - 0.8**4) ** 12, abs=0.0003)


def test_lines_of_any_length_share_a_bucket_at_similarity_threshold(frame):
    rng = Random(0)
    sizes = (5, 10, 20, 35, 65, 300)
    n_pairs = 1000
    lines = []
    for n_shingles in sizes:
        for _ in range(n_pairs):
            line = "".join(rng.choices("abcdefghij é漢😀", k=n_shingles + 9))
            lines += [line, line[n_shingles // 5 :]]
    signatures = compute_line_signatures(
        frame("id long, text string", list(enumerate(lines))), 10, 16, 4
    )
    buckets = [set(row.buckets) for row in sorted(signatures.collect())]
    is_candidate = np.array(
        [bool(left & right) for left, right in zip(buckets[::2], buckets[1::2])]
    )
    assert is_candidate.reshape(len(sizes), n_pairs).mean(axis=1).min() >= 0.98
    assert is_candidate.mean() >= 0.995
    assert not any(left & right for left, right in zip(buckets[1::2], buckets[2::2]))


# Single-row bands put dissimilar lines in every bucket, so links must be found among the
# lines left unmatched by the first comparison.
@pytest.mark.parametrize("banding", [{}, {"bands": 6, "band_rows": 1}])
def test_keeps_first_line_of_each_connected_component(
    corpus, configure, monkeypatch, banding
):
    if banding:
        monkeypatch.setattr(linking, "TILE_ROWS", 16)
        configure("spark.barrelmart.maxBroadcastRows", "0")
    variants = [replace_random_words(make_text(0, 70), i, i % 8) for i in range(120)]
    all_lines = [
        *variants,
        *(
            replace_random_words(line, 900 + i, 1)
            for i, line in enumerate(variants[::3])
        ),
    ]
    all_lines += [make_text(1, 200)[i : i + 300] for i in range(0, 600, 20)]
    all_lines += [
        *(make_text(i, 12) for i in range(2, 40)),
        *["ok", "ok.", "😀 漢字", "", " \t"] * 3,
    ]
    Random(0).shuffle(all_lines)
    doc_lines = [all_lines[i : i + 5] for i in range(0, len(all_lines), 5)]

    components = brute_force_components(set(all_lines), similar)
    seen = set()
    expected = []
    for lines in doc_lines:
        removed_positions = []
        for position, line in enumerate(lines):
            if line.strip() and components[line] in seen:
                removed_positions.append(position)
            seen.add(components[line])
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if position not in removed_positions
        ]
        expected.append(("\n".join(retained_lines), removed_positions))

    result = dedup_lines(
        corpus(enumerate(map("\n".join, doc_lines))), **banding
    ).orderBy("doc_id")
    assert [(row.text, row.removed_lines) for row in result.collect()] == expected


def test_handles_edge_case_rows(odd_results):
    for text, row in odd_results(dedup_lines).items():
        is_duplicate = text == make_text(7, 40) and row.doc_id is None
        assert (row.text, row.removed_lines) == (
            ("", [0]) if is_duplicate else (text, [])
        )
