"""Tests for line-level filters and document-level quality metrics."""

import re
from collections import Counter
from random import Random

from barrelmart.llm.quality import clean_lines
from tests.llm.texts import make_text, split_words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_measures(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def test_each_rule_removes_matching_lines(corpus):
    valid_lines = [
        make_text(1, 40),
        "",
        "Is a > b or b > c, given all that we have seen in these pages?",
    ]
    invalid_lines = [
        "Home | News | About us.",
        "Shop > Garden > Tools",
        "All Rights Reserved.",
        "a heading without an end",
        "BUY!! NOW!! CHEAP!!",
    ]
    row = clean_lines(
        corpus([(1, "\n".join([*invalid_lines[:3], *valid_lines, *invalid_lines[3:]]))])
    ).first()
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert (
        abs(
            row.lost_share
            - len("".join(invalid_lines)) / len("".join(valid_lines + invalid_lines))
        )
        < 1e-12
    )
    assert row.kept


def test_rejects_short_repetitive_and_heavily_filtered_documents(corpus):
    menu = " | ".join(split_words(make_text(2, 60)))
    texts = [
        make_text(1, 20),
        make_text(1, 19),
        *(f"{make_text(1, 30)}\n{x}" for x in (make_text(1, 10), menu)),
    ]
    rows = clean_lines(corpus(enumerate(texts))).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [False, True, True, False]
    assert [row.kept for row in rows] == [True, False, False, False]


def test_metrics_match_reference_counts(corpus):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "#\t", "\n", "é\r"]
    texts = ["".join(rng.choices(fragments[: 2 + i % 6], k=i)) for i in range(150)]
    for row in clean_lines(corpus(enumerate(texts))).collect():
        assert [row[name] for name in MEASURES] == reference_measures(row.text)


def test_handles_edge_case_rows(odd_results):
    rows = odd_results(clean_lines)
    for text, row in rows.items():
        assert [row[name] for name in MEASURES] == reference_measures(text or "")
    assert (rows[None].clean_text, rows[None].lost_share, rows[None].kept) == (
        "",
        0,
        False,
    )
