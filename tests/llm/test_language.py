"""Tests for language identification by cross-parsing with suffix automata."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from barrelmart.llm.jobs import language_predictions, read_documents
from barrelmart.llm.language import fit_languages, identify_languages
from barrelmart.llm.suffix_automaton import BLOCK_BYTES, Blocks, SuffixAutomaton
from tests.llm.texts import make_text


def reference_phrases(text, sample):
    n_phrases = start = 0
    for end in range(len(text)):
        if end % BLOCK_BYTES == 0 or text[start : end + 1] not in sample:
            n_phrases, start = n_phrases + 1, end
    return n_phrases


@given(
    st.text("abc", max_size=60), st.lists(st.text("aabbcd", max_size=40), min_size=1)
)
def test_phrase_counts_match_greedy_parsing(sample, texts):
    texts = [*texts, 40 * texts[0]]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    blocks = Blocks.of(data, np.array([len(text) for text in texts]))
    phrase_counts = SuffixAutomaton.of(sample.encode()).count_phrases(blocks)
    assert phrase_counts.tolist() == [reference_phrases(text, sample) for text in texts]


def test_prediction_uses_full_text_and_picks_first_language_on_ties(corpus, frame):
    english = "the cat sat on the mat"
    spanish = "el niño comió en el jardín"
    rows = [
        (1, english, "en"),
        (2, english, "en-GB"),
        (3, spanish, "es"),
        (4, "123", "zz"),
    ]
    automata = fit_languages(frame("doc_id long, text string, lang string", rows))
    texts = ["THE MAT!", f"{english} " * 100 + f"{spanish} " * 300, "12 + 3 = ½ 😀"]
    rows = (
        identify_languages(corpus(enumerate(texts)), automata)
        .orderBy("doc_id")
        .collect()
    )
    results = [(row.lang_pred, round(row.score, 2)) for row in rows]
    assert results == [("en", 0.5), ("es", 1), ("und", 0)]


def test_held_out_accuracy(spark, sample_dir):
    held_out = language_predictions(spark, sample_dir).filter("held_out")
    rows = held_out.join(read_documents(spark, sample_dir), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_handles_edge_case_rows(odd_results):
    rows = odd_results(lambda docs: identify_languages(docs, fit_languages(docs)))
    assert [rows[text].lang_pred for text in (None, "", make_text(8, 12_000))] == [
        "und",
        "und",
        "two",
    ]
    untrained = odd_results(lambda docs: identify_languages(docs, {}))
    assert {row.lang_pred for row in untrained.values()} == {"und"}
