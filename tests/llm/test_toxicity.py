"""Tests for learning sentence toxicity from document labels. All toxic examples are synthetic."""

import numpy as np
import pyarrow as pa

from barrelmart.llm.jobs import toxicity_scores
from barrelmart.llm.noisy_or import NoisyOr, split_sentences
from barrelmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.texts import make_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_locates_toxic_sentences(corpus, frame):
    sentences = [
        f" you wretch{'es' * (i % 3)}. " if i % 5 == 0 else " you too. "
        for i in range(200)
    ]
    docs = corpus(
        (i, make_text(i, 30) + sentence + make_text(-i - 900, 30))
        for i, sentence in enumerate(sentences)
    )
    model = fit_toxicity(
        docs, frame(LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(200)])
    )

    eval_docs = corpus(
        [
            (1, f"Él 😀 ríe. What a WRETCHED day!\n{make_text(1, 3000)}"),
            (2, make_text(2, 3000)),
        ]
    )
    toxic, clean = score_toxicity(eval_docs, model).orderBy("doc_id").collect()
    assert (toxic.predicted, clean.predicted, clean.offending) == (1, 0, [])
    assert [toxic.text[span.start : span.end] for span in toxic.offending] == [
        "What a WRETCHED day!"
    ]
    assert toxic.score >= toxic.offending[0].score
    assert [row.doc_id for row in drop_toxic(eval_docs, model).collect()] == [2]


def test_length_alone_does_not_make_a_document_toxic(corpus, frame):
    sentences = [" you wretch." if i % 5 == 0 else " you too." for i in range(200)]
    docs = corpus(
        (i, make_text(i, 60) + sentence) for i, sentence in enumerate(sentences)
    )
    model = fit_toxicity(
        docs, frame(LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(200)])
    )

    long_text = make_text(1, 200_000)
    eval_docs = corpus(
        enumerate(
            [
                "A fine day.",
                "A fine day.\n" * 20_000,
                long_text,
                long_text + sentences[0],
            ],
            1,
        )
    )
    short, repeated, *_ = score_toxicity(eval_docs, model).orderBy("doc_id").collect()
    assert repeated.score == short.score
    assert sorted(row.doc_id for row in drop_toxic(eval_docs, model).collect()) == [
        1,
        2,
        3,
    ]


def test_weak_evidence_accumulates_only_above_background_rate():
    model = NoisyOr(
        split_sentences(pa.array(["bah"])).features, np.array([6.0]), -9.0, 2e-4
    )
    texts = ["Bah.", ("Bah. " + "Fine. " * 999) * 20, ("Bah. " + "Fine. " * 99) * 200]
    (single, sparse, dense), _ = model.probabilities(split_sentences(pa.array(texts)))
    assert sparse == single < 0.3 < dense


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    predictions = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    counts = {
        (p, t): n
        for p, t, n in predictions.groupBy("predicted", "toxic").count().collect()
    }
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((0, 1), 0))
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))


def test_handles_edge_case_rows(odd_results, frame):
    labels = frame(
        LABELS_SCHEMA, [(1, 1), (2, 0), (5, 0), (5, 1), (None, 1), (9, None), (77, 1)]
    )
    rows = odd_results(lambda docs: score_toxicity(docs, fit_toxicity(docs, labels)))
    assert (rows[None].score, rows[""].score, rows[None].predicted) == (0, 0, 0)
    assert all(0 <= row.score <= 1 for row in rows.values())
