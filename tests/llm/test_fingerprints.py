"""Tests for the mid-range IDF lexicon and the document fingerprints built from it."""

import pytest
from pyspark.sql import functions as F

from barrelmart import settings
from barrelmart.llm.fingerprints import (
    fingerprint,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.texts import EDGE_CASE_ROWS, make_text


def make_topic_words(topic_id, size=60):
    return [f"t{topic_id}x{i}" for i in range(size)]


def test_fingerprint_uses_only_terms_in_idf_range(corpus):
    docs = corpus(
        (i, " ".join(["the", f"once{i}", *make_topic_words(i % 20)]))
        for i in range(100)
    )
    lexicon = build_idf_lexicon(docs)
    terms = corpus(
        (0, term) for topic_id in range(20) for term in make_topic_words(topic_id)
    )
    assert sorted(lexicon.collect()) == sorted(
        terms.select(F.xxhash64("text")).collect()
    )

    texts = [
        " ".join(make_topic_words(1)),
        "The typo, " + "! ".join(reversed(2 * make_topic_words(1))).upper(),
        " ".join(make_topic_words(1, 58)),
        " ".join(make_topic_words(1, 30) + make_topic_words(2, 30)),
        " ".join(make_topic_words(3)),
    ]
    fingerprints = fingerprint(corpus(enumerate(texts)), lexicon).orderBy("doc_id")
    baseline = F.lit(fingerprints.first().fingerprint)
    scores = [
        row[0]
        for row in fingerprints.select(
            fingerprint_similarity(baseline, F.col("fingerprint"))
        ).collect()
    ]
    assert 1 == scores[0] == scores[1] > scores[2] > scores[3] >= scores[4] == 0


def test_handles_edge_case_rows(odd_docs):
    docs = odd_docs.withColumn("given", F.coalesce("text", F.lit("")))
    rows = fingerprint(docs, build_idf_lexicon(docs, min_idf=1)).collect()
    assert len(rows) == len(set(EDGE_CASE_ROWS))
    assert all(row["a.b"] == row.row == row.term == "mine" for row in rows)
    pairs = {(row.given, row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({digests for _, digests in pairs})
    assert dict(pairs)[make_text(7, 40)].count(":") == 19
    assert fingerprint(docs.limit(0), build_idf_lexicon(docs.limit(0))).collect() == []


def max_output_rows(plan):
    """Return the largest output row count of any node in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_maxima = [max_output_rows(children.apply(i)) for i in range(children.size())]
    return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])


@pytest.fixture
def lexicon_of(corpus):
    return lambda terms: corpus(enumerate(terms)).select(
        F.xxhash64("text").alias("term")
    )


def test_fingerprint_does_not_explode_to_one_row_per_term(
    corpus, lexicon_of, configure
):
    configure("spark.sql.adaptive.enabled", False)
    terms = make_topic_words(1, 400)
    fingerprints = fingerprint(
        corpus((i, " ".join(terms)) for i in range(20)), lexicon_of(terms)
    )
    assert len(fingerprints.collect()) == 20
    assert (
        max_output_rows(fingerprints._jdf.queryExecution().executedPlan())
        < 20 * len(terms) / 4
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_full_digest_includes_every_known_term(
    spark, corpus, lexicon_of, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.MAX_BROADCAST_ROWS.key, broadcast_limit)
    known = make_topic_words(1)
    unknown = make_topic_words(2)

    def hash_and_sort_terms(terms):
        return F.sort_array(F.transform(F.lit(terms), lambda term: F.xxhash64(term)))

    digest_inputs = {
        (1, " ".join(known + unknown)): hash_and_sort_terms(known),
        (1, " ".join(known[:9])): hash_and_sort_terms(known[:9]),
        (None, " ".join(unknown + known[:4])): hash_and_sort_terms(known[:4]),
        (2, " ".join(known[:3])): F.lit(" ".join(known[:3])),
        (3, " ".join(unknown)): F.lit(" ".join(unknown)),
        (4, ""): F.lit(""),
        (None, None): F.lit(""),
        # This row is duplicated in the input, so the terms of both copies are aggregated.
        (5, " ".join(known[:5])): hash_and_sort_terms(2 * known[:5]),
    }
    fingerprints = fingerprint(
        corpus([*digest_inputs, list(digest_inputs)[-1]]),
        lexicon_of(known),
        halvings=(),
    )
    digests = (
        spark.range(1)
        .select(*(F.hex(F.xxhash64(col)) for col in digest_inputs.values()))
        .first()
    )
    expected = [(doc_id, digest) for (doc_id, _), digest in zip(digest_inputs, digests)]
    assert sorted(map(tuple, fingerprints.collect()), key=str) == sorted(
        expected, key=str
    )


def test_lexicon_too_large_to_broadcast_is_joined_once(
    corpus, lexicon_of, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.MAX_BROADCAST_ROWS.key, 10)
    fingerprint(corpus([(1, "text")]), lexicon_of(make_topic_words(1))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Broadcast" not in plan
