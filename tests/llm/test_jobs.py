"""Tests for the corpus jobs and the end-to-end pipeline. All toxic examples are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barrelmart.llm import jobs
from barrelmart.llm.fingerprints import fingerprint, build_idf_lexicon
from tests.llm.texts import EDGE_CASE_ROWS, make_text


@pytest.fixture
def folder(tmp_path, frame):
    """Return a helper that writes documents and (doc_id, toxic) labels to a data directory."""

    def write_inputs(docs, labels=()):
        docs.withColumn("n_chars", F.length("text")).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame("doc_id long, toxic int", list(labels)).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_produces_expected_output(spark, corpus, odd_docs, folder):
    rewrapped = make_text(101, 60).replace(". ", ".\n")
    texts = {
        i: make_text(i, 60) + " You wretch." * (i % 5 == 0) for i in range(100, 200)
    }
    texts |= {
        300: f"{make_text(102, 60)}\n{make_text(300, 30)}",
        301: make_text(103, 60),
        302: rewrapped,
    }
    docs = odd_docs.unionByName(corpus(texts.items()), allowMissingColumns=True)
    data_dir = folder(docs, [(i, int(i % 5 == 0)) for i in range(100, 200)])

    docs = jobs.read_documents(spark, data_dir)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes or name == "bpe"
        results[name] = docs.collect()

    non_toxic, line_deduped, near_deduped, mixed = (
        Counter((row.doc_id, row.text) for row in rows)
        for rows in list(results.values())[:4]
    )
    assert non_toxic == Counter(
        EDGE_CASE_ROWS + [row for row in texts.items() if "wretch" not in row[1]]
    )
    assert set(non_toxic - line_deduped) == {
        (300, texts[300]),
        (301, texts[301]),
        (None, make_text(7, 40)),
    }
    assert set(line_deduped - non_toxic) == {(300, make_text(300, 30))}
    assert all(
        row.n_chars == len(row.text) for row in results["line_dedup"] if row.text
    )
    assert {doc_id for doc_id, _ in line_deduped - near_deduped} == {2, 3, 5, 302, None}
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert len(results["bpe"]) == mixed.total() and all(
        row.round_trips for row in results["bpe"]
    )


def test_pipeline_handles_empty_corpus(spark, odd_docs, folder):
    assert corpus_pipeline.run(spark, folder(odd_docs.limit(0))).collect() == []


def test_source_weights_cycle_five_two_one_with_nulls_last(spark, frame, folder):
    sources = ["a", "B", None, "é"]
    rows = [(i, "two words", sources[i % 4]) for i in range(200)]
    data_dir = folder(frame("doc_id long, text string, source string", rows))
    totals = (
        jobs.source_mix(spark, data_dir)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert {row.source: row[1:] for row in totals.collect()} == {
        "B": (100, 200, 200),
        "a": (100, pytest.approx(400 / 3), 134),
        "é": (100, pytest.approx(200 / 3), 68),
        None: (100, 200, 200),
    }


def test_quality_and_fingerprint_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir
):
    docs = jobs.read_documents(spark, sample_dir)
    for result in (
        jobs.quality_rules(spark, sample_dir),
        fingerprint(docs, build_idf_lexicon(docs)),
    ):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
