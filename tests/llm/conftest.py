"""Small corpus fixtures for testing the corpus operators."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS

CLASHING_NAMES = [
    "_own",
    "_ownkey",
    "a.b",
    "id",
    "KEY",
    "position",
    "row",
    "term",
    "words",
]
RESULT_NAMES = ["copies", "fingerprint", "ids", "kept", "score", "size", "spans"]


@pytest.fixture
def corpus(frame):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: frame("doc_id long, text string", list(rows)).coalesce(2)


@pytest.fixture
def odd_docs(corpus):
    """Return null, empty, huge and duplicate rows, with column names the operators also use."""
    extra_columns = {name: F.lit("mine") for name in CLASHING_NAMES + RESULT_NAMES}
    label = F.when(F.col("doc_id") > 4, "one").when(F.col("doc_id") < 0, "two")
    return corpus(EDGE_CASE_ROWS).withColumns(
        {"lang": label, "source": label, **extra_columns}
    )


@pytest.fixture
def odd_results(odd_docs):
    """Return a helper that runs an operator on the edge-case documents.

    The helper checks that input rows and clashing columns are preserved and that empty input
    gives empty output, then returns the result rows keyed by input text.
    """

    def apply_and_check(operator):
        rows = operator(odd_docs.withColumn("given", F.col("text"))).collect()
        assert sorted(((row.doc_id, row.given) for row in rows), key=str) == sorted(
            EDGE_CASE_ROWS, key=str
        )
        assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)
        assert operator(odd_docs.limit(0)).collect() == []
        return {row.given: row for row in rows}

    return apply_and_check
