"""Tests for PII and quasi-identifier redaction. All names, addresses and numbers are synthetic."""

import re
from random import Random

from pyspark.sql import functions as F

from barrelmart.llm.identifiers import find_identifier_spans
from barrelmart.llm.pii import sanitise
from tests.llm.texts import make_text


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def luhn_checksum(value):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1]))
        % 10
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and not luhn_checksum(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def test_identifier_spans_match_reference_rules(corpus):
    rng = Random(0)
    fragments = [
        "a@b.c",
        "4111 1111-1111 1111",
        "10.0.0.1",
        "+1 (555) 010",
        "256",
        *" .-+@_0é😀x\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(40)] * 10 + [4000]
    ]
    rows = (
        corpus(enumerate(texts))
        .select("text", find_identifier_spans(F.col("text")))
        .collect()
    )
    for text, spans in rows:
        assert [span[:3] for span in spans] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]


def test_long_character_runs_are_not_identifiers(corpus):
    texts = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + " @", "+1" + "-" * 200_000]
    spans = corpus(enumerate(texts)).select(find_identifier_spans(F.col("text")))
    assert [row[0] for row in spans.collect()] == [[]] * len(texts)


def test_quasi_identifiers_are_generalised_or_redacted(corpus):
    texts = [
        f"😀 Ask Quixley the harpist at q@example.org now. {make_text(0, 80)} QUIXLEY!",
        "The harpist Quixley, Q@example.org, unique",
        "alone 10.0.0.1@example.org here",
        "alone 10.0.0.1@example.org here",
        *(f"Ask the harbour at {make_text(i, 5)} now" for i in range(60)),
    ]
    rows = sanitise(corpus(enumerate(texts))).orderBy("doc_id").collect()
    assert [row.sanitised_text for row in rows] == [
        f"😀 Ask [TERM] the har* at [EMAIL] now. {make_text(0, 80)} [TERM]!",
        "The har* [TERM], [EMAIL], [TERM]",
        "[TERM] [EMAIL][IP] [TERM]",
        "[TERM] [EMAIL][IP] [TERM]",
        *texts[4:],
    ]
    assert rows[1].spans == [
        ("email", 21, 34),
        ("term", 4, 11),
        ("term", 12, 19),
        ("term", 36, 42),
    ]


def test_redacts_quasi_identifiers_at_any_distance_from_entity(corpus):
    filler = make_text(0, 100)
    texts = [
        f"Quixley {filler} q@example.org",
        f"q@example.org {filler} Quixley",
        f"{filler} Quixley {filler} q@example.org",
        f"Quixley {filler}",
        *(f"{filler} {i}" for i in range(100)),
    ]
    rows = sanitise(corpus(enumerate(texts))).orderBy("doc_id").collect()
    assert [row.sanitised_text for row in rows] == [
        f"[TERM] {filler} [EMAIL]",
        f"[EMAIL] {filler} [TERM]",
        f"{filler} [TERM] {filler} [EMAIL]",
        *texts[3:],
    ]


def test_redacts_quasi_identifiers_of_entity_seen_in_only_one_text(corpus):
    filler = make_text(0, 100)
    texts = [
        f"Vorn {filler} quagmire {filler} Zabrith vorn@example.org",
        *[f"Plimsk {filler} p@example.org"] * 10,
        *(f"{filler} {i}" for i in range(100)),
    ]
    rows = sanitise(corpus(enumerate(texts))).orderBy("doc_id").collect()
    assert [row.sanitised_text for row in rows] == [
        f"[TERM] {filler} quagmire {filler} [TERM] [EMAIL]",
        *[f"[TERM] {filler} [EMAIL]"] * 10,
        *texts[11:],
    ]


def test_handles_edge_case_rows(odd_results):
    def append_ip_and_sanitise(docs):
        return sanitise(
            docs.withColumn("text", F.concat("text", F.lit(" 10.0.0.1\ufeff")))
        )

    for text, row in odd_results(append_ip_and_sanitise).items():
        if text is None:
            assert (row.spans, row.sanitised_text) == ([], None)
        else:
            assert row.spans[0] == ("ip", len(text) + 1, len(text) + 9)
            assert row.sanitised_text.endswith(" [IP]\ufeff")
