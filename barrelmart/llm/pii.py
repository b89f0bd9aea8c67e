"""Sanitising personal data, and the words around it that would give it away.

After Sánchez and Batet, "C-sanitized" (JASIST 2016). Masking an entity c is in vain if a term t
that stays occurs almost only beside c. Of the information IC(c) = -log p(c) that c carries, t
discloses PMI(c; t) = log p(c | t) - log p(c). All probabilities are shares of the corpus's rows.
Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.llm.frames import (
    TERM_CHAR,
    distinct_terms,
    row_key,
    text_or_empty,
    with_lookup,
)
from barrelmart.llm.identifiers import find_identifier_spans, normalise_identifier
from barrelmart.llm.scratch import Store, scratch_tables
from barrelmart.llm.spans import find_match_spans, replace_spans
from barrelmart.workspace import broadcast_if_within_limit, checkpoint


@dataclass(frozen=True)
class DisclosureRules:
    """When a term gives an entity away.

    The two co-occur in every text that has both, however far apart, and the term must disclose
    ``max_share`` or more of the entity's information. It is then cut to its first ``stem_chars``
    characters if that stem is too common to disclose as much, and removed otherwise.

    Every rare word has to stand in some text, so the count of a pair that only one text attests
    is smoothed: its first row counts half as much for every ``half_chars`` characters between the
    two, and each further copy counts in full. With infinite ``half_chars`` nothing is smoothed.
    """

    max_share: float = 0.9
    half_chars: float = 40.0
    stem_chars: int = 3


def sanitise(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Add ``spans`` of personal data and ``sanitised_text``, in which they are replaced.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. The protected
    entities are the identifiers (``email``, ``ip``, ``card``, ``phone``), which are always masked.
    In a text that mentions one, every occurrence of a term that reveals it and lies outside the
    identifiers follows with kind ``term``. Texts without identifiers are left alone.

    A null text has no spans and stays null. Repeated rows get the same result; they count towards
    the probabilities, but not as different texts.
    """
    with scratch_tables(docs.sparkSession, "sanitise") as store:
        holders = store(_with_identifiers(docs))
        edits = _find_revealing_terms(docs, holders, rules, store)
        done = holders.join(edits, "key", "left").select(
            "key", _all_spans().alias("spans")
        )
        done = checkpoint(done)
    n_spans = done.agg(F.sum(F.size("spans"))).first()[0] or 0
    return with_lookup(
        docs, row_key(), broadcast_if_within_limit(done, n_spans), _sanitise_text
    )


def _with_identifiers(docs: DataFrame) -> DataFrame:
    """Each different document that has identifiers, with the number of its rows."""
    if_any = F.filter(
        F.array(find_identifier_spans(text_or_empty())), lambda spans: F.size(spans) > 0
    )
    found = docs.select(
        row_key().alias("key"), "text", F.explode(if_any).alias("spans")
    )
    return found.groupBy("key", "text", "spans").agg(F.count("*").alias("rows"))


def _extract_entity_mentions(holders: DataFrame, store: Store) -> DataFrame:
    """A row per document and ``entity``, with its ``mentions`` and its rows in all, ``n_entity``.

    Entities that occur in exactly the same documents have the same counts and are judged as one,
    so a list of addresses does not pair each of them with each of its words.
    """
    spans = holders.select(
        "key",
        "rows",
        F.xxhash64("text").alias("content"),
        F.explode("spans").alias("span"),
    )
    found = store(
        spans.groupBy(
            "key",
            "rows",
            "content",
            normalise_identifier(F.col("span")).alias("identity"),
        ).agg(F.collect_list(F.struct("span.start", "span.end")).alias("mentions"))
    )
    entities = found.groupBy("identity").agg(
        F.bit_xor("key").alias("entity"), F.sum("rows").alias("n_entity")
    )
    return (
        found.join(store(entities), "identity")
        .groupBy("key", "rows", "content", "entity", "n_entity")
        .agg(F.flatten(F.collect_list("mentions")).alias("mentions"))
    )


def _extract_term_occurrences(holders: DataFrame) -> DataFrame:
    """A row per document and ``term``, with all its ``places`` there."""
    found = holders.select(
        "key", F.inline(find_match_spans(F.col("text"), F.lit(f"{TERM_CHAR}+")))
    )
    return found.groupBy("key", F.lower("value").alias("term")).agg(
        F.collect_list(F.struct("start", "end")).alias("places")
    )


def _min_span_distance(places: Column, mentions: Column) -> Column:
    """The fewest characters between any place and any mention, and 0 if two overlap."""

    def nearest(place: Column) -> Column:
        def between(own: Column) -> Column:
            return F.greatest(
                own["start"] - place["end"], place["start"] - own["end"], F.lit(0)
            )

        return F.array_min(F.transform(mentions, between))

    return F.array_min(F.transform(places, nearest))


def _find_revealing_terms(
    docs: DataFrame, holders: DataFrame, rules: DisclosureRules, store: Store
) -> DataFrame:
    """Per document ``key``, ``edits``: the spans of revealing terms, with a safe stem or null."""
    n_docs = docs.count()
    terms = store(
        docs.select(F.explode(distinct_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    ).withColumn("stem", F.substring("term", 1, rules.stem_chars))
    # A stem occurs at least as often as its commonest term, which bounds what it can disclose.
    stems = terms.groupBy("stem").agg(F.max("n_term").alias("n_stem"))

    information = F.log(n_docs / F.col("n_entity"))
    disclosed = information + F.log(F.col("n_both") / F.col("n_term"))
    allowed = rules.max_share * information
    # Rules out terms too common to disclose enough even if they stood in all the entity's rows.
    may_reveal = information + F.log(F.col("n_entity") / F.col("n_term")) >= allowed
    counted = store(
        store(_extract_term_occurrences(holders)).join(terms.drop("stem"), "term")
    )
    sightings = store(
        store(_extract_entity_mentions(holders, store))
        .join(counted, "key")
        .filter((information > 0) & may_reveal)
        .withColumn("gap", _min_span_distance(F.col("places"), F.col("mentions")))
        .drop("mentions")
    )
    in_one_text = F.min("content") == F.max("content")
    first_row = F.when(
        in_one_text, F.pow(0.5, F.min("gap") / rules.half_chars)
    ).otherwise(1)
    pairs = sightings.groupBy("entity", "term", "n_entity", "n_term").agg(
        (F.sum("rows") - 1 + first_row).alias("n_both")
    )
    stem = F.substring("term", 1, rules.stem_chars)
    stem_is_safe = (F.col("stem") != F.col("term")) & (
        F.log(n_docs / F.col("n_stem")) < allowed
    )
    revealing = store(
        pairs.filter(disclosed >= allowed)
        .withColumn("stem", stem)
        .join(stems, "stem")
        .select("entity", "term", stem_is_safe.alias("safe"))
    )
    edit = F.struct(F.lit("term").alias("kind"), "start", "end", "stem")
    return (
        sightings.join(revealing, ["entity", "term"])
        .groupBy("key", "term")
        .agg(
            F.when(F.bool_and("safe"), stem).alias("stem"),
            F.first("places").alias("places"),
        )
        .select("key", "stem", F.inline("places"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )


def _all_spans() -> Column:
    """The identifiers and then the revealing terms, each with the ``stem`` that may stay."""
    identifiers = F.col("spans")
    edits = F.col("edits")

    def described(span: Column) -> Column:
        return span.dropFields("value").withField("stem", F.lit(None).cast("string"))

    def is_free(term: Column) -> Column:
        return ~F.exists(
            identifiers,
            lambda own: (own["start"] < term["end"]) & (term["start"] < own["end"]),
        )

    masked = F.transform(identifiers, described)
    terms = F.filter(edits, is_free)
    return F.when(edits.isNull(), masked).otherwise(F.concat(masked, terms))


def _sanitise_text(found: Column) -> Column:
    def substitute(span: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.coalesce(F.concat(span["stem"], F.lit("*")), mask)

    spans, text = found["spans"], F.col("text")
    listed = F.coalesce(
        F.transform(spans, lambda span: span.dropFields("stem")), F.array()
    )
    replaced = F.when(spans.isNull(), text).otherwise(
        replace_spans(text, spans, substitute)
    )
    return F.struct(listed.alias("spans"), replaced.alias("sanitised_text"))
