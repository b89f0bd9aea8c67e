"""I-Match fingerprints with randomised lexicons, from built-in functions only.

After Chowdhury et al. (2002) and Kołcz, Chowdhury and Alspector (2004). Very common words say
nothing about a text and very rare ones are often slips, so only terms of middling frequency count.
An edit changes a lexicon's digest only if it touches a term of that lexicon.
"""

from collections.abc import Callable, Sequence
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart import settings
from barrelmart.llm.frames import bind, distinct_terms, text_or_empty
from barrelmart.llm.scratch import scratch_tables
from barrelmart.workspace import broadcast_if_within_limit, broadcast_if_small

# How often each further lexicon halves the full one. Thin lexicons outlast heavy edits.
HALVINGS = (1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5, 6, 6, 6, 7, 7, 7, 8, 8)

_NO_TERMS = "-"

# How many terms of a text share a row while they are looked up. A power of two.
_LANES = 8


def build_idf_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 8.5, min_docs: int = 2
) -> DataFrame:
    """The hash of every ``term`` whose ln(rows / rows with the term) lies in the band.

    A term must also occur in ``min_docs`` rows, which matters in a small corpus. The lexicon does
    not grow with the corpus: it has at most exp(max_idf) times the terms of an average text. Null
    texts and repeated rows count as rows.
    """
    terms = docs.select(F.explode(distinct_terms(text_or_empty())).alias("term"))
    counts = terms.groupBy(F.xxhash64("term").alias("term")).agg(
        F.count("*").alias("n")
    )
    in_band = F.log(docs.count() / F.col("n")).between(min_idf, max_idf) & (
        F.col("n") >= min_docs
    )
    with scratch_tables(docs.sparkSession, "lexicon") as store:
        return broadcast_if_small(store(counts.filter(in_band).select("term")))


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    halvings: Sequence[int] = HALVINGS,
    min_terms: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Replace ``text`` by ``fingerprint``: a digest per lexicon, joined by colons.

    A digest is the hash of the text's sorted, distinct terms in that lexicon, or ``-`` if it has
    none. The first stands for the full lexicon; with fewer than ``min_terms`` terms it is the hash
    of the text itself, so that unrelated scraps do not match. A null text counts as empty.

    Rows that agree in ``keys`` and text are one document and give one row. If ``docs`` is already
    partitioned by some of the keys, and the lexicon is broadcast, nothing is shuffled.
    """
    others = [
        name for name in docs.columns if name.lower() not in ("text", "fingerprint")
    ]
    groups = [f"key_{i}" for i in range(len(keys))]
    named = docs.select(
        F.xxhash64(text_or_empty()).alias("content"),
        *(F.col(key).alias(name) for key, name in zip(keys, groups)),
        F.struct(*(F.col(f"`{name}`") for name in others)).alias("row"),
        F.transform(
            distinct_terms(text_or_empty()), lambda word: F.xxhash64(word)
        ).alias("terms"),
    )
    gathered = _collect_lexicon_terms(named, lexicon, ["content", *groups])
    own, random = F.col("terms"), Random(seed)
    full = F.when(F.size(own) >= min_terms, F.xxhash64(own)).otherwise(F.col("content"))
    thinned = [bind(_sample_terms(own, n, random), _digest) for n in halvings]
    return gathered.select(
        "row.*", F.concat_ws(":", F.hex(full), *thinned).alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of equal digests among the lexicons in which either text has a term."""

    def agree(one: Column, other: Column) -> Column:
        return F.when((one != _NO_TERMS) | (other != _NO_TERMS), one == other)

    votes = F.array_compact(F.zip_with(F.split(left, ":"), F.split(right, ":"), agree))
    return bind(votes, lambda cast: F.size(F.array_remove(cast, False)) / F.size(cast))


def _collect_lexicon_terms(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Per key, its ``row`` and those of its ``terms`` that the lexicon holds, sorted.

    To put its texts together again, a task sorts all the rows that leave the join, and a row's keys
    weigh far more than a term. So terms and lexicon are dealt into lanes by hash, and a row carries
    one term per lane. A lexicon too large to broadcast gets one lane, as each would cost a shuffle.
    """
    n_terms = lexicon.count()
    n_lanes = (
        _LANES if n_terms <= settings.MAX_BROADCAST_ROWS.get(docs.sparkSession) else 1
    )
    found = [f"term_{lane}" for lane in range(n_lanes)]

    def is_in(lane: int) -> Callable[[Column], Column]:
        return lambda term: term.bitwiseAND(n_lanes - 1) == lane

    def abreast(terms: Column) -> Column:
        return F.arrays_zip(*(F.filter(terms, is_in(lane)) for lane in range(n_lanes)))

    dealt = docs.withColumn("terms", bind(F.col("terms"), abreast))
    rows = dealt.select(
        *keys, "row", F.posexplode_outer("terms").alias("position", "lanes")
    )
    for lane, name in enumerate(found):
        share = lexicon.filter(is_in(lane)(F.col("term"))).select(
            F.col("term").alias(name)
        )
        is_known = F.col("lanes")[str(lane)] == F.col(name)
        rows = rows.join(broadcast_if_within_limit(share, n_terms), is_known, "left")

    is_first = F.coalesce(F.col("position"), F.lit(0)) == 0
    return (
        rows.filter(is_first | F.coalesce(*found).isNotNull())
        .withColumn("row", F.when(is_first, F.col("row")))
        .groupBy(*keys)
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.sort_array(F.concat(*map(F.collect_list, found))).alias("terms"),
        )
    )


def _sample_terms(terms: Column, n_halvings: int, random: Random) -> Column:
    """The terms whose hash shows a random pattern in some randomly chosen bits."""
    mask = sum(1 << bit for bit in random.sample(range(63), n_halvings))
    pattern = random.getrandbits(63) & mask
    return F.filter(terms, lambda term: term.bitwiseAND(mask) == pattern)


def _digest(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.hex(F.xxhash64(terms))).otherwise(_NO_TERMS)
