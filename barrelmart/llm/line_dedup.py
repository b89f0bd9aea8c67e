"""Removing lines that repeat across a corpus, exactly or nearly, with built-in functions only."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.llm.frames import (
    bind,
    has_word,
    row_key,
    with_projection_barrier,
    text_or_empty,
    with_lookup,
)
from barrelmart.llm.linking import (
    SKETCH_WORDS,
    SimilarityCriterion,
    find_candidates,
    cluster_similar_texts,
)
from barrelmart.llm.scratch import Store, scratch_tables
from barrelmart.llm.spans import BYTES_PER_CHAR, encode_fixed_width
from barrelmart.workspace import broadcast_if_within_limit, checkpoint

# A line is signed in blocks of this many shingles, whose hashes are sorted within a row.
_BLOCK_SHINGLES = 32
# Successive minima start this many origins apart, so that those of a band seldom coincide.
_ORIGIN_STEP = 5


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 10,
    bands: int = 16,
    band_rows: int = 4,
) -> DataFrame:
    """Keep one line of every group of similar lines: the first by ``doc_id`` and position.

    Two lines are linked if the Jaccard similarity of their sets of character shingles reaches
    ``threshold``; a line shorter than a shingle is its own only shingle. MinHash bands propose the
    pairs (by default about 99.8% of those at the threshold; fewer where a long line repeats only a
    handful of shingles), exact Jaccard verifies them, and union-find closes them into groups.

    Replaces ``text`` by the remaining lines and adds ``removed_lines``, the positions of the
    others, counted from 0. Blank lines always stay, so null and empty texts are unchanged. Null
    ids come last. Rows that agree in id and text are one document and get the same result.
    """
    numbered = F.posexplode(F.split(text_or_empty(), "\n")).alias("position", "text")
    lines = (
        with_projection_barrier(docs.select("doc_id", row_key().alias("key"), "text"))
        .select("doc_id", "key", numbered)
        .filter(has_word(F.col("text")))
        .withColumn("id", F.xxhash64("text"))
    )
    compare = partial(
        _with_jaccard_similarity, width=shingle_chars, threshold=threshold
    )
    likeness = SimilarityCriterion(
        compare, partial(_build_sketches, width=shingle_chars), threshold
    )
    with scratch_tables(docs.sparkSession, "line-dedup") as store:
        signatures = store(
            compute_line_signatures(lines, shingle_chars, bands, band_rows)
        )
        candidates = find_candidates(signatures, store)
        suspects = _find_candidate_lines(
            lines, candidates.ids(), signatures.filter("copies > 1"), store
        )
        texts = suspects.select("id", "text").dropna()
        classes = cluster_similar_texts(candidates, texts, likeness, store)
        surplus = store(_find_duplicate_positions(suspects, classes, store))
        removals = surplus.groupBy("key").agg(
            F.sort_array(F.collect_set("position")).alias("at")
        )
        removals = broadcast_if_within_limit(checkpoint(removals), surplus.count())
    return with_lookup(
        docs, row_key(), removals, lambda found: _remove_lines(found["at"])
    )


def band_layout(bands: int, band_rows: int) -> list[list[int]]:
    """Which minima make up each band.

    Minima are the costly part, so each serves two bands, and no two bands share more than one.
    Sixteen bands over 32 minima then find as many pairs as twelve separate bands over 48.
    """
    return [
        [row // 2 * bands + (band + row % 2 * row) % bands for row in range(band_rows)]
        for band in range(bands)
    ]


def _last_shingle_start(chars: Column, width: int) -> Column:
    return F.greatest(F.length(chars) - BYTES_PER_CHAR * width + 1, F.lit(1))


def _hash_shingles(line: str, width: int) -> Column:
    def hashes(chars: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(chars, width), F.lit(BYTES_PER_CHAR)
        )
        n_bytes = BYTES_PER_CHAR * width
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(chars, start, n_bytes))
        )

    return bind(encode_fixed_width(F.col(line)), hashes)


def compute_line_signatures(
    lines: DataFrame, width: int, bands: int, band_rows: int
) -> DataFrame:
    """The ``buckets`` and ``copies`` of each ``id`` and ``text``. Only minima are shuffled.

    Every shingle is hashed once. The permutations are rotations of that hash by evenly spaced
    origins, so a minimum is the first hash from its origin on, wrapping around at the end
    (one permutation hashing with rotation: Shrivastava and Li, 2014). A line of a single block has
    few different minima, so it also enters buckets of half bands, which keeps up its recall.
    """
    layout = band_layout(bands, band_rows)
    names = [f"minimum_{number}" for number in range(1 + max(map(max, layout)))]
    in_order = sorted(
        range(len(names)), key=lambda number: number * _ORIGIN_STEP % len(names)
    )
    minima = [
        _min_hash_from(2**32 * place // len(names) - 2**31).alias(names[number])
        for place, number in enumerate(in_order)
    ]
    counts = F.count("*").alias("blocks"), F.count_if(F.col("start") == 1).alias(
        "copies"
    )
    signed = _hash_blocks(lines, width).groupBy("id").agg(*counts, *minima)
    signed = signed.withColumns(
        {name: F.coalesce(name, names[0], F.lit(0)) for name in names}
    )

    def buckets(chosen: list[list[int]], first_salt: int) -> Column:
        keys = (
            [F.lit(i), *(names[n] for n in band)]
            for i, band in enumerate(chosen, first_salt)
        )
        return F.array(*(F.xxhash64(*key) for key in keys))

    halves = buckets([band[: (band_rows + 1) // 2] for band in layout[::2]], bands)
    halves = F.when(F.col("blocks") == F.col("copies"), halves).otherwise(F.array())
    return signed.select(
        "id", F.concat(buckets(layout, 0), halves).alias("buckets"), "copies"
    )


def _hash_blocks(lines: DataFrame, width: int) -> DataFrame:
    """The ``start`` and sorted ``hashes`` of each block. The last shingle fills a short one."""
    chars = F.col("chars")
    start = F.col("start")
    last = F.col("last")
    stride = _BLOCK_SHINGLES * BYTES_PER_CHAR
    shingle_bytes = width * BYTES_PER_CHAR
    blocks = (
        with_projection_barrier(
            lines.select("id", encode_fixed_width(F.col("text")).alias("chars"))
        )
        .withColumn("last", _last_shingle_start(chars, width))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last, F.lit(stride))))
        .withColumn("chars", F.substring(chars, start, stride + shingle_bytes))
        .withColumn("last", last - start + 1)
    )
    hashes = [
        F.hash(F.substring(chars, F.least(F.lit(at), last), shingle_bytes))
        for at in range(1, stride, BYTES_PER_CHAR)
    ]
    return blocks.select("id", "start", F.sort_array(F.array(*hashes)).alias("hashes"))


def _min_hash_from(origin: int) -> Column:
    """The least hash not below ``origin``, or null, by bisecting each block's sorted hashes."""

    def place(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        before = place(low, middle)
        after = place(middle + 1, high)
        return f"if(get(hashes, {middle}) >= {origin}, {before}, {after})"

    return F.expr(f"min(get(hashes, {place(0, _BLOCK_SHINGLES)}))")


def _with_jaccard_similarity(
    pairs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Exact Jaccard, or null where the size of the union alone rules out the threshold."""
    sets = pairs.withColumns(
        {"x": _hash_shingles("text_a", width), "y": _hash_shingles("text_b", width)}
    )
    sets = sets.withColumn("n_either", F.size(F.array_union("x", "y")))
    at_most = (F.size("x") + F.size("y") - F.col("n_either")) / F.col("n_either")
    jaccard = F.size(F.array_intersect("x", "y")) / F.col("n_either")
    return sets.withColumn("similarity", F.when(at_most >= threshold, jaccard))


def _build_sketches(lines: DataFrame, width: int) -> DataFrame:
    hashes = F.explode(F.array_distinct(_hash_shingles("text", width))).alias("hash")
    word = F.pmod(F.shiftright("hash", 6), F.lit(SKETCH_WORDS)).alias("word")
    flipped = F.expr("bit_xor(shiftleft(1L, int(hash & 63)))").alias("bits")
    words = (
        lines.select("id", hashes)
        .groupBy("id", word)
        .agg(F.count("*").alias("n"), flipped)
    )
    bits = [
        F.when(F.col("word") == i, F.col("bits")).otherwise(0)
        for i in range(SKETCH_WORDS)
    ]
    return words.groupBy("id").agg(
        F.sum("n").alias("shingles"),
        F.sum("n").alias("weight"),
        F.array(*map(F.bit_xor, bits)).alias("bits"),
    )


def _find_candidate_lines(
    lines: DataFrame, alike: DataFrame, copied: DataFrame, store: Store
) -> DataFrame:
    """Where the lines occur that have a candidate or a copy. Only the former keep their text."""
    listed = alike.select("id", F.lit(True).alias("alike")).union(
        copied.select("id", F.lit(False))
    )
    listed = store(listed.groupBy("id").agg(F.bool_or("alike").alias("alike")))
    found = lines.join(broadcast_if_within_limit(listed, listed.count()), "id")
    return store(found.withColumn("text", F.when(F.col("alike"), F.col("text"))))


def _find_duplicate_positions(
    lines: DataFrame, classes: DataFrame, store: Store
) -> DataFrame:
    """The document ``key`` and ``position`` of every line that is not the first of its class."""
    place = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "position"
    )
    places = lines.join(
        broadcast_if_within_limit(classes, classes.count()), "id", "left"
    ).select(F.coalesce("root", "id").alias("root"), place.alias("place"))
    firsts = store(places.groupBy("root").agg(F.min("place").alias("first")))
    later = places.join(
        broadcast_if_within_limit(firsts, firsts.count()), "root"
    ).filter("place != first")
    return later.select("place.key", "place.position")


def _remove_lines(removed: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    text = F.when(removed.isNull(), F.col("text")).otherwise(
        bind(F.split("text", "\n"), remaining)
    )
    nothing = F.array().cast("array<int>")
    return F.struct(
        text.alias("text"), F.coalesce(removed, nothing).alias("removed_lines")
    )
