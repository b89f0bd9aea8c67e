"""Cluster similar texts from LSH signatures without materialising every pair in a bucket.

Texts that share a bucket are candidates. Each is first compared with the bucket's *hub*, its most
central member, which resolves a group of near-duplicates in linear time. An unmatched member
(flagged as ``stray``) is not similar to the hub but may still match another member. Unmatched
members are joined to the other members in tiles of bounded size, where a bitmap filter prunes
nearly all pairs below the threshold with no false negatives. The clusters are therefore the same
as if every candidate pair had been verified.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelmart.llm.frames import with_projection_barrier
from barrelmart.llm.scratch import Store
from barrelmart.llm.union_find import find_roots
from barrelmart.workspace import broadcast_if_within_limit

SKETCH_WORDS = 32
TILE_ROWS = 1024

_SKETCH_COLUMNS = [f"bits_{i}" for i in range(SKETCH_WORDS)]


@dataclass(frozen=True)
class SimilarityCriterion:
    """Match rule that links two texts if their exact similarity is at least ``threshold``.

    ``compare`` adds a ``similarity`` column to rows with ``text_a`` and ``text_b``; it may be null
    where it is guaranteed to be below the threshold.
    ``sketches`` maps rows of ``id`` and ``text`` to ``id``, ``shingles`` (the distinct count),
    ``weight`` (the total shingle weight, each at least 1) and ``bits``, a bitmap of
    ``SKETCH_WORDS`` longs in which every distinct shingle flips one bit.
    """

    compare: Callable[[DataFrame], DataFrame]
    sketches: Callable[[DataFrame], DataFrame]
    threshold: float


@dataclass(frozen=True)
class Candidates:
    """The ``members`` and hubs of buckets with over two texts, and the initial pairs to verify."""

    members: DataFrame
    spokes: DataFrame

    def ids(self) -> DataFrame:
        """Return the ``id`` of every text that shares a bucket with another."""
        return self.spokes.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def find_candidates(signatures: DataFrame, store: Store) -> Candidates:
    """Find candidates in a materialised table of unique ``id`` and ``buckets`` (one per band)."""
    entries = signatures.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.max("id").alias("a"), F.min("id").alias("b"))
        .filter(F.col("size") > 1)
    )
    members = _assign_bucket_hubs(
        entries, shared_buckets.filter(F.col("size") > 2).drop("a", "b"), store
    )
    direct_pairs = shared_buckets.filter(F.col("size") == 2).select("a", "b")
    return Candidates(
        members, store(direct_pairs.union(members.select("id", "hub")).distinct())
    )


def cluster_similar_texts(
    candidates: Candidates,
    texts: DataFrame,
    criterion: SimilarityCriterion,
    store: Store,
) -> DataFrame:
    """Return ``id`` and ``root``, the lowest id in its cluster, for every non-root text.

    ``texts`` holds the ``id`` and ``text`` of all candidates and may contain duplicate rows.
    """
    texts = store(texts.distinct())
    edges = store(_verify_pairs(candidates.spokes, texts, criterion))
    remaining_pairs = _find_unlinked_candidates(
        candidates.members, edges, texts, criterion, store
    )
    return find_roots(
        edges.union(_verify_pairs(remaining_pairs, texts, criterion)), store
    )


def _assign_bucket_hubs(
    entries: DataFrame, large_buckets: DataFrame, store: Store
) -> DataFrame:
    """Pair non-hub members with their hub, the member with the largest sum of bucket sizes."""
    id_window = Window.partitionBy("id")
    memberships = store(
        entries.join(
            broadcast_if_within_limit(
                large_buckets, n_buckets := large_buckets.count()
            ),
            "bucket",
        ).select("id", "bucket", F.sum("size").over(id_window).alias("company"))
    )
    hubs = memberships.groupBy("bucket").agg(
        F.max(F.struct("company", "id"))["id"].alias("hub")
    )
    members = memberships.join(broadcast_if_within_limit(hubs, n_buckets), "bucket")
    return store(members.filter(F.col("id") != F.col("hub")).drop("company"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    scored_pairs = with_projection_barrier(
        criterion.compare(text_pairs).select("a", "b", "similarity")
    )
    return scored_pairs.filter(F.col("similarity") >= criterion.threshold).select(
        "a", "b"
    )


def _find_unlinked_candidates(
    members: DataFrame,
    edges: DataFrame,
    texts: DataFrame,
    criterion: SimilarityCriterion,
    store: Store,
) -> DataFrame:
    """Pair unmatched members with possible matches in their bucket, unless a hub links them."""
    hub_matches = edges.select(
        F.col("a").alias("id"), F.col("b").alias("hub"), F.col("b").alias("like")
    )
    id_window = Window.partitionBy("id")
    memberships = store(
        members.join(
            broadcast_if_within_limit(hub_matches, edges.count()), ["id", "hub"], "left"
        ).select(
            "id",
            "bucket",
            F.col("like").isNull().alias("stray"),
            F.collect_set("like").over(id_window).alias("hubs"),
            F.collect_list("bucket").over(id_window).alias("buckets"),
        )
    )
    unresolved_buckets = store(
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("n_members"), F.count_if("stray").alias("n_strays"))
        .filter((F.col("n_strays") > 0) & (F.col("n_members") > 1))
    )
    memberships = store(
        memberships.join(
            broadcast_if_within_limit(unresolved_buckets, unresolved_buckets.count()),
            "bucket",
        )
    )
    sketches = store(criterion.sketches(texts.join(memberships, "id", "semi")))
    memberships = memberships.join(_unpack_sketches(sketches), "id")

    unmatched = memberships.filter("stray").withColumn("row", _tile_id("n_strays"))
    unmatched = unmatched.withColumn("column", _explode_tile_ids("n_members"))
    bucket_members = memberships.withColumn("column", _tile_id("n_members"))
    bucket_members = bucket_members.withColumn("row", _explode_tile_ids("n_strays"))
    pairs = unmatched.alias("x").join(
        bucket_members.alias("y"), ["bucket", "row", "column"]
    )

    is_canonical_order = ~F.col("y.stray") | (F.col("x.id") < F.col("y.id"))
    is_candidate = is_canonical_order & _may_reach_threshold(criterion.threshold)
    is_first_shared_bucket = F.array_min(
        F.array_intersect("x.buckets", "y.buckets")
    ) == F.col("bucket")
    is_new = ~F.arrays_overlap("x.hubs", "y.hubs") & is_first_shared_bucket
    return store(
        pairs.filter(F.when(is_candidate, is_new)).select("x.id", "y.id").toDF("a", "b")
    )


def _unpack_sketches(sketches: DataFrame) -> DataFrame:
    """Flatten sketches into columns that need no null or overflow checks in the pair filter."""
    word_cols = (
        F.coalesce(F.col("bits")[i], F.lit(0)).alias(name)
        for i, name in enumerate(_SKETCH_COLUMNS)
    )
    size_cols = (
        F.coalesce(name, F.lit(0.0)).alias(name) for name in ("shingles", "weight")
    )
    return sketches.select("id", *size_cols, *word_cols)


def _tile_id(size: str) -> Column:
    return F.pmod(F.col("id"), F.ceil(F.col(size) / TILE_ROWS))


def _explode_tile_ids(size: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / TILE_ROWS) - 1)
    )


def _may_reach_threshold(threshold: float) -> Column:
    """Build a predicate that is false only if rows ``x`` and ``y`` cannot reach the threshold.

    Each differing bit implies at least one shingle unique to one text. If the shared shingles
    account for fractions p and q of the two weights, then neither Jaccard nor probability Jaccard
    exceeds 1 / (1/p + 1/q - 1). Solving that for the threshold gives the minimum weight that x must
    share, and hence the maximum number of shingles in which the two may differ.
    """
    x = F.col("x.weight")
    y = F.col("y.weight")
    k = 1 + 1 / threshold
    size_diff = F.col("x.shingles") - F.col("y.shingles")
    gap = k * (y - x + size_diff)
    min_overlap = (x + y - gap + F.sqrt(F.pow(x + y - gap, 2) + 4 * x * gap)) / (2 * k)
    min_distance = F.greatest(_hamming_distance(_SKETCH_COLUMNS), F.abs(size_diff))
    return min_distance <= 2 * (x - min_overlap) - size_diff + 1e-6


def _hamming_distance(columns: list[str]) -> Column:
    """Count differing bits, summing as doubles to avoid an overflow check on every addition."""
    if middle := len(columns) // 2:
        return _hamming_distance(columns[:middle]) + _hamming_distance(columns[middle:])
    return F.expr(f"double(bit_count(x.{columns[0]} ^ y.{columns[0]}))")
