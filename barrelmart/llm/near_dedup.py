"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.llm import arrays
from barrelmart.llm.frames import row_key, text_or_empty, with_lookup
from barrelmart.llm.linking import (
    SKETCH_WORDS,
    SimilarityCriterion,
    find_candidates,
    cluster_similar_texts,
)
from barrelmart.llm.prob_minhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from barrelmart.llm.scratch import Store, scratch_tables
from barrelmart.workspace import broadcast_if_within_limit, broadcast_if_small


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 5,
) -> DataFrame:
    """Cluster documents into connected components by text similarity.

    Similarity is the probability Jaccard of the lower-case word shingles, each weighted by
    1 + ln(occurrences). With the default bands, the false negative rate for a pair at the threshold
    is about three in a million. Every edge is verified exactly.

    Adds ``class_id`` (the cluster's lowest ``doc_id``), ``class_size`` (its row count), ``kept``
    (true for the document with that id) and ``n_repeats``. Rows with the same id and text count as
    one document occurring ``n_repeats`` times, and get the same result. Null ids sort last. Null,
    empty and blank texts form one cluster. Texts with fewer than ``shingle_words`` words only match
    texts with the same word sequence.
    """
    texts = docs.select(
        "doc_id",
        row_key().alias("key"),
        F.xxhash64(text_or_empty()).alias("id"),
        "text",
    )
    buckets = _lsh_buckets(F.col("text"), shingle_words, bands, band_rows)
    criterion = SimilarityCriterion(
        partial(_with_jaccard_similarity, width=shingle_words),
        partial(_build_sketches, width=shingle_words),
        threshold,
    )
    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        hashed_docs = store(texts.withColumn("buckets", buckets).drop("text"))
        candidates = find_candidates(
            store(hashed_docs.select("id", "buckets").distinct()), store
        )
        candidate_ids = broadcast_if_within_limit(
            candidates.ids(), 2 * candidates.spokes.count()
        )
        candidate_texts = texts.join(candidate_ids, "id").select(
            "id", text_or_empty().alias("text")
        )
        clusters = cluster_similar_texts(candidates, candidate_texts, criterion, store)
        members = broadcast_if_small(_find_class_members(hashed_docs, clusters, store))
    return with_lookup(docs, row_key(), members, _dedup_result)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per :func:`near_duplicates` cluster, preserving the columns of ``docs``."""
    kept_docs = near_duplicates(
        docs.select("doc_id", "text", F.struct("*").alias("row")), **options
    )
    kept_docs = kept_docs.filter("kept")
    deduplicated = kept_docs.filter(F.col("n_repeats") > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return kept_docs.filter(F.col("n_repeats") == 1).union(deduplicated).select("row.*")


def _with_jaccard_similarity(pairs: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("double")
    def compute_similarities(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts_a, texts_b in batches:
            for outer in arrays.iter_slices(texts_a):
                for inner in arrays.iter_slices(texts_b[outer]):
                    left, right = (
                        weighted_shingles(texts[outer][inner], width)
                        for texts in (texts_a, texts_b)
                    )
                    yield pa.array(probability_jaccard(left, right))

    return pairs.withColumn("similarity", compute_similarities("text_a", "text_b"))


def _lsh_buckets(text: Column, width: int, bands: int, band_rows: int) -> Column:
    @F.arrow_udf("array<long>")
    def compute_band_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slot_salts = arrays.mix64(np.arange(bands * band_rows, dtype=np.uint64))
        for texts in batches:
            for chunk in arrays.iter_slices(texts):
                signatures = compute_signatures(
                    weighted_shingles(texts[chunk], width), bands * band_rows
                )
                bucket_keys = (
                    arrays.mix64(signatures + slot_salts)
                    .reshape(-1, band_rows)
                    .sum(axis=1)
                )
                yield arrays.to_list_array(
                    np.full(len(signatures), bands), bucket_keys.view(np.int64)
                )

    return compute_band_buckets(text)


def _build_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_slices(batch["text"]):
                shingles = weighted_shingles(batch["text"][chunk], width)
                text_idx = arrays.group_ids(shingles.sizes)
                hashes = shingles.hashes.view(np.int64)
                bits = np.zeros((len(shingles.sizes), SKETCH_WORDS), np.int64)
                np.bitwise_xor.at(
                    bits, (text_idx, (hashes >> 6) % SKETCH_WORDS), 1 << (hashes & 63)
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk],
                        "shingles": shingles.sizes,
                        "weight": np.bincount(text_idx, shingles.weights),
                        "bits": arrays.to_list_array(
                            np.full(len(bits), SKETCH_WORDS), bits.ravel()
                        ),
                    }
                )

    return texts.mapInArrow(
        sketch_partition, "id long, shingles long, weight double, bits array<long>"
    )


def _find_class_members(
    hashed_docs: DataFrame, clusters: DataFrame, store: Store
) -> DataFrame:
    """Return one row per document whose cluster has at least two rows."""
    members = store(
        hashed_docs.join(
            broadcast_if_within_limit(clusters, clusters.count()), "id", "left"
        )
        .groupBy("key", "doc_id", F.coalesce("root", "id").alias("root"))
        .agg(F.count("*").alias("n_repeats"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    cluster_stats = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.sum("n_repeats").alias("size")
    )
    cluster_stats = store(cluster_stats.filter(F.col("size") > 1))
    return members.join(
        broadcast_if_within_limit(cluster_stats, cluster_stats.count()), "root"
    ).drop("root", "doc_id")


def _dedup_result(member: Column) -> Column:
    return F.struct(
        F.coalesce(member["first"]["doc_id"], F.col("doc_id")).alias("class_id"),
        F.coalesce(member["size"], F.lit(1)).alias("class_size"),
        F.coalesce(member["first"]["key"] == member["key"], F.lit(True)).alias("kept"),
        F.coalesce(member["n_repeats"], F.lit(1)).alias("n_repeats"),
    )
