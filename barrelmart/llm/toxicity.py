"""Toxicity detection by multiple-instance learning: train on document labels, score sentences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.llm import arrays
from barrelmart.llm.frames import text_or_empty, with_struct_fields
from barrelmart.llm.noisy_or import (
    LabelledBags,
    NoisyOr,
    find_features,
    fit_noisy_or,
    split_sentences,
)
from barrelmart.llm.scratch import Store, scratch_tables

_PREDICTION_SCHEMA = (
    "struct<score:double, offending:array<struct<start:long, end:long, score:double>>>"
)

# A feature's minimum document frequency, and the cap on its count within one document.
_MIN_TEXTS, _MAX_VOTES_PER_TEXT = 3, 8
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 4.0, 5.0
_EVIDENCE_OF_UNIT_PENALTY = 10.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4096,
) -> NoisyOr:
    """Fit a sentence-level model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Samples up to ``max_examples`` labelled ids by hash. Spark counts all their features and selects
    the ``max_features`` most strongly associated with toxic texts. Only those features' positions
    are collected for fitting, where features with weaker evidence are regularised more heavily.

    Null labels and ids are ignored. Identical texts are deduplicated and treated as toxic if any
    copy is labelled toxic. Without toxic examples the model flags nothing.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        examples = store(
            examples.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))
        )
        features, evidence = _select_features(examples, max_features, store)
        bags = _build_bags(examples, features)
    return fit_noisy_or(bags, features, (_EVIDENCE_OF_UNIT_PENALTY / evidence) ** 3)


def score_toxicity(
    docs: DataFrame, model: NoisyOr, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` columns.

    ``offending`` lists the sentences that individually reach the threshold, each with ``start``,
    ``end`` (code points, end exclusive) and ``score``. Scoring reads only the text, without
    truncation or a shuffle. Null texts and texts without words score 0.
    """
    scored = with_struct_fields(
        docs, _predict_toxicity(F.col("text"), model, threshold)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: NoisyOr, threshold: float = 0.3) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`score_toxicity` predicts to be toxic."""
    return docs.filter(
        _predict_toxicity(F.col("text"), model, threshold)["score"] < threshold
    )


def _predict_toxicity(text: Column, model: NoisyOr, threshold: float) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in arrays.iter_slices(texts):
                sentences = split_sentences(texts[chunk])
                scores, sentence_scores = model.probabilities(sentences)
                toxic_idx = np.flatnonzero(sentence_scores >= threshold)
                spans = pa.StructArray.from_arrays(
                    [
                        sentences.start[toxic_idx],
                        sentences.end[toxic_idx],
                        sentence_scores[toxic_idx],
                    ],
                    ["start", "end", "score"],
                )
                spans = arrays.to_list_array(
                    np.bincount(sentences.text[toxic_idx], minlength=len(scores)), spans
                )
                yield pa.StructArray.from_arrays(
                    [scores, spans], ["score", "offending"]
                )

    return toxicity(text)


def _select_features(
    examples: DataFrame, max_features: int, store: Store
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features, sorted, and their log-likelihood ratios against the base rate."""
    counts = store(
        examples.mapInArrow(
            _count_features, "feature long, texts long, n double, toxic double"
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "n", "toxic")))
        .filter(F.col("texts") >= _MIN_TEXTS)
    )
    n_total, n_toxic = (
        value or 0 for value in counts.agg(F.sum("n"), F.sum("toxic")).first()
    )
    base_rate = (n_toxic + 1) / (n_total + 2)
    n = F.col("n")
    toxic = F.col("toxic")
    non_toxic = F.col("n") - F.col("toxic")
    evidence = toxic * F.log(toxic / n / base_rate) + F.coalesce(
        non_toxic * F.log(non_toxic / n / (1 - base_rate)), F.lit(0.0)
    )
    top_features = (
        counts.filter(toxic * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * non_toxic)
        .select("feature", evidence.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency and capped total and toxic counts, per slice."""
    for batch in batches:
        for chunk in arrays.iter_slices(batch["text"], 1 << 21):
            sentences = split_sentences(batch["text"][chunk])
            features, feature_idx = np.unique(sentences.features, return_inverse=True)
            pair_keys = (
                feature_idx * sentences.n_texts
                + sentences.text[sentences.feature_sentence]
            )
            pair_keys, occurrences = np.unique(pair_keys, return_counts=True)
            feature_idx, text_idx = np.divmod(pair_keys, sentences.n_texts)
            capped_counts = np.minimum(occurrences, _MAX_VOTES_PER_TEXT)
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[text_idx]
            yield pa.record_batch(
                {
                    "feature": features,
                    "texts": np.bincount(feature_idx),
                    "n": np.bincount(feature_idx, capped_counts).astype(float),
                    "toxic": np.bincount(feature_idx, capped_counts * is_toxic).astype(
                        float
                    ),
                }
            )


def _build_bags(examples: DataFrame, features: np.ndarray) -> LabelledBags:
    def locate_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_slices(batch["text"]):
                sentences = split_sentences(batch["text"][chunk])
                sentence_idx, feature_idx = find_features(sentences, features)
                order = np.lexsort((feature_idx, sentence_idx))
                sentence_idx, text_idx = (
                    sentence_idx[order],
                    sentences.text[sentence_idx[order]],
                )
                bag_sizes = np.bincount(sentences.text, minlength=sentences.n_texts)
                n_matches = np.bincount(text_idx, minlength=sentences.n_texts)
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        "toxic": batch["toxic"][chunk],
                        "size": bag_sizes,
                        "sentence": arrays.to_list_array(
                            n_matches,
                            sentence_idx - arrays.group_offsets(bag_sizes)[text_idx],
                        ),
                        "feature": arrays.to_list_array(n_matches, feature_idx[order]),
                    }
                )

    schema = (
        "key long, toxic boolean, size long, sentence array<long>, feature array<long>"
    )
    keyed_examples = examples.withColumn("key", F.xxhash64("text"))
    bags = keyed_examples.mapInArrow(locate_features, schema).toArrow().sort_by("key")
    return LabelledBags(
        bags["toxic"].to_numpy(),
        bags["size"].to_numpy(),
        arrays.group_ids(pc.list_value_length(bags["sentence"]).to_numpy()),
        pc.list_flatten(bags["sentence"]).to_numpy(),
        pc.list_flatten(bags["feature"]).to_numpy(),
    )
