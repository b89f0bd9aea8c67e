"""Jobs that run the corpus operators with standard parameters on the tables in a data directory."""

from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.llm.bpe import Tokenizer
from barrelmart.llm.flow import Source
from barrelmart.llm.identifiers import KINDS
from barrelmart.llm.language import fit_languages, identify_languages
from barrelmart.llm.language_model import fit_trigrams, score_texts
from barrelmart.llm.line_dedup import dedup_lines
from barrelmart.llm.mixing import MixPlan, apply_mix, plan_mix
from barrelmart.llm.near_dedup import near_duplicates
from barrelmart.llm.noisy_or import NoisyOr
from barrelmart.llm.pii import sanitise
from barrelmart.llm.quality import RULES, clean_lines
from barrelmart.llm.toxicity import fit_toxicity, score_toxicity
from barrelmart.workspace import broadcast_if_within_limit

CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 4, 7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` ids as held out from training. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> NoisyOr:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return fit_toxicity(docs, labels.filter(~held_out(CLASSIFIER_FOLDS)))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, capped at two epochs, cycling source weights 5, 2 and 1."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle((5, 2, 1))))

    return plan_mix(docs, assign_weights, total_share=1.5, max_epochs=2)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word, symbol, repetition and dropped-line counts and the filter result."""
    return clean_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, source size and target, and allocation in the standard mix."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    plan = plan_standard_mix(docs)
    quotas = pa.table(
        {
            "name": pa.array(plan.sizes, pa.string()),
            "source_size": pa.array(plan.sizes.values(), pa.int64()),
            "target": pa.array(map(plan.targets.get, plan.sizes), pa.float64()),
        }
    )
    quotas = broadcast_if_within_limit(spark.createDataFrame(quotas), len(quotas))
    mixed = apply_mix(docs, plan).join(
        quotas, F.col("source").eqNullSafe(F.col("name"))
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and offending sentence spans."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS),
        "score",
        "predicted",
        _format_spans(F.col("offending"), "start", "end").alias("offending"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps it."""
    classes = near_duplicates(_read_texts(spark, data_dir))
    return classes.select("doc_id", "class_id", "class_size", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on the training split."""
    docs = _read_texts(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    return score_texts(docs, fit_trigrams(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    tokenised = Tokenizer.from_file(ranks_path).round_trip(_read_texts(spark, data_dir))
    return tokenised.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids").cast("binary"), F.lit(b"[]")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without near-duplicates of earlier lines, and the removed line positions."""
    deduplicated = dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a cross-parsing model fit on the training split."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    is_held_out = held_out(CLASSIFIER_FOLDS)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all PII spans to be sanitised."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_format_spans(filter_spans(*KINDS), *fields), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), *fields).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields separated by colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
