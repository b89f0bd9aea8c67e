"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage takes the Spark
session, the previous stage's output and the data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.llm.bpe import Tokenizer
from barrelmart.llm.frames import has_word
from barrelmart.llm.jobs import read_documents, plan_standard_mix, train_toxicity_model
from barrelmart.llm.line_dedup import dedup_lines
from barrelmart.llm.mixing import build_mixed_corpus
from barrelmart.llm.near_dedup import drop_near_duplicates
from barrelmart.llm.scratch import limit_arrow_batches
from barrelmart.llm.toxicity import drop_toxic
from barrelmart.session import build_session
from barrelmart.workspace import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts, duplicate rows and extra columns are preserved.
    """
    limit_arrow_batches(spark)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified texts. Null and blank texts pass through unchanged.
    """
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    text = F.col("text")
    is_unchanged = F.size("removed_lines") == 0
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return deduplicated.select(
        F.inline(F.when(is_unchanged | has_word(text), F.array(row)))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id from each cluster of exact or near-duplicate documents.

    Duplicate rows collapse to one. Null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mix.

    A null source is treated as a separate source, and a null text has a word count of zero.
    """
    return build_mixed_corpus(docs, plan_standard_mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, token count and a round-trip flag.

    A null text is treated as empty and has no tokens.
    """
    limit_arrow_batches(spark)
    encoded = Tokenizer.from_file().round_trip(docs.select("doc_id", "text"))
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("ids").cast("long")
    return encoded.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), is_lossless.alias("round_trips")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the token ids."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded corpus")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
