"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from barrelmart.workspace import scratch_folder

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Each step is materialised to shared storage, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimise skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises a DataFrame as Parquet and reads it back.

    Tables are written to a temporary directory that is deleted on exit. Checkpoint any DataFrame
    that is needed afterwards.
    """
    scratch_dir = scratch_folder(spark, purpose)
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            spark.conf.set(key, value)
        yield store
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
        fs, scratch_path = _locate(spark, scratch_dir)
        fs.delete(scratch_path, True)


@contextmanager
def scratch_files(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the URI of a temporary directory for task output, and delete it on exit."""
    scratch_dir = scratch_folder(spark, purpose)
    try:
        yield qualify_uri(spark, scratch_dir)
    finally:
        fs, scratch_path = _locate(spark, scratch_dir)
        fs.delete(scratch_path, True)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts sent to Python, unless it is already configured."""
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, "4m")


def qualify_uri(spark: SparkSession, directory: str) -> str:
    """Return a directory's fully qualified URI, for tasks that bypass Spark's readers."""
    fs, path = _locate(spark, directory)
    return fs.makeQualified(path).toUri().toASCIIString()


def _locate(spark: SparkSession, directory: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
