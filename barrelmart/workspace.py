"""Helpers for scratch storage, checkpointing, broadcast hints and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart import settings

Result = TypeVar("Result")

_NARROW_ROW_BYTES = 64


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barrelmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_within_limit(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its known row count is within the limit.

    Above the limit the join shuffles, and adaptive query execution handles skewed keys.
    """
    is_small = n_rows <= settings.MAX_BROADCAST_ROWS.get(df.sparkSession)
    return F.broadcast(df) if is_small else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow lookup table, and add a broadcast hint if it is small.

    Spark cannot tell that an aggregate of a large table is small until it has shuffled the other
    side of the join. String bytes count towards the limit as an equivalent number of rows.
    """
    df = checkpoint(df)
    combined_text = F.concat_ws(
        "", *(name for name, dtype in df.dtypes if dtype == "string")
    )
    n_rows, text_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(combined_text))
    ).first()
    return broadcast_if_within_limit(
        df, n_rows + (text_bytes or 0) // _NARROW_ROW_BYTES
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    A scan that already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions in a thread pool so that small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=settings.CONCURRENT_STEPS.get(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
