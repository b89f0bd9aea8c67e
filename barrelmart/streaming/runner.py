"""Helpers for reading file streams and writing them to warehouse tables.

Spark checkpoints which files belong to each batch and replays an unfinished batch on restart.
Every update in this package is idempotent, so a restart neither loses nor duplicates rows.
Reports can arrive months late, so no stream sets a watermark: per-report state is kept in
warehouse tables instead of the executors' state store.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from barrelmart import settings
from barrelmart.sources.schemas import HISTORY, SCHEMAS
from barrelmart.sources.warehouse import NoSuchTable, Warehouse

REPORT_INBOX = f"inbox/{HISTORY}"
_INITIAL_HISTORY_FILE = "streamed_history.json"


class HistoryReplaced(Exception):
    """Raised when the price history has been reloaded since a warehouse's streams first started."""


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits the files per batch and accepts files of any age.

    By default, Spark silently skips files over a week older than the newest one it has seen.
    """
    files_per_batch = settings.FILES_PER_BATCH.get(spark)
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_report_stream(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Stream the price history in ``data_dir``, then the Parquet files that arrive in its inbox.

    As in batch jobs, a backfilled history takes precedence over a plain extract. A stream cannot
    retract rows, so ``HistoryReplaced`` is raised after another backfill to avoid double counting.
    """
    spark = warehouse.spark
    source = Warehouse(warehouse.spark, data_dir)
    history_paths = (
        source.current(HISTORY).folders
        if source.has(HISTORY)
        else [f"{HISTORY}.parquet"]
    )
    if not all(map(source.folder.exists, history_paths)):
        raise NoSuchTable(f"no table {HISTORY} and no {HISTORY}.parquet in {data_dir}")
    if not warehouse.folder.exists(_INITIAL_HISTORY_FILE):
        warehouse.folder.create_text(_INITIAL_HISTORY_FILE, json.dumps(history_paths))
    if json.loads(warehouse.folder.read_text(_INITIAL_HISTORY_FILE)) != history_paths:
        raise HistoryReplaced(
            f"start the streams of {warehouse.folder.root} in a new warehouse"
        )
    # Unlike a plain path, a glob can match individual files as well as directories.
    path_glob = source.folder.path(f"{{{','.join([*history_paths, REPORT_INBOX])}}}")
    return file_stream_reader(spark).schema(SCHEMAS[HISTORY]).parquet(path_glob)


def stream_to_table(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    fetch: Callable[[], object] | None = None,
) -> None:
    """Call ``process_batch`` for each micro-batch not yet processed for ``table``.

    ``fetch`` lands new input in the stream's source directory. It is called before the query
    starts, and then once per trigger interval while the query is running.
    """
    spark = warehouse.spark
    interval = settings.STREAM_INTERVAL.get(spark)
    if fetch:
        fetch()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder.path(f"{table}/progress"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        if fetch and interval:
            poll_seconds = (
                spark.sql(f"SELECT INTERVAL '{interval}'").first()[0].total_seconds()
            )
            while not query.awaitTermination(max(poll_seconds, 1)):
                fetch()
        query.awaitTermination()
    finally:
        query.stop()
