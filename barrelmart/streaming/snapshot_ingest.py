"""Streaming ingestion of pump-price deliveries into a cumulative fact table.

The daily load overwrites the snapshot, losing any price that has changed since the previous day.
This stream reads the same deliveries and retains the full history. Because it upserts instead of
overwriting, a malformed line is quarantined without rejecting the whole delivery.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barrelmart.functions.csv_grammar import (
    is_header,
    record_defect,
    split_record,
    parse_typed_fields,
)
from barrelmart.models.conventions import REPORT_KEYS
from barrelmart.sources.deliveries import BAD_HEADER, NOT_DOWNLOADED, DeliveryLog, land
from barrelmart.sources.filesystem import Folder
from barrelmart.sources.schemas import DELIVERIES, SCHEMAS, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.sources.upserts import KeyedTable
from barrelmart.sources.warehouse import Warehouse
from barrelmart.streaming.runner import file_stream_reader, stream_to_table
from barrelmart.workspace import broadcast_if_small, checkpoint, run_concurrently

TABLE = "pump_price_reports"
BAD_LINES_TABLE = "quarantine_streamed_lines"

_FILE_SCHEMA = SCHEMAS[SNAPSHOT]
_TABLE_COLUMNS = """
    idempresa bigint, latitud double, longitud double, idproducto bigint, idtipohorario bigint,
    fecha_vigencia timestamp_ntz, precio double,
    first_seen timestamp_ntz, last_seen timestamp_ntz, deliveries array<bigint>"""


def inbox(warehouse: Warehouse) -> Folder:
    """Return the stream's landing directory for files or directories named ``<entrega_id>.csv``."""
    return Folder(warehouse.spark, warehouse.folder.path(f"inbox/{SNAPSHOT}"))


def land_new_deliveries(deliveries: DeliveryLog, warehouse: Warehouse) -> None:
    """Land downloaded pump-price files in the inbox without validation, skipping existing ones.

    The stream treats each line as a record so that an unclosed quote cannot corrupt subsequent
    valid lines. Embedded line feeds are therefore encoded as carriage returns.
    """
    single_line = F.replace("texto", F.lit("\n"), F.lit("\r")).alias("texto")
    landed_files = set(inbox(warehouse).names(""))
    landing_tasks = [
        partial(
            land,
            delivery,
            deliveries.lines(delivery).select(single_line),
            inbox(warehouse),
        )
        for delivery in deliveries.newest_first(SNAPSHOT)
        if f"{delivery.entrega_id}.csv" not in landed_files
        if delivery.refusal != NOT_DOWNLOADED and delivery.header is not None
    ]
    run_concurrently(warehouse.spark, landing_tasks)


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Return each line's file position and either its parsed values or a rejection ``reason``."""
    is_invalid = F.col("reason").isNotNull()
    parsed_fields = parse_typed_fields("fields", _FILE_SCHEMA)
    return (
        lines.withColumn("reason", record_defect("value", _FILE_SCHEMA))
        .withColumn("fields", F.when(~is_invalid, split_record("value")))
        .select(
            "file",
            # A task reads its file split in order, so the lowest id marks the first line.
            F.when(F.col("split_start") == 0, F.monotonically_increasing_id()).alias(
                "place"
            ),
            "reason",
            F.when(is_invalid, F.col("value")).alias("texto"),
            *[parsed_fields[name] for name in (*REPORT_KEYS, "precio")],
        )
    )


def _describe_files(records: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return each file's delivery metadata, first-line position and header validity."""
    files = records.groupBy("file").agg(
        F.min("place").alias("first_place"),
        F.min_by(is_header("texto", _FILE_SCHEMA), "place").alias("accepted"),
    )
    delivery_id = F.regexp_extract("file", r"/(-?\d+)\.csv(?:/[^/]*)?$", 1).try_cast(
        "bigint"
    )
    arrival_times = delivery_log.select("entrega_id", "recibido")
    return files.withColumn("entrega_id", delivery_id).join(
        arrival_times, "entrega_id", "left"
    )


def _aggregate_reports(records: DataFrame) -> DataFrame:
    return (
        records.dropna(subset=REPORT_KEYS)
        .groupBy(*REPORT_KEYS)
        .agg(
            F.max(F.struct("recibido", "precio"))["precio"].alias("precio"),
            F.min("recibido").alias("first_seen"),
            F.max("recibido").alias("last_seen"),
            F.collect_set("entrega_id").alias("deliveries"),
        )
    )


def _report_merge_aggs() -> list[Column]:
    """Return merge aggregates that keep delivery ids (one per weekday) as a set for idempotency."""
    return [
        F.max(F.struct("last_seen", "precio"))["precio"].alias("precio"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("deliveries"))).alias("deliveries"),
    ]


PRICE_REPORTS = KeyedTable(TABLE, REPORT_KEYS, _report_merge_aggs)


def read_reports(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, with one row per distinct report across all deliveries."""
    n_deliveries = F.size("deliveries").cast("long")
    return (
        PRICE_REPORTS.read(warehouse)
        .withColumn("n_deliveries", n_deliveries)
        .drop("deliveries")
    )


def _process_batch(
    warehouse: Warehouse, data_dir: str, lines: DataFrame, batch_id: int
) -> None:
    """Upsert valid records. Quarantine invalid records and the header of each rejected file."""
    parsed = checkpoint(_parse_and_validate_lines(lines))
    file_metadata = _describe_files(
        parsed, read_table(warehouse.spark, data_dir, DELIVERIES)
    )
    records = parsed.join(broadcast_if_small(file_metadata), "file")

    has_valid_header = F.col("accepted")
    reason = F.col("reason")
    is_first_line = F.col("place").eqNullSafe(F.col("first_place"))
    rejected = records.filter(
        F.when(is_first_line, ~has_valid_header).otherwise(
            has_valid_header & reason.isNotNull()
        )
    )
    rejection_reason = (
        F.when(is_first_line, BAD_HEADER).otherwise(reason).alias("reason")
    )
    quarantined = rejected.select("entrega_id", "file", "texto", rejection_reason)
    warehouse.put_partition(BAD_LINES_TABLE, str(batch_id), quarantined)

    updates = _aggregate_reports(records.filter(has_valid_header & reason.isNull()))
    PRICE_REPORTS.upsert(warehouse, batch_id, updates)


def ingest_landed_files(
    warehouse: Warehouse, data_dir: str, fetch: Callable[[], object] | None = None
) -> DataFrame:
    """Upsert records from new inbox files into the fact table and return the table."""
    warehouse.create_if_missing(TABLE, StructType.fromDDL(_TABLE_COLUMNS))
    lines = (
        file_stream_reader(warehouse.spark)
        .text(inbox(warehouse).path("*.csv"), lineSep="\n")
        .filter(F.col("value") != "")
        .selectExpr(
            "value",
            "_metadata.file_path file",
            "_metadata.file_block_start split_start",
        )
    )
    stream_to_table(
        lines,
        warehouse,
        TABLE,
        partial(_process_batch, warehouse, data_dir),
        fetch=fetch,
    )
    return read_reports(warehouse)


def stream_snapshot_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land new pump-price deliveries and upsert their reports into the cumulative fact table.

    Maintains and returns ``pump_price_reports``: one row per station, fuel, rate and effective
    time, with the most recently delivered price, first and last seen times, and delivery count.
    Malformed lines and the headers of rejected files go to ``quarantine_streamed_lines``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fetch = partial(land_new_deliveries, DeliveryLog(spark, data_dir), warehouse)
    return ingest_landed_files(warehouse, data_dir, fetch)
