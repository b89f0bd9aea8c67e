"""Full-refresh loads of the raw tables.

Each load stages a new table version and commits it only after every record passes validation, so a
rejected or interrupted load leaves the previous version readable.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barrelmart.sources.csv_files import LoadFailed, read_csv, read_csv_strictly
from barrelmart.sources.deliveries import Delivery, DeliveryLog, land
from barrelmart.sources.filesystem import Folder
from barrelmart.sources.schemas import (
    BRENT,
    COMPANY_OUTPUT,
    HISTORY,
    PROVINCE_OUTPUT,
    SCHEMAS,
    SNAPSHOT,
)
from barrelmart.sources.tables import read_newest
from barrelmart.sources.warehouse import TableVersion, Warehouse

log = logging.getLogger(__name__)


def _stage_files(
    warehouse: Warehouse, table: str, path: str, reader: Callable[..., DataFrame]
) -> TableVersion:
    """Parse, validate, count and stage CSV records. The price history is partitioned by year."""
    observation = Observation()
    partition = F.col("anio") if table == HISTORY else None
    try:
        df = reader(warehouse.spark, path, SCHEMAS[table])
        df = df.observe(observation, F.count("*").alias("rows"))
        version = warehouse.stage(table, df, partition)
    except (PySparkException, Py4JJavaError) as error:
        raise LoadFailed(f"{path} was not loaded into {table}: {error}") from error
    return replace(version, notes={"origin": path, "rows": observation.get["rows"]})


def stage_delivery(
    warehouse: Warehouse, delivery_log: DeliveryLog, delivery: Delivery
) -> TableVersion:
    """Land a valid delivery as CSV files and stage its rows without committing them.

    If the current table version was loaded from this delivery, return it without rewriting it.
    """
    table = delivery.table
    landing_folder = Folder(warehouse.spark, warehouse.folder.path(f"landing/{table}"))
    path = land(delivery, delivery_log.lines(delivery), landing_folder)
    if warehouse.has(table) and warehouse.current(table).notes.get("origin") == path:
        return warehouse.current(table)
    reader = partial(
        read_csv, multi_line=delivery_log.check_lines(delivery).has_line_breaks
    )
    return _stage_files(warehouse, table, path, reader)


def publish_load(warehouse: Warehouse, version: TableVersion) -> int:
    """Commit a staged load to the raw table, then log and return its row count."""
    warehouse.commit(version)
    row_count = version.notes["rows"]
    source_path = version.notes["origin"]
    log.info("loaded %d rows into %s from %s", row_count, version.table, source_path)
    return row_count


def load_csv(warehouse: Warehouse, table: str, path: str) -> int:
    """Replace a raw table from a CSV file or a folder of CSV files, and return the row count.

    Every record must conform to the table's schema. Files of any size are split across tasks.
    """
    return publish_load(
        warehouse, _stage_files(warehouse, table, path, read_csv_strictly)
    )


def history_control_totals(history: DataFrame) -> DataFrame:
    """Compute control totals per reporting month to reconcile a backfill with its source."""
    string_cols = [name for name, data_type in history.dtypes if data_type == "string"]
    return history.groupBy("anio", "mes").agg(
        F.count("*").alias("n_rows"),
        F.count("precio").alias("n_prices"),
        F.count_if(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()).alias(
            "n_located"
        ),
        F.sum("precio").alias("price_sum"),
        F.min("fecha_vigencia").alias("first_time"),
        F.max("fecha_vigencia").alias("last_time"),
        F.sum(F.length(F.concat_ws("", *string_cols))).alias("text_chars"),
    )


def backfill_history(warehouse: Warehouse, path: str) -> DataFrame:
    """Backfill the price history from a CSV dump and return its control totals.

    No rows are filtered and no precision is lost. The load is idempotent, so it is safe to rerun
    after an interruption or a success. It is a one-off that the weekday refresh never calls.
    """
    load_csv(warehouse, HISTORY, path)
    return history_control_totals(warehouse.read(HISTORY))


def load_latest_delivery(
    spark: SparkSession, data_dir: str, table: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace a raw table with its latest valid delivery and return the table.

    Failed downloads and rejected deliveries are logged, not raised. If no delivery is valid, the
    table is left unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    delivery_log = DeliveryLog(spark, data_dir)
    delivery = delivery_log.first_good(delivery_log.newest_first(table))
    if delivery is None:
        log.warning("%s has no good delivery and keeps its rows", table)
    else:
        publish_load(warehouse, stage_delivery(warehouse, delivery_log, delivery))
    return read_newest(warehouse, data_dir, table)


def load_pump_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the current pump prices with the latest valid delivery.

    Writes and returns ``precios_surtidor``, one row per delivered line. Empty fields become null;
    all other text is preserved as delivered.
    """
    return load_latest_delivery(spark, data_dir, SNAPSHOT, warehouse_dir)


def load_province_production(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace crude production by province with the latest valid delivery.

    Writes and returns ``produccion_petroleo``, one row per delivered line. The source's total rows
    are retained here and removed in the staging layer.
    """
    return load_latest_delivery(spark, data_dir, PROVINCE_OUTPUT, warehouse_dir)


def load_company_production(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace crude production by company with the latest valid delivery.

    Writes and returns ``produccion_petroleo_empresa``, one row per delivered line. The source
    revises past months, so the load is a full refresh rather than an append.
    """
    return load_latest_delivery(spark, data_dir, COMPANY_OUTPUT, warehouse_dir)


def load_brent_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the Brent quotes with the latest valid delivery; failed downloads do not raise.

    Writes and returns ``precio_brent``. The quote remains a string because the source uses ``.``
    for days without a quote.
    """
    return load_latest_delivery(spark, data_dir, BRENT, warehouse_dir)
