"""Streaming upserts of station reports into the current prices table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.conventions import SERIES_KEYS
from barrelmart.models.intermediate import station_prices
from barrelmart.sources.upserts import KeyedTable
from barrelmart.sources.warehouse import Warehouse
from barrelmart.streaming.runner import read_report_stream, stream_to_table

TABLE = "current_prices"


def _current_price_merge_aggs() -> list[Column]:
    latest = F.max(F.struct("fecha_vigencia", "precio"))
    return [
        latest["fecha_vigencia"].alias("fecha_vigencia"),
        latest["precio"].alias("precio"),
        F.min("first_time").alias("first_time"),
    ]


CURRENT_PRICES = KeyedTable(TABLE, SERIES_KEYS, _current_price_merge_aggs)


def _aggregate_current_prices(prices: DataFrame) -> DataFrame:
    with_first_time = prices.withColumn("first_time", F.col("fecha_vigencia"))
    return with_first_time.groupBy(*SERIES_KEYS).agg(*_current_price_merge_aggs())


def maintain_current_prices(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a report stream into one row per series. Late data never overwrites a newer price."""
    prices = station_prices(reports)
    warehouse.create_if_missing(TABLE, _aggregate_current_prices(prices).schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        CURRENT_PRICES.upsert(warehouse, batch_id, _aggregate_current_prices(batch))

    stream_to_table(prices, warehouse, TABLE, upsert_batch)
    return CURRENT_PRICES.read(warehouse)


def stream_current_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the current prices table from new reports.

    Maintains and returns ``current_prices``: per station, fuel and rate, the latest effective time,
    the highest price at that time, and the time of the first report. A series never expires.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return maintain_current_prices(read_report_stream(data_dir, warehouse), warehouse)
