"""Streaming daily price aggregates per province, computed from deduplicated reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import day_of
from barrelmart.models.conventions import (
    REPORT_KEYS,
    has_valid_price,
    filter_history_years,
)
from barrelmart.models.intermediate import with_jurisdiction
from barrelmart.sources.partitions import repartition_for_write, rows_per_partition
from barrelmart.sources.schemas import JURISDICTIONS
from barrelmart.sources.tables import read_table
from barrelmart.sources.upserts import KeyedTable
from barrelmart.sources.warehouse import Warehouse
from barrelmart.streaming.runner import read_report_stream, stream_to_table
from barrelmart.workspace import broadcast_if_within_limit, checkpoint

TABLE = "daily_province_prices"
SEEN_TABLE = "daily_province_reports"

_DAILY_KEYS = ("fecha", "jurisdiccion_id", "idproducto")
_STAT_COLUMNS = ("n_reports", "mean_price", "min_price", "max_price")


def _stats_merge_aggs() -> list[Column]:
    """Select the latest stats by highest report count, since a day's count never decreases."""
    return [F.max(F.struct(*_STAT_COLUMNS))[name].alias(name) for name in _STAT_COLUMNS]


DAILY_PRICES = KeyedTable(TABLE, _DAILY_KEYS, _stats_merge_aggs)


def compute_daily_stats(reports: DataFrame) -> DataFrame:
    """Compute count and mean/min/max price of deduplicated reports per day, province and fuel."""
    return reports.groupBy(*_DAILY_KEYS).agg(
        F.count("*").alias("n_reports"),
        F.avg("precio").alias("mean_price"),
        F.min("precio").alias("min_price"),
        F.max("precio").alias("max_price"),
    )


def _distinct_reports(prices: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    enriched = with_jurisdiction(prices, jurisdictions).select(
        *REPORT_KEYS, "precio", "jurisdiccion_id"
    )
    with_date = enriched.withColumn("fecha", day_of("fecha_vigencia"))
    # Unlike distinct(), groupBy pins the key order, which affects floating-point rounding of means.
    return with_date.groupBy(*with_date.columns).agg({})


def _year_month(time_col: str) -> Column:
    return F.year(time_col) * 100 + F.month(time_col)


def _process_batch(
    warehouse: Warehouse, jurisdictions: DataFrame, batch: DataFrame, batch_id: int
) -> None:
    """Append new reports, then recompute the stats for the days affected by the batch.

    Duplicates share an effective date, so deduplication only checks those days and reads only
    the monthly partitions that contain them.
    """
    day = day_of("fecha_vigencia")
    month = _year_month("fecha")
    affected_days = checkpoint(batch.select(day.alias("fecha")).distinct())
    days_per_month = rows_per_partition(affected_days, month)
    affected_days = broadcast_if_within_limit(
        affected_days, sum(days_per_month.values())
    )

    def read_affected_reports() -> DataFrame:
        seen = warehouse.read(SEEN_TABLE, days_per_month)
        return seen.join(affected_days, "fecha", "left_semi").select(*seen.columns)

    # Use an anti join: the reports are already distinct, so subtract() would add a needless shuffle.
    reports = _distinct_reports(batch, jurisdictions).drop("fecha")
    existing = read_affected_reports()
    is_duplicate = [
        reports[name].eqNullSafe(existing[name]) for name in reports.columns
    ]
    unseen = repartition_for_write(
        reports.join(existing, is_duplicate, "left_anti"), _year_month("fecha_vigencia")
    )
    warehouse.append(SEEN_TABLE, unseen.withColumn("fecha", day), month)
    DAILY_PRICES.upsert(
        warehouse, batch_id, compute_daily_stats(read_affected_reports())
    )


def maintain_daily_prices(
    reports: DataFrame, jurisdictions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain daily stats from a report stream, handling arbitrarily late data and duplicates."""
    prices = (
        filter_history_years(reports)
        .filter(has_valid_price())
        .select(*REPORT_KEYS, "precio", "provincia")
    )
    deduplicated = _distinct_reports(prices, jurisdictions)
    warehouse.create_if_missing(SEEN_TABLE, deduplicated.schema)
    warehouse.create_if_missing(TABLE, compute_daily_stats(deduplicated).schema)
    stream_to_table(
        prices, warehouse, TABLE, partial(_process_batch, warehouse, jurisdictions)
    )
    return DAILY_PRICES.read(warehouse)


def stream_daily_province_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily prices per province from new reports.

    Maintains and returns ``daily_province_prices``: the count and mean/min/max price of distinct
    reports per effective date, catalogue province and fuel. Unknown provinces share a null id.
    """
    jurisdictions = read_table(spark, data_dir, JURISDICTIONS)
    warehouse = Warehouse(spark, warehouse_dir)
    return maintain_daily_prices(
        read_report_stream(data_dir, warehouse), jurisdictions, warehouse
    )
