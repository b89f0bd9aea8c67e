"""Alerts for reports that more than double or halve a price, usually due to data entry errors.

Each report is compared with its predecessor in event time, not arrival order. In-order data only
needs the latest report per series. A late report can also raise or retract an alert on its
successor, so adjacent reports are read from the archive, which is partitioned by year and station
bucket. A batch writes comparison results only for its own reports and their successors.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.conventions import (
    REPORT_KEYS,
    SERIES_KEYS,
    STATION_KEYS,
    effective_year,
)
from barrelmart.models.intermediate import station_prices
from barrelmart.operators.ordered import (
    detect_skewed_groups,
    deduplicate_by_key_and_time,
    scan_in_order,
    apply_with_skew_split,
)
from barrelmart.sources.partitions import repartition_for_write, rows_per_partition
from barrelmart.sources.upserts import KeyedTable
from barrelmart.sources.warehouse import Warehouse
from barrelmart.streaming.runner import read_report_stream, stream_to_table
from barrelmart.workspace import broadcast_if_small, checkpoint

TABLE = "price_jump_alerts"
ARCHIVE_TABLE = "price_jump_archive"
# Station hash buckets per year. Must not change once an archive has been written.
ARCHIVE_BUCKETS = 8
JUMP_FACTOR = 2.0

_COMPARISON_COLUMNS = ("precio", "previous_time", "previous_price")


def _comparison_merge_aggs() -> list[Column]:
    latest = F.max(F.struct("batch", *_COMPARISON_COLUMNS))
    return [latest[name].alias(name) for name in (*_COMPARISON_COLUMNS, "batch")]


def _series_merge_aggs() -> list[Column]:
    latest = F.max(F.struct("fecha_vigencia", "precio"))
    years = F.array_distinct(F.flatten(F.collect_set("years"))).alias("years")
    return [*(latest[name].alias(name) for name in ("fecha_vigencia", "precio")), years]


# An alert is retracted when a later batch upserts a non-jump comparison for the same report.
COMPARISONS = KeyedTable(TABLE, REPORT_KEYS, _comparison_merge_aggs)
# Per-series state: the latest report and the years that have reports.
KNOWN_SERIES = KeyedTable("price_jump_series", SERIES_KEYS, _series_merge_aggs)


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the active alerts with their price ratios."""
    ratio = F.col("precio") / F.col("previous_price")
    return (
        COMPARISONS.read(warehouse)
        .filter(_is_jump())
        .drop("batch")
        .withColumn("ratio", ratio)
    )


def _is_jump() -> Column:
    price = F.col("precio")
    previous_price = F.col("previous_price")
    return (price > previous_price * JUMP_FACTOR) | (
        price < previous_price / JUMP_FACTOR
    )


def _archive_partition(year: Column) -> Column:
    return year * ARCHIVE_BUCKETS + F.pmod(
        F.xxhash64(*STATION_KEYS), F.lit(ARCHIVE_BUCKETS)
    )


def _summarise_series(prices: DataFrame) -> DataFrame:
    with_years = prices.withColumn("years", F.array(effective_year()))
    return with_years.groupBy(*SERIES_KEYS).agg(
        *_series_merge_aggs(), F.min("fecha_vigencia").alias("earliest")
    )


def _tag_prices(prices: DataFrame, *, is_new: bool) -> DataFrame:
    return prices.select(
        *REPORT_KEYS, F.struct("precio", F.lit(is_new).alias("is_new")).alias("offer")
    )


def _changed_comparisons(offers: DataFrame, *, split: bool) -> DataFrame:
    """Pair each report with its predecessor, keeping pairs in which either report is new."""
    lagged = scan_in_order(
        deduplicate_by_key_and_time(
            offers, SERIES_KEYS, "fecha_vigencia", "offer", highest=True, split=split
        ),
        SERIES_KEYS,
        ["fecha_vigencia"],
        split=split,
        previous={"previous_time": "fecha_vigencia", "previous": "offer"},
    )
    changed = lagged.filter(F.col("offer.is_new") | F.col("previous.is_new"))
    flattened = changed.select(
        *REPORT_KEYS, "offer.precio", "previous_time", "previous.precio"
    )
    return flattened.toDF(*REPORT_KEYS, *_COMPARISON_COLUMNS)


def _read_archive_for_late_reports(
    warehouse: Warehouse, late_series: DataFrame
) -> DataFrame:
    """Read archived reports for series with late data, from the last prior year with data onwards."""
    prior_years = F.filter("years", lambda year: year < F.year("earliest"))
    start_year = F.coalesce(F.array_max(prior_years), F.year("earliest"))
    series_years = late_series.withColumn("year", F.explode("years")).filter(
        F.col("year") >= start_year
    )
    partitions = rows_per_partition(series_years, _archive_partition(F.col("year")))
    late_keys = broadcast_if_small(late_series.select(*SERIES_KEYS))
    return warehouse.read(ARCHIVE_TABLE, partitions).join(
        late_keys, list(SERIES_KEYS), "left_semi"
    )


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    batch_series = checkpoint(_summarise_series(batch))
    state = checkpoint(
        KNOWN_SERIES.read(
            warehouse, broadcast_if_small(batch_series.select(*SERIES_KEYS))
        )
    )
    is_late = F.col("earliest") <= F.col("fecha_vigencia")
    late_series = state.join(
        batch_series.select(*SERIES_KEYS, "earliest"), list(SERIES_KEYS)
    ).filter(is_late)
    existing = state.drop("years").unionByName(
        _read_archive_for_late_reports(warehouse, late_series)
    )

    prices = _tag_prices(batch, is_new=True).unionByName(
        _tag_prices(existing, is_new=False)
    )
    comparisons = apply_with_skew_split(
        _changed_comparisons, prices, detect_skewed_groups(prices, STATION_KEYS)
    )
    processed_until = broadcast_if_small(
        late_series.select(*SERIES_KEYS, F.col("fecha_vigencia").alias("until"))
    )
    updates = (
        comparisons.join(processed_until, list(SERIES_KEYS), "left")
        .filter(_is_jump() | (F.col("fecha_vigencia") <= F.col("until")))
        .select(
            *REPORT_KEYS,
            *_COMPARISON_COLUMNS,
            F.lit(batch_id).cast("long").alias("batch")
        )
    )

    if warehouse.current(ARCHIVE_TABLE).notes.get("batch") != batch_id:
        partition = _archive_partition(effective_year())
        warehouse.append(
            ARCHIVE_TABLE,
            repartition_for_write(batch, partition),
            partition,
            batch=batch_id,
        )
    COMPARISONS.upsert(warehouse, batch_id, updates)
    KNOWN_SERIES.upsert(warehouse, batch_id, batch_series.drop("earliest"))


def maintain_jump_alerts(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain the alerts table from a stream of reports that may arrive out of order."""
    prices = station_prices(reports)
    comparisons = _changed_comparisons(_tag_prices(prices, is_new=True), split=False)
    warehouse.create_if_missing(ARCHIVE_TABLE, prices.schema)
    warehouse.create_if_missing(
        KNOWN_SERIES.name, _summarise_series(prices).drop("earliest").schema
    )
    warehouse.create_if_missing(
        TABLE, comparisons.withColumn("batch", F.lit(0).cast("long")).schema
    )
    stream_to_table(prices, warehouse, TABLE, partial(_process_batch, warehouse))
    return read_alerts(warehouse)


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the price jump alerts from new reports.

    Maintains and returns ``price_jump_alerts``: each report above twice or below half the previous
    price in its series, with the previous report and the ratio. A late report may retract an alert.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return maintain_jump_alerts(read_report_stream(data_dir, warehouse), warehouse)
