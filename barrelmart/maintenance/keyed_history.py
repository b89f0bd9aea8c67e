"""Keep the backfilled price history current by upserting each snapshot into it.

A snapshot contains prices with any effective date, so an in-place merge would rewrite nearly the
whole history. The table uses merge-on-read instead: the base history is immutable, snapshots are
upserted into a small overlay, and the two are combined at read time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.numbers import is_finite
from barrelmart.models.conventions import (
    REPORT_KEYS,
    effective_year,
    has_coordinates,
    filter_history_years,
)
from barrelmart.operators.joins import bloom_full_outer_join
from barrelmart.sources.schemas import HISTORY, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.sources.upserts import KeyedTable
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import broadcast_if_within_limit, checkpoint

TABLE = "keyed_price_history"

# Target number of reports for each task to deduplicate and write, sized to fit in memory.
REPORTS_PER_TASK = 500_000


def _price_merge_aggs() -> list[Column]:
    return [F.max_by("precio", "merge").alias("precio"), F.max("merge").alias("merge")]


OVERLAY = KeyedTable("keyed_price_overlay", REPORT_KEYS, _price_merge_aggs)


def _filter_valid_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(has_coordinates() & is_finite("precio"))


def _deduplicate_prices(valid_prices: DataFrame) -> DataFrame:
    """Deduplicate by report key, keeping the highest price."""
    return valid_prices.groupBy(*REPORT_KEYS).agg(F.max("precio").alias("precio"))


def _repartition_by_time(prices: DataFrame) -> DataFrame:
    """Range-partition in one shuffle to co-locate each report's rows and limit the years per task.

    The partition key excludes coordinates, because Spark reshuffles rows partitioned by a double.
    """
    n_partitions = prices.count() // REPORTS_PER_TASK + 1
    return prices.repartitionByRange(
        n_partitions, "fecha_vigencia", "idempresa", "idproducto", "idtipohorario"
    )


def store_history(warehouse: Warehouse, history: DataFrame) -> None:
    """Initialise the table from the raw history: one row per report, partitioned by year."""
    reports = _deduplicate_prices(
        _repartition_by_time(_filter_valid_prices(filter_history_years(history)))
    )
    warehouse.create_if_missing(
        OVERLAY.name, reports.withColumn("merge", F.lit(0)).schema
    )
    warehouse.replace(TABLE, reports, effective_year())


def merge_snapshot(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Upsert a snapshot into the overlay, writing only new or changed prices and never deleting."""
    incoming = checkpoint(_deduplicate_prices(_filter_valid_prices(snapshot)))
    existing = OVERLAY.read(
        warehouse, broadcast_if_within_limit(incoming, incoming.count())
    )
    changes = checkpoint(incoming.join(existing, incoming.columns, "left_anti"))
    if not changes.isEmpty():
        batch_id = warehouse.current(OVERLAY.name).notes.get("batch", 0) + 1
        OVERLAY.upsert(
            warehouse, batch_id, changes.withColumn("merge", F.lit(batch_id))
        )


def read_merged(warehouse: Warehouse) -> DataFrame:
    """Read the history merged with all snapshots. Most rows not in the overlay skip the shuffle."""
    history = warehouse.read(TABLE).withColumnRenamed("precio", "history_price")
    joined = bloom_full_outer_join(
        history, OVERLAY.read(warehouse).drop("merge"), REPORT_KEYS
    )

    overlay_price = F.col("precio")
    history_price = F.col("history_price")
    outcome = (
        F.when(overlay_price.isNull(), "kept")
        .when(history_price.isNull(), "inserted")
        .when(overlay_price == history_price, "confirmed")
        .otherwise("updated")
    )
    price = F.coalesce(overlay_price, history_price).alias("precio")
    return joined.select(*REPORT_KEYS, price, history_price, outcome.alias("outcome"))


def merge_snapshot_into_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the current prices into the history table, creating it on the first run.

    The history is loaded only once and would otherwise end at its backfill date. Writes and returns
    ``keyed_price_history``: one row per station, fuel, rate and effective time. ``outcome`` records
    whether snapshots inserted, updated or confirmed the row, or left it untouched (``kept``).
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(TABLE):
        store_history(warehouse, read_table(spark, data_dir, HISTORY))
    merge_snapshot(warehouse, read_table(spark, data_dir, SNAPSHOT))
    return read_merged(warehouse)
