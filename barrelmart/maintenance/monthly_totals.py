"""Monthly price aggregates, maintained incrementally by batch.

The table stores mergeable partial aggregates (count, sum, min and max) per batch, so a
late-arriving report updates its month without rereading other batches. A digest of each batch's
source files is committed atomically with its rows. An interrupted run therefore cannot lose or
double-count a batch, and a batch is reprocessed when its files change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import month_of
from barrelmart.models.conventions import has_valid_price, filter_history_years
from barrelmart.models.intermediate import (
    mean_price,
    price_rollup_aggs,
    price_total_aggs,
)
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import checkpoint

TABLE = "monthly_price_totals"
_MONTH_KEYS = ("idproducto", "periodo")


def batch_totals(history: DataFrame) -> DataFrame:
    """Compute partial aggregates per fuel, month and batch. Each filing year is one batch."""
    prices = filter_history_years(history).filter(has_valid_price())
    return prices.groupBy(
        "idproducto",
        month_of("fecha_vigencia").alias("periodo"),
        F.col("anio").alias("last_batch"),
    ).agg(*price_total_aggs(), F.lit(1).cast("long").alias("n_batches"))


def batch_digests(history: DataFrame) -> dict[int, int]:
    """Compute a digest of each batch's source file paths, sizes and modification times."""
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    file_hashes = (
        filter_history_years(history)
        .select("anio", F.xxhash64(*metadata_cols).alias("file"))
        .distinct()
    )
    return dict(file_hashes.groupBy("anio").agg(F.bit_xor("file")).collect())


def applied_digests(warehouse: Warehouse) -> dict[int, int | None]:
    """Return the source file digest recorded for each applied batch."""
    metadata = warehouse.current(TABLE).notes if warehouse.has(TABLE) else {}
    return {int(batch_id): digest for batch_id, digest in metadata.items()}


def applied_batches(warehouse: Warehouse) -> list[int]:
    """Return the sorted ids of the batches already applied to the table."""
    return sorted(applied_digests(warehouse))


def apply_batch(
    warehouse: Warehouse, totals: DataFrame, batch_id: int, digest: int | None = None
) -> None:
    """Overwrite one batch's partition with its rows from :func:`batch_totals`."""
    batch_rows = totals.filter(F.col("last_batch") == batch_id)
    warehouse.put_partition(TABLE, str(batch_id), batch_rows, **{str(batch_id): digest})


def read_figures(warehouse: Warehouse) -> DataFrame:
    """Roll up all applied batches into monthly aggregates."""
    grouped = warehouse.read(TABLE).groupBy(*_MONTH_KEYS)
    return grouped.agg(
        *price_rollup_aggs(),
        F.sum("n_batches").alias("n_batches"),
        F.max("last_batch").alias("last_batch"),
    ).select(
        *_MONTH_KEYS,
        "n_prices",
        mean_price(),
        "min_price",
        "max_price",
        "n_batches",
        "last_batch",
    )


def apply_pending_batches(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Apply new or changed batches, oldest first, and return the monthly aggregates.

    The reports for all pending batches are read in a single scan.
    """
    current = batch_digests(history)
    applied = applied_digests(warehouse)
    pending = sorted(
        batch_id
        for batch_id in current | applied
        if current.get(batch_id) != applied.get(batch_id)
    )
    totals = checkpoint(batch_totals(history.filter(F.col("anio").isin(pending))))
    warehouse.create_if_missing(TABLE, totals.schema)
    for batch_id in pending:
        apply_batch(warehouse, totals, batch_id, current.get(batch_id))
    return read_figures(warehouse)


def incremental_monthly_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the monthly price aggregates, one yearly batch at a time.

    Maintains ``monthly_price_totals`` and returns one row per fuel and effective month with the
    price count, mean, min and max, plus the number of source batches and the latest one. A year is
    reprocessed if its files have changed since it was applied, so late-arriving rows are included.
    """
    return apply_pending_batches(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, HISTORY)
    )
