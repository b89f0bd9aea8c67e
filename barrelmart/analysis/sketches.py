"""Approximate quantiles and distinct counts over the full history, using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName
from barrelmart.functions.keys import unsigned_zero
from barrelmart.models.conventions import (
    has_valid_month,
    has_coordinates,
    filter_history_years,
)
from barrelmart.models.intermediate import filed_prices
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse

STATION_SKETCHES_TABLE = "monthly_station_sketches"
PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_price_quantiles(history: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quantiles per fuel and month, since min and max only reflect entry errors."""
    quantiles = F.percentile_approx(
        "precio", list(PRICE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filed_prices(history)
        .groupBy("idproducto", "periodo")
        .agg(F.count("*").alias("n_prices"), quantiles.alias("bands"))
        .withColumns(
            {name: F.col("bands")[index] for index, name in enumerate(PRICE_QUANTILES)}
        )
        .drop("bands")
    )


def build_monthly_station_sketches(
    history: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of stations per fuel and month (up to 16 kB, about 1% error)."""
    station_hash = F.xxhash64(
        "idempresa", unsigned_zero("latitud"), unsigned_zero("longitud")
    )
    sketch = F.hll_sketch_agg(station_hash, precision_bits).alias("sketch")
    return (
        filter_history_years(history)
        .filter(has_valid_month() & has_coordinates())
        .groupBy("idproducto", "anio", "mes")
        .agg(F.count("*").alias("n_rows"), sketch)
    )


def count_stations(
    sketches: DataFrame, period_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Estimate distinct stations per fuel at each rollup level of ``period_cols``.

    The period columns can be any expressions of ``anio`` and ``mes``, such as quarters.
    """
    grouping_sets = [
        ["idproducto", *period_cols[:depth]] for depth in range(len(period_cols) + 1)
    ]
    return sketches.groupingSets(grouping_sets, "idproducto", *period_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_stations"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly price percentiles for each fuel.

    Returns the 5th, 50th and 95th percentiles per fuel and reporting month, with a rank error of
    at most 0.1%.
    """
    return compute_price_quantiles(read_table(spark, data_dir, HISTORY))


def approx_active_stations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly station sketches and estimate distinct stations per month, year and overall.

    Returns the estimates per fuel. A null ``mes`` marks a yearly total and a null ``anio`` the
    all-time total. Other periods can be computed from the ``monthly_station_sketches`` table
    without scanning the history.
    """
    sketches = build_monthly_station_sketches(read_table(spark, data_dir, HISTORY))
    stored_sketches = Warehouse(spark, warehouse_dir).replace(
        STATION_SKETCHES_TABLE, sketches
    )
    return count_stations(stored_sketches, ["anio", "mes"])
