"""Monthly price levels and indices per province, per operator and for a constant panel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.functions.periods import month_of
from barrelmart.functions.text import DISPLAY_BREAKS, title_case
from barrelmart.models.conventions import SERIES_KEYS, STATION_KEYS
from barrelmart.models.intermediate import (
    filed_prices,
    latest_prices,
    mean_price,
    price_rollup_aggs,
    price_total_aggs,
    station_prices,
)
from barrelmart.operators.panel import fit_period_effects
from barrelmart.operators.series import (
    year_over_year_change,
    is_last_of_series,
    with_base_index,
)
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import broadcast_if_small

PROVINCE_MONTHS_TABLE = "province_fuel_monthly"


def compute_province_monthly_prices(history: DataFrame) -> DataFrame:
    """Compute mean price, calendar YoY change and latest-month flag by province, fuel and month."""
    series_keys = ["provincia", "idproducto"]
    monthly_means = (
        filed_prices(history)
        .groupBy(*series_keys, "periodo")
        .agg(*price_total_aggs())
        .withColumn("provincia", title_case("provincia", DISPLAY_BREAKS))
        .groupBy(*series_keys, "periodo")
        .agg(*price_rollup_aggs())
        .select(*series_keys, "periodo", "n_prices", mean_price())
    )
    return monthly_means.withColumns(
        {
            "yoy_change": year_over_year_change("mean_price", "periodo", series_keys),
            "es_ultimo_periodo": is_last_of_series("periodo", series_keys),
        }
    )


def compute_operator_indices(history: DataFrame) -> DataFrame:
    """Compute operator and national price indices per fuel (operator's first month = 100)."""
    series_keys = ["idempresa", "idproducto"]
    join_keys = ["idproducto", "periodo"]
    prices = filed_prices(history)
    national_means = prices.groupBy(*join_keys).agg(
        F.avg("precio").alias("national_mean")
    )
    operator_means = (
        prices.groupBy(*series_keys, "periodo")
        .agg(F.avg("precio").alias("mean_price"))
        .join(broadcast_if_small(national_means), join_keys)
    )
    index_cols = {"price_index": "mean_price", "national_index": "national_mean"}
    base_period = F.first("periodo").over(
        Window.partitionBy(*series_keys).orderBy("periodo")
    )
    return with_base_index(operator_means, "periodo", index_cols, series_keys).select(
        *series_keys,
        "periodo",
        "mean_price",
        base_period.alias("base_period"),
        *index_cols
    )


def compute_like_for_like_index(history: DataFrame) -> DataFrame:
    """Compute a like-for-like price index per fuel using two-way fixed effects.

    A simple mean shifts when expensive or cheap stations skip a month. Fitting each month's last
    log price as a series effect plus a month effect removes this composition bias.
    """
    prices = station_prices(history).withColumn("periodo", month_of("fecha_vigencia"))
    closing_prices = latest_prices(prices, (*SERIES_KEYS, "periodo")).withColumn(
        "log_price", F.ln("precio")
    )
    unit_keys = [*STATION_KEYS, "idtipohorario"]
    return fit_period_effects(
        closing_prices, "idproducto", unit_keys, "periodo", "log_price"
    ).select(
        "idproducto",
        "periodo",
        F.col("n_units").alias("n_series"),
        (100 * F.exp("effect")).alias("price_index"),
    )


def province_fuel_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the table of monthly prices by province and fuel.

    Writes ``province_fuel_monthly`` with the mean price per reporting month, its year-over-year
    change, and a flag marking the latest month of each series.
    """
    monthly_prices = compute_province_monthly_prices(
        read_table(spark, data_dir, HISTORY)
    )
    return Warehouse(spark, warehouse_dir).replace(
        PROVINCE_MONTHS_TABLE, monthly_prices
    )


def operator_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a base-100 price index per operator and fuel, along with the national index.

    Returns one row per operator, fuel and reporting month. Both indices use the operator's first
    month as their base period, so the gap shows whether its prices have outpaced the market.
    """
    return compute_operator_indices(read_table(spark, data_dir, HISTORY))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a base-100 price index per fuel, adjusted for the mix of reporting stations.

    Returns one row per fuel and effective month. The index is null for months that are not
    connected to the fuel's first month by a chain of shared series.
    """
    return compute_like_for_like_index(read_table(spark, data_dir, HISTORY))
