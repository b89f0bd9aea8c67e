"""Freshness checks for the raw tables and the prices in the current snapshot."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.functions.periods import day_of, month_number, try_parse_period
from barrelmart.models import staging
from barrelmart.models.conventions import filter_history_years
from barrelmart.models.intermediate import (
    dashboard_prices,
    mean_price,
    price_rollup_aggs,
    price_total_aggs,
)
from barrelmart.operators.series import latest_period
from barrelmart.sources.deliveries import was_downloaded
from barrelmart.sources.schemas import (
    BRENT,
    COMPANY_OUTPUT,
    DELIVERIES,
    HISTORY,
    PROVINCE_OUTPUT,
    SNAPSHOT,
)
from barrelmart.sources.tables import read_table

AGEING_FROM_MONTHS = 2
STALE_FROM_MONTHS = 12


def check_freshness(
    read_raw: Callable[[str], DataFrame], deliveries: DataFrame
) -> DataFrame:
    """Return the latest valid date, lag in days and failed download count for each raw table.

    Lag is measured from the latest download rather than today, so the report is reproducible.
    """
    time_col_by_source = {
        PROVINCE_OUTPUT: (read_raw(PROVINCE_OUTPUT), try_parse_period("indice_tiempo")),
        COMPANY_OUTPUT: (read_raw(COMPANY_OUTPUT), try_parse_period("indice_tiempo")),
        SNAPSHOT: (read_raw(SNAPSHOT), "fecha_vigencia"),
        HISTORY: (filter_history_years(read_raw(HISTORY)), "fecha_vigencia"),
        BRENT: (staging.brent_quotes(read_raw(BRENT)), "fecha"),
    }
    latest_dates = [
        df.agg(
            F.lit(source).alias("source"), day_of(F.max(time_col)).alias("newest_date")
        )
        for source, (df, time_col) in time_col_by_source.items()
    ]
    failure_counts = (
        deliveries.filter(~was_downloaded())
        .groupBy(F.col("fuente").alias("source"))
        .count()
    )
    last_run_date = day_of(latest_period(deliveries, "recibido"))
    return (
        reduce(DataFrame.unionByName, latest_dates)
        .join(failure_counts, "source", "left")
        .select(
            "source",
            "newest_date",
            F.datediff(last_run_date, "newest_date").alias("lag_days"),
            F.coalesce("count", F.lit(0)).alias("failed_downloads"),
        )
    )


def prices_by_age(snapshot: DataFrame) -> DataFrame:
    """Aggregate dashboard prices by fuel and age band (months from effective date to extract)."""
    age_months = month_number(try_parse_period("indice_tiempo")) - F.col("month")
    age_band = (
        F.when(age_months.isNull(), "undated")
        .when(age_months < 0, "future")
        .when(age_months < AGEING_FROM_MONTHS, "current")
        .when(age_months < STALE_FROM_MONTHS, "ageing")
        .otherwise("stale")
    )
    fuel_window = Window.partitionBy("idproducto")
    fuel_price_count = F.sum("n_prices").over(fuel_window)
    return (
        dashboard_prices(snapshot)
        .groupBy(
            "idproducto", "indice_tiempo", month_number("fecha_vigencia").alias("month")
        )
        .agg(*price_total_aggs())
        .groupBy("idproducto", age_band.alias("age_band"))
        .agg(*price_rollup_aggs())
        .select(
            "idproducto",
            "age_band",
            "n_prices",
            mean_price(),
            (F.col("n_prices") / fuel_price_count).alias("share"),
            (F.sum("price_sum").over(fuel_window) / fuel_price_count).alias(
                "national_mean_price"
            ),
        )
    )


def stale_price_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much stale prices contribute to each fuel's national mean.

    The snapshot keeps each station's last price regardless of age, so under inflation old prices
    bias the mean downwards. Returns the share and mean price per fuel and age band: ``current``
    (this month or last), ``ageing``, ``stale`` (a year or more), ``future`` or ``undated``.
    """
    return prices_by_age(read_table(spark, data_dir, SNAPSHOT))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and failed download counts for the raw tables.

    Returns one row per raw table. Lag is the number of days from the table's latest data to the
    latest download of any source.
    """
    return check_freshness(
        partial(read_table, spark, data_dir), read_table(spark, data_dir, DELIVERIES)
    )
