"""Station time series: brand history, reporting cadence and monthly prices pivoted by fuel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import day_of, month_of, seconds_between
from barrelmart.models.conventions import (
    DAY_RATE,
    FUELS,
    STATION_KEYS,
    has_coordinates,
    filter_history_years,
)
from barrelmart.models.intermediate import latest_price_per_fuel, station_prices
from barrelmart.operators.ordered import (
    detect_skewed_groups,
    flag_median_rows,
    deduplicate_by_key_and_time,
    collapse_runs,
    scan_in_order,
    apply_with_skew_split,
)
from barrelmart.operators.series import latest_period
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse

BRAND_PERIODS_TABLE = "dim_station_brand"
_SECONDS_PER_HOUR = 3600


def _brand_runs(mentions: DataFrame, *, split: bool) -> DataFrame:
    brands = deduplicate_by_key_and_time(
        mentions, STATION_KEYS, "fecha_vigencia", "bandera", highest=False, split=split
    )
    return collapse_runs(
        brands, STATION_KEYS, "fecha_vigencia", "bandera", split=split
    ).select(
        *STATION_KEYS,
        "valid_from",
        "valid_to",
        "bandera",
        F.col("previous").alias("previous_bandera"),
        F.col("n_rows").alias("n_times"),
    )


def brand_periods(history: DataFrame) -> DataFrame:
    """Return one row per station and brand validity period, with no gaps or overlaps."""
    branded = filter_history_years(history).filter(
        has_coordinates() & F.col("empresabandera").isNotNull()
    )
    brand_reports = branded.select(
        *STATION_KEYS, "fecha_vigencia", F.col("empresabandera").alias("bandera")
    )
    return apply_with_skew_split(
        _brand_runs,
        brand_reports.distinct(),
        detect_skewed_groups(history, STATION_KEYS),
    )


def _gap_statistics(moments: DataFrame, *, split: bool) -> DataFrame:
    lag_columns = {"previous_time": "fecha_vigencia"}
    lagged = scan_in_order(
        moments, STATION_KEYS, ["fecha_vigencia"], split=split, previous=lag_columns
    )
    gap_hours = seconds_between("previous_time", "fecha_vigencia") / _SECONDS_PER_HOUR
    has_gap = F.col("gap").isNotNull().cast("int")
    gaps = flag_median_rows(
        lagged.withColumn("gap", gap_hours),
        STATION_KEYS,
        ["gap", "fecha_vigencia"],
        has_gap,
        split=split,
    )
    return gaps.groupBy(*STATION_KEYS).agg(
        F.count("*").alias("n_times"),
        F.min("fecha_vigencia").alias("first_time"),
        F.max("fecha_vigencia").alias("last_time"),
        F.avg(F.when(F.col("is_middle"), F.col("gap"))).alias("median_gap_hours"),
        F.max("gap").alias("max_gap_hours"),
    )


def reporting_cadence(history: DataFrame) -> DataFrame:
    """Compute each station's median and maximum reporting gap, and days since its last report."""
    report_times = (
        filter_history_years(history)
        .filter(has_coordinates())
        .select(*STATION_KEYS, "fecha_vigencia")
    )
    stats = apply_with_skew_split(
        _gap_statistics,
        report_times.distinct(),
        detect_skewed_groups(history, STATION_KEYS),
    )
    latest_date = day_of(latest_period(report_times, "fecha_vigencia"))
    return stats.withColumn("silent_days", F.datediff(latest_date, day_of("last_time")))


def pivot_monthly_fuel_prices(history: DataFrame) -> DataFrame:
    """Pivot each fuel's latest daytime price per station and month, without forward-filling."""
    return (
        station_prices(history)
        .filter((F.col("idtipohorario") == DAY_RATE) & F.col("idproducto").isin(*FUELS))
        .groupBy(*STATION_KEYS, month_of("fecha_vigencia").alias("periodo"))
        .agg(*latest_price_per_fuel())
        .withColumn("premium_ratio", F.col("nafta_3") / F.col("nafta_2"))
    )


def station_brand_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the station brand dimension (SCD Type 2).

    Writes ``dim_station_brand``: one row per station and period, valid from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive), which is null for the current brand.
    """
    periods = brand_periods(read_table(spark, data_dir, HISTORY))
    return Warehouse(spark, warehouse_dir).replace(BRAND_PERIODS_TABLE, periods)


def station_reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting frequency and staleness for each station.

    Returns one row per station with its median and maximum gap in hours, and the days between its
    last report and the latest in the history. Prices of long-inactive stations are unreliable.
    """
    return reporting_cadence(read_table(spark, data_dir, HISTORY))


def station_fuels_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly prices for the five fuels, with the premium-to-regular ratio.

    Returns one row per station and effective month, with each fuel's latest daytime price.
    """
    return pivot_monthly_fuel_prices(read_table(spark, data_dir, HISTORY))
