"""Checks for manual entry errors in the price history: duplicate keys, invalid years, outliers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.functions.numbers import is_finite
from barrelmart.models.conventions import (
    REPORT_KEYS,
    has_valid_price,
    filter_history_years,
    is_history_year,
)
from barrelmart.operators.ordered import (
    detect_skewed_groups,
    apply_with_skew_split,
    weighted_median,
)
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.sources.warehouse import Warehouse
from barrelmart.workspace import broadcast_if_small

MISTYPED_YEARS_TABLE = "quarantine_history_years"


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return duplicate report keys, flagging those with differing prices as conflicts.

    Duplicates are rare, so only key hashes are shuffled to find candidates. The candidate rows are
    then grouped by the full key to rule out hash collisions.
    """
    with_coordinates = filter_history_years(history).filter(
        "latitud IS NOT NULL AND longitud IS NOT NULL"
    )
    hashed = with_coordinates.withColumn("key_hash", F.xxhash64(*REPORT_KEYS))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1).select("key_hash")
    )
    return (
        hashed.join(broadcast_if_small(duplicate_hashes), "key_hash", "left_semi")
        .groupBy(*REPORT_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("precio").alias("n_prices"),
            F.min("precio").alias("min_price"),
            F.max("precio").alias("max_price"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn("is_conflict", F.col("n_prices") > 1)
    )


def find_mistyped_years(history: DataFrame) -> DataFrame:
    """Return the unmodified rows that staging drops for having an invalid year."""
    return history.filter(~is_history_year(history.sparkSession))


def mistyped_years_by_operator(history: DataFrame) -> DataFrame:
    """Count rows per operator and invalid year, and how many have a valid effective date."""
    spark = history.sparkSession
    year_counts = history.groupBy("idempresa", "anio").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_history_year(spark, F.year("fecha_vigencia"))).alias("n_datable"),
    )
    return (
        year_counts.withColumn(
            "operator_rows", F.sum("n_rows").over(Window.partitionBy("idempresa"))
        )
        .filter(~is_history_year(spark))
        .withColumn("share", F.col("n_rows") / F.col("operator_rows"))
    )


def find_outliers(history: DataFrame, max_ratio: float = 4.0) -> DataFrame:
    """Return non-positive prices and those over ``max_ratio`` times off their fuel's monthly median.

    A misplaced decimal point changes a price by 10x, while valid prices stay well within 4x.
    """
    group_keys = ["idproducto", "anio", "mes"]
    prices = filter_history_years(history).filter(is_finite("precio"))
    compute_median = partial(
        weighted_median, keys=group_keys, value="precio", weight=F.lit(1)
    )
    medians = apply_with_skew_split(
        compute_median,
        prices.filter(has_valid_price()),
        detect_skewed_groups(history, group_keys),
    )
    price, median = F.col("precio"), F.col("median")
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price < median / max_ratio, "too_low")
        .when(price > median * max_ratio, "too_high")
    )
    return (
        prices.join(broadcast_if_small(medians), group_keys, "left")
        .select(
            *REPORT_KEYS,
            "anio",
            "mes",
            price,
            median.alias("median_price"),
            reason.alias("reason")
        )
        .filter(F.col("reason").isNotNull())
    )


def history_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the history, distinguishing harmless duplicates from price conflicts.

    Returns one row per duplicated combination of station, fuel, rate and effective time, with its
    distinct price count and its minimum and maximum price.
    """
    return find_duplicate_keys(read_table(spark, data_dir, HISTORY))


def history_year_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the history rows with a mistyped year, and report them per operator.

    Overwrites ``quarantine_history_years`` with the rows that staging drops. Returns one row per
    operator and invalid year, with its share of all the operator's reports.
    """
    history = read_table(spark, data_dir, HISTORY)
    Warehouse(spark, warehouse_dir).replace(
        MISTYPED_YEARS_TABLE, find_mistyped_years(history)
    )
    return mistyped_years_by_operator(history)


def price_outlier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that distort the monthly means.

    Returns each report that is ``not_positive``, or ``too_low`` or ``too_high`` by more than a
    factor of four relative to the exact median for its fuel and reporting month.
    """
    return find_outliers(read_table(spark, data_dir, HISTORY))
