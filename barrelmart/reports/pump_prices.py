"""Pump price reports per fuel: national scorecards and rankings by province and by brand.

Rows are pre-aggregated by raw name, so name normalization and ranking run on a small set of
aggregates instead of on every price row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.functions.text import DISPLAY_BREAKS, title_case
from barrelmart.models.conventions import STATION_KEYS
from barrelmart.models.intermediate import (
    filed_prices,
    dashboard_prices,
    mean_price,
    price_rollup_aggs,
    price_total_aggs,
)
from barrelmart.operators.groups import most_frequent
from barrelmart.sources.schemas import HISTORY, SNAPSHOT
from barrelmart.sources.tables import read_table


def _rank_by_price_desc(tiebreak_col: str) -> Column:
    order_by = F.round("mean_price", 6).desc(), F.asc_nulls_last(tiebreak_col)
    return F.row_number().over(Window.partitionBy("idproducto").orderBy(*order_by))


def national_prices(snapshot: DataFrame) -> DataFrame:
    """Return each fuel's most frequent label, price and station counts, and mean/min/max price."""
    prices = dashboard_prices(snapshot)
    label_counts = prices.groupBy("idproducto", "producto").count()
    most_frequent_label = most_frequent("producto", "count").alias("producto")
    labels = label_counts.groupBy("idproducto").agg(most_frequent_label)
    totals = (
        prices.groupBy("idproducto", *STATION_KEYS)
        .agg(*price_total_aggs())
        .groupBy("idproducto")
        .agg(*price_rollup_aggs(), F.count("*").alias("n_stations"))
    )
    return labels.join(totals, "idproducto").select(
        "idproducto",
        "producto",
        "n_prices",
        "n_stations",
        mean_price(),
        "min_price",
        "max_price",
    )


def rank_provinces(snapshot: DataFrame) -> DataFrame:
    """Rank title-cased provinces by descending mean price within each fuel."""
    return (
        dashboard_prices(snapshot)
        .groupBy("idproducto", "provincia")
        .agg(*price_total_aggs())
        .groupBy("idproducto", title_case("provincia").alias("provincia"))
        .agg(*price_rollup_aggs())
        .select("idproducto", "provincia", "n_prices", mean_price())
        .withColumn("price_rank", _rank_by_price_desc("provincia"))
    )


def rank_brands(snapshot: DataFrame) -> DataFrame:
    """Rank brands by descending mean price within each fuel, with the ratio to its national mean."""
    fuel_window = Window.partitionBy("idproducto")
    national_mean = F.sum("price_sum").over(fuel_window) / F.sum("n_prices").over(
        fuel_window
    )
    ratio = F.try_divide(mean_price(), national_mean).alias("ratio_to_national")
    return (
        dashboard_prices(snapshot)
        .groupBy("idproducto", F.col("empresabandera").alias("bandera"))
        .agg(*price_total_aggs())
        .select("idproducto", "bandera", "n_prices", mean_price(), ratio)
        .withColumn("price_rank", _rank_by_price_desc("bandera"))
    )


def monthly_breakdowns(history: DataFrame) -> DataFrame:
    """Compute national, province and brand statistics per month and fuel in one history scan."""
    member_by_breakdown = {
        "national": F.lit(None).cast("string"),
        "province": title_case("provincia", DISPLAY_BREAKS),
        "brand": F.col("empresabandera"),
    }
    breakdowns = [
        F.struct(F.lit(breakdown).alias("breakdown"), member.alias("member"))
        for breakdown, member in member_by_breakdown.items()
    ]
    group_keys = ("periodo", "idproducto", "breakdown", "member")
    return (
        filed_prices(history)
        .groupBy("periodo", "idproducto", "provincia", "empresabandera")
        .agg(*price_total_aggs())
        .select("*", F.inline(F.array(*breakdowns)))
        .groupBy(*group_keys)
        .agg(*price_rollup_aggs())
        .select(*group_keys, "n_prices", mean_price(), "min_price", "max_price")
    )


def fuel_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the national mean, minimum and maximum current price of each fuel.

    Returns one row per fuel, over all prices with coordinates. Outliers are kept, so the min and
    max are mostly data entry errors; use ``approx_price_quantiles`` for robust ranges.
    """
    return national_prices(read_table(spark, data_dir, SNAPSHOT))


def province_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by mean current price for each fuel.

    Returns one row per fuel and declared province, with rank 1 for the highest price. Province
    names are grouped case-insensitively.
    """
    return rank_provinces(read_table(spark, data_dir, SNAPSHOT))


def brand_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by mean current price for each fuel.

    Returns one row per fuel and brand, with the ratio to the national mean and rank 1 for the
    highest price. The brand is the name a station sells under, not its operator.
    """
    return rank_brands(read_table(spark, data_dir, SNAPSHOT))


def price_page_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pump price dashboard metrics for every month in the history.

    Returns the price count, mean, minimum and maximum per reporting month and fuel, at national,
    province and brand level.
    """
    return monthly_breakdowns(read_table(spark, data_dir, HISTORY))
