"""Crude output reports: the national trend and shares by province and company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelmart.models import staging
from barrelmart.models.intermediate import reliable_company_months
from barrelmart.models.staging import VOLUME
from barrelmart.operators.ordered import detect_skewed_groups, rank_and_total
from barrelmart.operators.series import (
    MONTHS_PER_YEAR,
    last_reliable_period,
    trailing_mean,
)
from barrelmart.sources.schemas import COMPANY_OUTPUT, PROVINCE_OUTPUT
from barrelmart.sources.tables import read_table


def national_monthly_output(raw: DataFrame) -> DataFrame:
    """Sum province output and count the producing provinces for each reliable month."""
    provinces = staging.province_output(raw)
    return (
        provinces.filter(F.col("periodo") <= last_reliable_period(provinces, "periodo"))
        .groupBy("periodo")
        .agg(
            F.sum(VOLUME).alias("produccion_nacional_m3_dia"),
            F.count_distinct(F.when(F.col(VOLUME) > 0, F.col("provincia"))).alias(
                "n_provinces"
            ),
        )
    )


def national_trend(raw: DataFrame) -> DataFrame:
    """Return national output with a trailing mean over 12 calendar months to remove seasonality."""
    trend = trailing_mean("produccion_nacional_m3_dia", "periodo", MONTHS_PER_YEAR)
    return national_monthly_output(raw).withColumn("trend_m3_dia", trend)


def province_shares(provinces: DataFrame) -> DataFrame:
    """Aggregate staged output to one row per province and month, with its share and rank."""
    month_window = Window.partitionBy("periodo")
    rank_window = month_window.orderBy(F.desc_nulls_last("volume_m3_dia"), "provincia")
    volumes = provinces.groupBy("periodo", "provincia").agg(
        F.sum(VOLUME).alias("volume_m3_dia")
    )
    return volumes.withColumns(
        {
            "share": F.try_divide(
                "volume_m3_dia", F.sum("volume_m3_dia").over(month_window)
            ),
            "volume_rank": F.row_number().over(rank_window),
        }
    )


def latest_province_shares(raw: DataFrame) -> DataFrame:
    """Return province shares for the latest month known to be complete."""
    provinces = staging.province_output(raw)
    latest_output = provinces.filter(
        F.col("periodo") == last_reliable_period(provinces, "periodo")
    )
    return province_shares(latest_output)


def stacked_province_output(raw: DataFrame, top_n: int = 5) -> DataFrame:
    """Build stacked area chart bands: one per current top province, plus an "other" band.

    The "other" band has a null ``provincia`` and sorts last by ``band``. The bands of each
    reliable month sum to its national output.
    """
    provinces = staging.province_output(raw)
    top_provinces = latest_province_shares(raw).filter(F.col("volume_rank") <= top_n)
    bands = (
        provinces.filter(F.col("periodo") <= last_reliable_period(provinces, "periodo"))
        .join(top_provinces.select("provincia", "volume_rank"), "provincia", "left")
        .groupBy(
            "periodo",
            F.coalesce("volume_rank", F.lit(top_n + 1)).alias("band"),
            F.when(F.col("volume_rank").isNotNull(), F.col("provincia")).alias(
                "provincia"
            ),
        )
        .agg(F.sum(VOLUME).alias("volume_m3_dia"))
    )
    national_total = F.sum("volume_m3_dia").over(Window.partitionBy("periodo"))
    return bands.withColumn("share", F.try_divide("volume_m3_dia", national_total))


def company_shares(raw: DataFrame) -> DataFrame:
    """Compute each company's share, rank and cumulative share per reliable month.

    Volumes are rounded to six decimals for ranking, so summation order cannot affect ties.
    """
    volumes = reliable_company_months(raw).withColumn(
        "rounded", F.round("volume_m3_dia", 6)
    )
    skewed_groups = detect_skewed_groups(staging.company_output(raw), ["periodo"])
    order_by = [F.desc("rounded"), "empresa"]
    return rank_and_total(
        volumes, ["periodo"], order_by, "volume_m3_dia", skewed_groups
    ).select(
        "periodo",
        "empresa",
        "volume_m3_dia",
        F.try_divide("volume_m3_dia", "total").alias("share"),
        F.col("rank").alias("volume_rank"),
        F.try_divide("running_total", "total").alias("cumulative_share"),
    )


def national_production_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national crude output per reliable month, with its long-term trend.

    Returns one row per month except the latest, with the sum over provinces, the number of
    producing provinces and the trailing mean over 12 calendar months.
    """
    return national_trend(read_table(spark, data_dir, PROVINCE_OUTPUT))


def province_breakdown_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the output, share and rank of each province in the latest reliable month.

    Returns one row per province for the donut chart and the ranking. The shares sum to 1.
    """
    return latest_province_shares(read_table(spark, data_dir, PROVINCE_OUTPUT))


def province_output_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly output of the top five provinces and all others, for a stacked area chart.

    Returns one row per reliable month and band. Provinces are ranked by the latest reliable month,
    and the "other" band has a null province.
    """
    return stacked_province_output(read_table(spark, data_dir, PROVINCE_OUTPUT))


def company_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share, rank and cumulative share of each company in every reliable month.

    Returns one row per month and company with a volume. For example, the cumulative share at
    rank 3 is the combined share of the three largest producers.
    """
    return company_shares(read_table(spark, data_dir, COMPANY_OUTPUT))
