"""Comparison of night-rate and day-rate pump prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import month_of
from barrelmart.models.conventions import DAY_RATE, NIGHT_RATE, STATION_KEYS
from barrelmart.models.intermediate import station_prices
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table


def _price_for_rate(rate_id: int) -> Column:
    return F.max(F.when(F.col("idtipohorario") == rate_id, F.col("precio")))


def compare_rates(history: DataFrame) -> DataFrame:
    """Compare day and night rates per fuel and month, paired by station and effective timestamp.

    The rates are pivoted in a single aggregation, so duplicate rows cannot inflate the pair count.
    """
    pivoted_rates = (
        station_prices(history)
        .filter(F.col("idtipohorario").isin(DAY_RATE, NIGHT_RATE))
        .groupBy(*STATION_KEYS, "idproducto", "fecha_vigencia")
        .agg(
            _price_for_rate(DAY_RATE).alias("day"),
            _price_for_rate(NIGHT_RATE).alias("night"),
        )
    )
    day_price = F.col("day")
    night_price = F.col("night")
    has_both_rates = day_price.isNotNull() & night_price.isNotNull()
    return pivoted_rates.groupBy(
        "idproducto", month_of("fecha_vigencia").alias("periodo")
    ).agg(
        F.count_if(has_both_rates).alias("n_pairs"),
        F.count_if(~has_both_rates).alias("n_unpaired"),
        F.count_if(night_price < day_price).alias("n_night_cheaper"),
        F.count_if(night_price > day_price).alias("n_night_dearer"),
        F.avg(night_price / day_price).alias("mean_ratio"),
    )


def night_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much night rates differ from day rates.

    Returns one row per fuel and month, aggregated over day and night rates with the same station
    and effective timestamp.
    """
    return compare_rates(read_table(spark, data_dir, HISTORY))
