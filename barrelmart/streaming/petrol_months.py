"""Streaming updates to the monthly petrol mart from station reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.periods import make_period
from barrelmart.models.conventions import (
    REGULAR_PETROL,
    has_valid_month,
    filter_history_years,
)
from barrelmart.models.marts import PETROL_MEAN, with_yearly_change
from barrelmart.sources.warehouse import Warehouse
from barrelmart.streaming.runner import read_report_stream, stream_to_table

TABLE = "live_nafta_mensual"


def maintain_monthly_petrol_prices(
    reports: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Keep each month's running mean in streaming state and overwrite the mart after every batch.

    The state has one row per month. Year-over-year changes and the latest flag are recomputed
    each time, because a late report can also change them for other months.
    """
    monthly_means = (
        filter_history_years(reports)
        .filter((F.col("idproducto") == REGULAR_PETROL) & has_valid_month())
        .groupBy(make_period("anio", "mes").alias("periodo"))
        .agg(F.count("precio").alias("n_prices"), F.avg("precio").alias(PETROL_MEAN))
    )
    warehouse.create_if_missing(
        TABLE, with_yearly_change(monthly_means, PETROL_MEAN).schema
    )

    def overwrite_mart(all_months: DataFrame, _batch_id: int) -> None:
        warehouse.replace(TABLE, with_yearly_change(all_months, PETROL_MEAN))

    stream_to_table(
        monthly_means, warehouse, TABLE, overwrite_mart, output_mode="complete"
    )
    return warehouse.read(TABLE)


def stream_nafta_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the monthly petrol mart from new reports."""
    warehouse = Warehouse(spark, warehouse_dir)
    return maintain_monthly_petrol_prices(
        read_report_stream(data_dir, warehouse), warehouse
    )
