"""Change feeds that expose the row-level differences a full reload would otherwise hide."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.numbers import is_finite
from barrelmart.models import staging
from barrelmart.models.conventions import REPORT_KEYS, SERIES_KEYS, has_coordinates
from barrelmart.models.intermediate import company_months, latest_prices
from barrelmart.operators.changes import changed_rows
from barrelmart.operators.series import latest_period
from barrelmart.sources.deliveries import DeliveryLog
from barrelmart.sources.schemas import COMPANY_OUTPUT, SNAPSHOT
from barrelmart.sources.tables import read_table


def _current_prices(snapshot: DataFrame) -> DataFrame:
    valid_prices = snapshot.filter(has_coordinates() & is_finite("precio")).dropna(
        subset=REPORT_KEYS
    )
    return latest_prices(valid_prices, SERIES_KEYS)


def price_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the series whose current price or effective time differs between two snapshots."""
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.precio") != F.col("new.precio"), "repriced")
        .otherwise("redated")
    )
    return changed_rows(_current_prices(old), _current_prices(new), SERIES_KEYS).select(
        *SERIES_KEYS,
        change_type.alias("change"),
        F.col("old.precio").alias("old_price"),
        F.col("old.fecha_vigencia").alias("old_time"),
        F.col("new.precio").alias("new_price"),
        F.col("new.fecha_vigencia").alias("new_time"),
    )


def _rounded_months(production: DataFrame) -> DataFrame:
    """Round monthly company volumes to six decimals so row order cannot cause false revisions."""
    return company_months(production).withColumn(
        "volume_m3_dia", F.round("volume_m3_dia", 6)
    )


def output_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the monthly company volumes that differ between two publications.

    ``was_reliable`` flags months that the dashboard had already shown as final.
    """
    old, new = (df.dropna(subset=["empresa", "indice_tiempo"]) for df in (old, new))
    partial_month = latest_period(staging.company_output(old), "periodo")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "withdrawn")
        .otherwise("revised")
    )
    return changed_rows(
        _rounded_months(old), _rounded_months(new), ["periodo", "empresa"]
    ).select(
        "periodo",
        "empresa",
        change_type.alias("change"),
        F.col("old.volume_m3_dia").alias("old_m3_dia"),
        F.col("new.volume_m3_dia").alias("new_m3_dia"),
        F.coalesce(F.col("periodo") < partial_month, F.lit(False)).alias(
            "was_reliable"
        ),
    )


def _compare_with_latest_delivery(
    spark: SparkSession, data_dir: str, table: str, diff_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Diff a table against its latest valid delivery. The result is empty if there is none."""
    existing = read_table(spark, data_dir, table)
    incoming = DeliveryLog(spark, data_dir).newest_rows(table)
    return (
        diff_fn(existing, existing).limit(0)
        if incoming is None
        else diff_fn(existing, incoming)
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series that the latest valid delivery adds, removes, reprices or redates.

    Run this before a load to preview what it will overwrite. Returns one row per changed station,
    fuel and rate, with the old and new prices and their effective times.
    """
    return _compare_with_latest_delivery(spark, data_dir, SNAPSHOT, price_changes)


def production_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly company volumes that the latest valid delivery adds, withdraws or revises.

    Returns one row per changed month and company, with the old and new volumes. ``was_reliable``
    distinguishes revisions to months already shown as final from updates to the partial month.
    """
    return _compare_with_latest_delivery(
        spark, data_dir, COMPANY_OUTPUT, output_changes
    )
