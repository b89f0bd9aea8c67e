"""Checks of two price mart assumptions: addresses are not unique keys, and geojson is redundant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.geo import parse_geojson_point
from barrelmart.models.conventions import (
    STATION_KEYS,
    has_coordinates,
    filter_history_years,
)
from barrelmart.sources.schemas import HISTORY, SNAPSHOT
from barrelmart.sources.tables import read_table

# Maximum rounding error, as the source rounds coordinates to six decimal places.
TOLERANCE_DEGREES = 0.0000005


def find_ambiguous_addresses(prices: DataFrame, source: str) -> DataFrame:
    """Return the operator and address pairs that map to more than one position."""
    return (
        prices.filter(F.col("direccion").isNotNull() & has_coordinates())
        .groupBy("direccion", *STATION_KEYS)
        .count()
        .groupBy(F.lit(source).alias("source"), "idempresa", "direccion")
        .agg(
            F.count("*").alias("n_positions"),
            F.sum("count").alias("n_rows"),
            (F.max("latitud") - F.min("latitud")).alias("latitude_span"),
            (F.max("longitud") - F.min("longitud")).alias("longitude_span"),
        )
        .filter(F.col("n_positions") > 1)
    )


def _matches_coordinates(latitude_col: str, longitude_col: str) -> Column:
    return (F.abs(F.col("latitud") - F.col(latitude_col)) <= TOLERANCE_DEGREES) & (
        F.abs(F.col("longitud") - F.col(longitude_col)) <= TOLERANCE_DEGREES
    )


def compare_geojson(snapshot: DataFrame) -> DataFrame:
    """Parse each station's distinct geojson values once and compare them with its coordinates."""
    status = (
        F.when(F.col("geojson").isNull() | (F.col("geojson") == ""), "missing")
        .when(F.col("point_longitud").isNull(), "unreadable")
        .when(F.col("latitud").isNull() | F.col("longitud").isNull(), "only_geojson")
        .when(_matches_coordinates("point_latitud", "point_longitud"), "match")
        .when(_matches_coordinates("point_longitud", "point_latitud"), "swapped")
        .otherwise("differs")
    )
    return (
        snapshot.groupBy(*STATION_KEYS, "geojson")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("point", parse_geojson_point("geojson"))
        .withColumns(
            {"point_longitud": F.col("point")[0], "point_latitud": F.col("point")[1]}
        )
        .withColumn("status", status)
        .drop("point")
    )


def address_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that map to multiple positions in the snapshot and in the history.

    Returns one row per table, operator and ambiguous address, with its latitude and longitude
    spans. This ambiguity is why the station key uses coordinates.
    """
    snapshot_addresses = find_ambiguous_addresses(
        read_table(spark, data_dir, SNAPSHOT), "snapshot"
    )
    history_addresses = find_ambiguous_addresses(
        filter_history_years(read_table(spark, data_dir, HISTORY)), "history"
    )
    return snapshot_addresses.unionByName(history_addresses)


def geojson_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the geojson column only duplicates the coordinates, since staging drops it.

    Returns one row per station and geojson value, with a status of ``missing``, ``unreadable``,
    ``only_geojson``, ``match``, ``swapped`` or ``differs``.
    """
    return compare_geojson(read_table(spark, data_dir, SNAPSHOT))
