"""Build one point per station for the price map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.conventions import (
    DAY_RATE,
    FUELS,
    STATION_KEYS,
    has_valid_coordinates,
    has_valid_price,
)
from barrelmart.models.intermediate import latest_price_per_fuel
from barrelmart.sources.schemas import SNAPSHOT
from barrelmart.sources.tables import read_table


def map_points(snapshot: DataFrame) -> DataFrame:
    """Return one row per station with its latest reported labels and daytime price per fuel."""
    is_in_scope = (F.col("idtipohorario") == DAY_RATE) & F.col("idproducto").isin(
        *FUELS
    )
    labels = F.struct(
        F.col("fecha_vigencia").alias("last_report"),
        F.col("empresabandera").alias("bandera"),
        "direccion",
        "localidad",
    )
    return (
        snapshot.filter(is_in_scope & has_valid_price() & has_valid_coordinates())
        .groupBy(*STATION_KEYS)
        .agg(F.max(labels).alias("labels"), *latest_price_per_fuel())
        .select(*STATION_KEYS, "labels.*", *FUELS.values())
    )


def station_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per station, with its brand, address and daytime price per fuel.

    The price mart has up to ten rows per station, which would overlap on a map. Stations with
    out-of-range or (0, 0) coordinates are excluded.
    """
    return map_points(read_table(spark, data_dir, SNAPSHOT))
