"""Validate each station's coordinates against its declared province.

The point-in-polygon test uses ray casting: a point is inside if an eastward ray from it crosses the
boundary an odd number of times. Edges are indexed by the latitude bands they span, so each station
is joined only to the few edges in its own band, however detailed the boundaries are.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.intermediate import declared_provinces
from barrelmart.sources.schemas import JURISDICTIONS, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.workspace import broadcast_if_small

_BANDS_PER_DEGREE = 16


def _latitude_band(latitude: Column) -> Column:
    """Return the band index of a latitude, clamping the latitude to [-90, 90]."""
    return F.floor(
        F.greatest(F.least(latitude, F.lit(90.0)), F.lit(-90.0)) * _BANDS_PER_DEGREE
    )


def _edges_by_band(jurisdictions: DataFrame) -> DataFrame:
    ring = F.col("limite")

    def build_edge(vertex: Column, index: Column) -> Column:
        return F.struct(
            vertex.alias("start"), ring[(index + 1) % F.size(ring)].alias("end")
        )

    edges = jurisdictions.select(
        "jurisdiccion_id", F.inline(F.transform(ring, build_edge))
    )
    bands = F.sequence(
        _latitude_band(F.col("start.latitud")), _latitude_band(F.col("end.latitud"))
    )
    return edges.withColumn("band", F.explode(bands))


def _ray_crosses_edge() -> Column:
    latitude = F.col("latitud")
    start = F.col("start")
    end = F.col("end")
    straddles = (start["latitud"] > latitude) != (end["latitud"] > latitude)
    edge_fraction = F.try_divide(
        latitude - start["latitud"], end["latitud"] - start["latitud"]
    )
    crossing_lon = start["longitud"] + edge_fraction * (
        end["longitud"] - start["longitud"]
    )
    return (
        (_latitude_band(latitude) == F.col("band"))
        & straddles
        & (F.col("longitud") < crossing_lon)
    )


def locate_stations(snapshot: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Return each station's declared province, the province containing it, and a match status."""
    stations = declared_provinces(snapshot, jurisdictions)
    edges = broadcast_if_small(_edges_by_band(jurisdictions))
    containing_province_id = F.when(F.col("count") % 2 == 1, F.col("jurisdiccion_id"))
    status = (
        F.when(F.col("located_id").isNull(), "outside")
        .when(F.col("declared_id").isNull(), "undeclared")
        .when(F.col("declared_id") == F.col("located_id"), "match")
        .otherwise("mismatch")
    )
    return (
        stations.join(edges, _ray_crosses_edge(), "left")
        .groupBy(*stations.columns, "jurisdiccion_id")
        .count()
        .groupBy(*stations.columns)
        .agg(F.min(containing_province_id).alias("located_id"))
        .withColumn("status", status)
    )


def station_province_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's coordinates against the boundary of its declared province.

    Returns one row per station and declared province, with a status of ``outside`` (not in any
    province), ``undeclared``, ``match`` or ``mismatch``.
    """
    jurisdictions = read_table(spark, data_dir, JURISDICTIONS)
    return locate_stations(read_table(spark, data_dir, SNAPSHOT), jurisdictions)
