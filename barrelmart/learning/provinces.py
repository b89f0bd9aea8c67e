"""Prediction of a station's province from those declared by other operators nearby.

This is a grid-based nearest-neighbor vote that needs no neighbor search. Coordinates are bucketed
into cells of several sizes. In each cell an operator has one vote per province it declares there,
and small cells weigh far more than large ones. An operator's own votes are excluded when scoring
its stations, so a chain that declares its head office's province everywhere is still flagged.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.models.conventions import STATION_KEYS
from barrelmart.models.intermediate import declared_provinces
from barrelmart.sources.schemas import JURISDICTIONS, SNAPSHOT
from barrelmart.sources.tables import read_table
from barrelmart.workspace import broadcast_if_small, checkpoint, ensure_min_parallelism

# (cell size in degrees, offset in cells). The first grid covers the globe with a single cell. Other
# sizes have two grids, offset by half a cell, so that a cell boundary does not separate neighbors.
GRIDS = ((720.0, 0.5), *product((8.0, 2.0, 0.5, 0.125), (0.0, 0.5)))
_GRID_CELL_KEY = ("grid", "row", "column")
_DECLARED_PROVINCE_COLUMNS = (*STATION_KEYS, "provincia", "declared_id")


def _with_grid_cells(stations: DataFrame) -> DataFrame:
    """Return one row per station and grid, with the cell that contains the station."""
    cell_sizes, offsets = (F.lit(list(values)) for values in zip(*GRIDS))

    def cell_index(coordinate_col: str) -> Column:
        return F.floor(
            F.col(coordinate_col) % 360 / F.col("side") + offsets[F.col("grid")]
        )

    gridded = stations.select("*", F.posexplode(cell_sizes).alias("grid", "side"))
    return gridded.withColumns(
        {"row": cell_index("latitud"), "column": cell_index("longitud")}
    )


def predict_provinces(snapshot: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Return each station's declared and predicted province, flagging mismatches."""
    stations = _with_grid_cells(
        ensure_min_parallelism(checkpoint(declared_provinces(snapshot, jurisdictions)))
    )
    votes = (
        stations.filter(F.col("declared_id").isNotNull())
        .select(*_GRID_CELL_KEY, "idempresa", F.col("declared_id").alias("candidate"))
        .distinct()
    )
    vote_counts = broadcast_if_small(
        votes.groupBy(*_GRID_CELL_KEY, "candidate").count()
    )
    other_votes = F.col("count") - F.coalesce("own_vote", F.lit(0))
    # Round scores so that floating-point summation order cannot affect tie-breaking.
    sort_key = F.struct(-F.rint(F.col("score") * 1e9), "candidate")
    is_mismatch = F.col("declared_id") != F.col("predicted_id")
    return (
        stations.join(vote_counts, list(_GRID_CELL_KEY), "left")
        .join(votes.withColumn("own_vote", F.lit(1)), votes.columns, "left")
        .groupBy(*_DECLARED_PROVINCE_COLUMNS, "candidate")
        .agg(F.sum(F.sqrt(other_votes) / F.pow("side", 1.5)).alias("score"))
        .groupBy(*_DECLARED_PROVINCE_COLUMNS)
        .agg(
            F.min(F.when(F.col("score") > 0, sort_key))["candidate"].alias(
                "predicted_id"
            )
        )
        .withColumn("is_suspect", F.coalesce(is_mismatch, F.lit(False)))
    )


def learn_province_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing provinces and flag incorrect ones, without any boundary data.

    Returns one row per station and declared province, with the province predicted from other
    operators' nearby stations. ``is_suspect`` is true where the two differ.
    """
    jurisdictions = read_table(spark, data_dir, JURISDICTIONS)
    return predict_provinces(read_table(spark, data_dir, SNAPSHOT), jurisdictions)
