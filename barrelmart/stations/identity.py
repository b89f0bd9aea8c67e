"""Identity resolution for stations whose reported coordinates drift over time."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelmart.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    cartesian,
    chord_length,
    is_on_globe,
)
from barrelmart.models.conventions import STATION_KEYS, filter_history_years
from barrelmart.operators.components import with_component
from barrelmart.operators.proximity import (
    CUBE,
    CUBE_CAPACITY,
    NeighbourResult,
    find_neighbours,
)
from barrelmart.sources.schemas import HISTORY
from barrelmart.sources.tables import read_table
from barrelmart.workspace import broadcast_if_small, checkpoint

_BITS_PER_AXIS = 21
# A node is full if this many nodes of its size would exceed a neighbour search cube's capacity.
_FULL_NODES_PER_CUBE = 32
# A search at three times the radius uses cubes twelve radii wide: at most 22 nodes per axis.
_MAX_REPRESENTATIVES_PER_CUBE = 22**3


def _node_id(radius_m: float) -> Column:
    """Return the ID of a position's grid cell.

    All positions in a cell are within ``radius_m`` of each other, so they form one graph node.
    """
    cell_size = chord_length(radius_m) / math.sqrt(3)
    if 2 * EARTH_RADIUS_M / cell_size >= 2**_BITS_PER_AXIS:
        raise ValueError(
            f"a radius of {radius_m} m is too small to number the cubes of the globe"
        )
    x, y, z = (F.floor((F.col(axis) + EARTH_RADIUS_M) / cell_size) for axis in AXES)
    return F.shiftleft(x, 2 * _BITS_PER_AXIS) + F.shiftleft(y, _BITS_PER_AXIS) + z


def _build_edges(neighbours: NeighbourResult) -> DataFrame:
    """Build edges between nodes. Fully covered cubes connect through one hub, not pairwise."""
    edges = neighbours.pairs.selectExpr(
        "idempresa", "point.node AS a", "other.node AS b"
    )
    if neighbours.covered is None:
        return edges
    cube_keys = ["idempresa", *CUBE]
    covering_nodes = neighbours.covered.select(
        *cube_keys, F.col("point.node").alias("a")
    )
    member_nodes = neighbours.members.select(*cube_keys, F.col("other.node").alias("a"))
    hubs = covering_nodes.groupBy(*cube_keys).agg(F.min("a").alias("b"))
    hub_edges = (
        covering_nodes.unionByName(member_nodes).distinct().join(hubs, cube_keys)
    )
    return edges.unionByName(hub_edges.select(*edges.columns))


def _select_representative_points(
    points: DataFrame, radius_m: float, cube_capacity: int
) -> DataFrame:
    """Select a subset of points that preserves node connectivity, or all if no node is full.

    In dense areas, one representative per node is enough to connect the graph. The remaining points
    are needed only for nodes near a different provisional component, where they could add an edge.
    """
    nodes = points.groupBy("idempresa", "node")
    if (
        nodes.count()
        .filter(F.col("count") > cube_capacity // _FULL_NODES_PER_CUBE)
        .isEmpty()
    ):
        return points
    first_point = F.min(F.struct(*AXES)).alias("first")
    representatives = checkpoint(
        nodes.agg(first_point).select("idempresa", "node", "first.*")
    )
    edges = _build_edges(
        find_neighbours(representatives, ["idempresa"], radius_m, cube_capacity)
    )
    provisional = checkpoint(with_component(representatives, edges, ["idempresa"]))
    # If two points are neighbours, their nodes' representatives are at most three radii apart.
    neighbours = find_neighbours(
        provisional, ["idempresa"], 3.01 * radius_m, _MAX_REPRESENTATIVES_PER_CUBE
    )
    cross_component_pairs = neighbours.pairs.filter(
        F.col("point.component") != F.col("other.component")
    )
    boundary_nodes = cross_component_pairs.select("idempresa", "point.node")
    boundary_points = points.join(boundary_nodes, boundary_nodes.columns, "left_semi")
    return checkpoint(representatives.unionByName(boundary_points))


def group_into_sites(
    history: DataFrame, radius_m: float = 100.0, cube_capacity: int = CUBE_CAPACITY
) -> DataFrame:
    """Cluster each operator's positions into sites using connected components.

    Positions within ``radius_m`` of each other are connected. Each site is identified by its
    southernmost position, with ties broken by the westernmost.
    """
    positions = checkpoint(
        filter_history_years(history)
        .filter(is_on_globe("latitud", "longitud"))
        .select(*STATION_KEYS)
        .distinct()
        .withColumns(cartesian("latitud", "longitud"))
        .withColumn("node", _node_id(radius_m))
    )
    points = _select_representative_points(
        positions.select("idempresa", "node", *AXES), radius_m, cube_capacity
    )
    edges = _build_edges(
        find_neighbours(points, ["idempresa"], radius_m, cube_capacity)
    )
    clustered = checkpoint(with_component(positions.drop(*AXES), edges, ["idempresa"]))
    site_keys = ["idempresa", "component"]
    sites = clustered.groupBy(*site_keys).agg(
        F.min(F.struct("latitud", "longitud")).alias("anchor"),
        F.count("*").alias("n_positions"),
    )
    return clustered.join(broadcast_if_small(sites), site_keys).select(
        *STATION_KEYS,
        F.col("anchor.latitud").alias("site_latitud"),
        F.col("anchor.longitud").alias("site_longitud"),
        "n_positions",
    )


def station_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each operator's positions within 100 metres of one another into sites.

    The source has no station ID, so re-entered coordinates would look like a new station. Returns
    one row per operator and position, with its site's canonical coordinates and position count.
    """
    return group_into_sites(read_table(spark, data_dir, HISTORY))
