"""Exact fixed-radius neighbour search that stays efficient on dense clusters of points.

Points are indexed in a grid of cubes, and each query point searches the few cubes its radius
overlaps. Pairwise distances are computed only for sparse cubes. A dense cube is split into
subcubes, each classified by its bounding box: pruned if entirely outside the radius, matched as a
whole if entirely inside, and otherwise compared pairwise or split again. No pair is lost,
comparisons per point and cube are bounded, and a fully covered cluster produces one row per query
point instead of one per pair.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelmart.functions.geo import AXES, chord_length
from barrelmart.workspace import (
    broadcast_if_within_limit,
    broadcast_if_small,
    checkpoint,
    ensure_min_parallelism,
)

CUBE_CAPACITY = 1024
CUBE = ("depth", "cube_x", "cube_y", "cube_z")

# Larger cubes shuffle fewer copies of each point but require more distance calculations.
_FIRST_SIDE_IN_RADII = 4
# Subdivisions per axis when splitting a dense cube. Points lie on a surface, so the number of
# non-empty subcubes is roughly the square of this value.
_PARTS = 4


@dataclass(frozen=True)
class NeighbourResult:
    """Each point's neighbours, including itself, each in exactly one of ``pairs`` or ``covered``.

    ``pairs`` has the keys and the structs ``point`` and ``other``. ``covered`` has the keys,
    ``point`` and the :data:`CUBE` columns of a cube whose members are all neighbours; ``members``
    lists those as ``other``. The last two are None if no cube exceeded the capacity.
    """

    pairs: DataFrame
    covered: DataFrame | None = None
    members: DataFrame | None = None


def find_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    capacity: int = CUBE_CAPACITY,
) -> NeighbourResult:
    """Find the points with equal ``keys`` within a great-circle distance of each other.

    ``points`` needs the columns of :func:`barrelmart.functions.geo.cartesian`. It is read several
    times, so it should be checkpointed. ``capacity`` affects only performance.
    """
    radius = chord_length(radius_m)
    cube_keys = [*keys, *CUBE]
    payload = F.struct(*points.drop(*keys).columns)
    members = _assign_to_cubes(
        points.select(*keys, payload.alias("other")), radius, depth=0
    )
    queries = _explode_candidate_cubes(
        ensure_min_parallelism(points).select(*keys, payload.alias("point")), radius
    )

    cube_counts = members.groupBy(*cube_keys).count()
    dense_cubes = checkpoint(
        cube_counts.filter(F.col("count") > capacity).drop("count")
    )
    n_dense_cubes = dense_cubes.count()
    if not n_dense_cubes:
        return NeighbourResult(_join_within_radius(queries, members, keys, radius))

    dense_cubes = broadcast_if_within_limit(dense_cubes, n_dense_cubes)
    sparse_queries = queries.join(dense_cubes, cube_keys, "left_anti")
    sparse_members = members.join(dense_cubes, cube_keys, "left_anti")
    pairs = _join_within_radius(sparse_queries, sparse_members, keys, radius)
    dense_queries = queries.join(dense_cubes, cube_keys, "left_semi")
    dense_members = members.join(dense_cubes, cube_keys, "left_semi")
    result = _search_subcubes(
        dense_queries, dense_members, keys, radius, capacity // _PARTS**2
    )
    return NeighbourResult(
        pairs.unionByName(result.pairs), result.covered, result.members
    )


def _search_subcubes(
    queries: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    radius: float,
    capacity: int,
) -> NeighbourResult:
    """Split dense cubes iteratively, refining only those that a search radius partly covers."""
    cube_keys = [*keys, *CUBE]
    is_dense = F.col("size") > capacity
    is_covered = F.col("covers")
    candidate_dfs, member_dfs = [], []
    for depth in count(1):
        members = checkpoint(_assign_to_cubes(members, radius, depth))
        boxes = broadcast_if_small(_bounding_boxes(members, cube_keys))
        candidates = checkpoint(_classify_subcubes(queries, boxes, keys, radius))
        candidate_dfs.append(candidates)
        member_dfs.append(members)
        queries = candidates.filter(is_dense & ~is_covered)
        if queries.isEmpty():
            break
        members = members.join(boxes.filter(is_dense), cube_keys, "left_semi")

    candidates, members = (
        reduce(DataFrame.unionByName, dfs) for dfs in (candidate_dfs, member_dfs)
    )
    pairs = _join_within_radius(
        candidates.filter(~is_dense & ~is_covered), members, keys, radius
    )
    return NeighbourResult(
        pairs, candidates.filter(is_covered).select(*cube_keys, "point"), members
    )


def _cube_index(position: Column, radius: float, depth: int) -> Column:
    return F.floor(position / (radius * _FIRST_SIDE_IN_RADII / _PARTS**depth))


def _assign_to_cubes(members: DataFrame, radius: float, depth: int) -> DataFrame:
    indices = {
        f"cube_{axis}": _cube_index(F.col(f"other.{axis}"), radius, depth)
        for axis in AXES
    }
    return members.withColumns({"depth": F.lit(depth), **indices})


def _explode_candidate_cubes(queries: DataFrame, radius: float) -> DataFrame:
    """Return one row per query point and top-level cube that its radius may overlap."""
    for axis in AXES:
        position = F.col(f"point.{axis}")
        bounds = [
            _cube_index(position + offset, radius, depth=0)
            for offset in (-radius, radius)
        ]
        queries = queries.withColumn(f"cube_{axis}", F.explode(F.sequence(*bounds)))
    return queries.withColumn("depth", F.lit(0))


def _bounding_boxes(members: DataFrame, cube_keys: Sequence[str]) -> DataFrame:
    return members.groupBy(*cube_keys).agg(
        F.count("*").alias("size"),
        *[F.min(f"other.{axis}").alias(f"low_{axis}") for axis in AXES],
        *[F.max(f"other.{axis}").alias(f"high_{axis}") for axis in AXES],
    )


def _classify_subcubes(
    queries: DataFrame, boxes: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Return one row per query point and subcube in range; ``covers`` flags full containment."""
    box_parents = {
        f"parent_{axis}": F.floor(F.col(f"cube_{axis}") / _PARTS) for axis in AXES
    }
    query_cube_cols = [F.col(f"cube_{axis}").alias(f"parent_{axis}") for axis in AXES]
    return (
        queries.select(*keys, *query_cube_cols, "point")
        .join(boxes.withColumns(box_parents), [*keys, *box_parents])
        .filter(_is_within_radius(radius, _min_axis_distance))
        .select(
            *keys,
            *CUBE,
            "point",
            "size",
            _is_within_radius(radius, _max_axis_distance).alias("covers"),
        )
    )


def _join_within_radius(
    queries: DataFrame, members: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    in_range = _is_within_radius(
        radius, lambda axis: F.col(f"point.{axis}") - F.col(f"other.{axis}")
    )
    return (
        queries.join(members, [*keys, *CUBE])
        .filter(in_range)
        .select(*keys, "point", "other")
    )


def _is_within_radius(radius: float, axis_distance: Callable[[str], Column]) -> Column:
    x, y, z = map(axis_distance, AXES)
    return x * x + y * y + z * z <= radius * radius


def _min_axis_distance(axis: str) -> Column:
    position = F.col(f"point.{axis}")
    return F.greatest(
        F.col(f"low_{axis}") - position, position - F.col(f"high_{axis}"), F.lit(0.0)
    )


def _max_axis_distance(axis: str) -> Column:
    position = F.col(f"point.{axis}")
    return F.greatest(position - F.col(f"low_{axis}"), F.col(f"high_{axis}") - position)
