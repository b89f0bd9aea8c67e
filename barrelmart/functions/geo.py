"""Geospatial helpers for coordinates, distances and GeoJSON points."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelmart.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_on_globe(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether latitude and longitude are non-null and within their valid ranges."""
    return as_column(latitude).between(-90.0, 90.0) & as_column(longitude).between(
        -180.0, 180.0
    )


def cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` columns in metres.

    Euclidean distance in these coordinates ranks points the same way as great-circle distance,
    with no special cases at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def parse_geojson_point(text: ColumnOrName) -> Column:
    """Parse a single complete GeoJSON point to ``[longitude, latitude]``, or null if invalid."""
    # The JSON parser stops after the first value. Wrapping the text as the first of two array
    # elements makes parsing fail on trailing content. The second element is a sentinel holding a
    # hash of the text, so the input cannot forge it and close the array early.
    sentinel = F.md5(text)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"type":"'), sentinel, F.lit('"}]')),
        "array<struct<type:string,coordinates:array<double>>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def extract_point(parsed: Column) -> Column:
        geometry = F.get(parsed, 0)
        coords = geometry["coordinates"]
        has_sentinel = F.get(parsed, 1)["type"] == sentinel
        is_valid_pair = (F.size(coords) == 2) & F.forall(
            coords, lambda coord: coord.isNotNull()
        )
        return F.when(
            has_sentinel & (geometry["type"] == "Point") & is_valid_pair, coords
        )

    # Binding the result to a lambda variable parses the text once instead of once per use.
    return F.transform(F.array(elements), extract_point)[0]
