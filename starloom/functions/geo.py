"""Geospatial helpers based on a spherical Earth model.

Points are compared in 3D Cartesian coordinates, where chord length increases with great-circle distance
and neither the antimeridian nor the poles need special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> Column:
    """Check that the coordinates are in range and are not the placeholder (0, 0)."""
    lat, lon = F.col(lat_col), F.col(lon_col)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def to_cartesian(lat_col: str = "latitude", lon_col: str = "longitude") -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z columns, in metres."""
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    return [
        (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    ]


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * F.asin(chord_m / (2 * EARTH_RADIUS_M))
