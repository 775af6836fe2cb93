"""Geospatial helpers for a spherical Earth model.

Locations are represented as 3D Cartesian points. The straight-line (chord) distance between two points
increases with their great-circle distance, so a uniform 3D grid works as a spatial index at any latitude.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> list[Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` coordinate columns, in kilometres."""
    lat_rad, lon_rad = (
        F.radians(F.col(name).cast("double")) for name in (latitude, longitude)
    )
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [
        (component * EARTH_RADIUS_KM).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    ]


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))


def great_circle_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * F.asin(chord / (2 * EARTH_RADIUS_KM))
