"""Coordinate and distance expressions for a spherical Earth. All of them work across the antimeridian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_coordinates(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return whether both coordinates are non-null, in range and not the (0, 0) placeholder. Never returns null."""
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return F.expr(f"({in_range} AND ({latitude} != 0 OR {longitude} != 0)) IS TRUE")


def distance_km(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Compute the great-circle distance with the haversine formula, which gives exactly 0 for identical points."""
    haversine = (
        f"(pow(sin(radians({to_latitude} - {latitude}) / 2), 2)"
        f" + cos(radians({latitude})) * cos(radians({to_latitude}))"
        f" * pow(sin(radians({to_longitude} - {longitude}) / 2), 2))"
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_KM}D * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine})))"
    )


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert coordinates to ``x``, ``y`` and ``z`` columns on the unit sphere, for use with ``withColumns``."""
    return {
        "x": F.expr(f"cos(radians({latitude})) * cos(radians({longitude}))"),
        "y": F.expr(f"cos(radians({latitude})) * sin(radians({longitude}))"),
        "z": F.expr(f"sin(radians({latitude}))"),
    }


def vector_to_coordinates(
    x: str = "x", y: str = "y", z: str = "z"
) -> dict[str, Column]:
    """Convert a Cartesian vector to ``latitude`` and ``longitude`` columns, for use with ``withColumns``."""
    return {
        "latitude": F.expr(f"degrees(atan2({z}, hypot({x}, {y})))"),
        "longitude": F.expr(f"degrees(atan2({y}, {x}))"),
    }
