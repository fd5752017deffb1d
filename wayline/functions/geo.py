"""Positions and distances on a spherical Earth, from ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
POSITION_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")


class Point(NamedTuple):
    """A geographic position in degrees."""

    latitude: float
    longitude: float


def has_valid_position() -> Column:
    """Return whether both coordinates are non-null and in range."""
    return col("latitude").between(-90.0, 90.0) & col("longitude").between(
        -180.0, 180.0
    )


def distance_km(point: Point) -> Column:
    """Return the great-circle distance from each row to ``point``, using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians("latitude")) * math.cos(math.radians(point.latitude))
    hav_dlat = haversine(col("latitude") - point.latitude)
    hav_dlon = haversine(col("longitude") - point.longitude)
    return chord_to_arc(
        2 * EARTH_RADIUS_KM * sqrt(hav_dlat + cos_lat_product * hav_dlon)
    )


def is_within(point: Point, radius_km: float) -> Column:
    """Return whether a row has a valid position at most ``radius_km`` from ``point``.

    The bounding box uses simple range predicates that are pushed down to the Parquet scan. Its
    longitude bounds are omitted when the circle contains a pole or crosses the antimeridian.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM + 1e-9
    lat_delta = math.degrees(angular_radius)
    in_bbox = col("latitude").between(
        point.latitude - lat_delta, point.latitude + lat_delta
    )
    if abs(point.latitude) + lat_delta < 89.999:
        lon_delta = math.degrees(
            math.asin(math.sin(angular_radius) / math.cos(math.radians(point.latitude)))
        )
        if abs(point.longitude) + lon_delta < 180:
            in_bbox &= col("longitude").between(
                point.longitude - lon_delta, point.longitude + lon_delta
            )
    return has_valid_position() & in_bbox & (distance_km(point) <= radius_km)


def cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in km, avoiding pole and antimeridian edge cases."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, in km."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * asin(
        when(chord_km > diameter, 1.0).otherwise(chord_km / diameter)
    )
