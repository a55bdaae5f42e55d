"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6_371.0


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    lat_a, lng_a, lat_b, lng_b = map(radians, (from_lat, from_lng, to_lat, to_lng))
    lat_term = sin((lat_b - lat_a) / 2) ** 2
    lng_term = cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
    # Clamp to [0, 1]: floating-point error can push the sum outside the domain of sqrt and asin.
    haversine = greatest(least(lat_term + lng_term, lit(1.0)), lit(0.0))
    has_coordinates = (lat_a + lng_a + lat_b + lng_b).isNotNull()
    return when(has_coordinates, 2 * EARTH_RADIUS_KM * asin(sqrt(haversine)))
