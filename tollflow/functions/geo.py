"""Distances between coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    isnan,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km, or null if a coordinate is null or not finite."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    clamped = greatest(lit(0.0), least(haversine, lit(1.0)))
    is_valid = haversine.isNotNull() & ~isnan(haversine)
    return when(is_valid, 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))
