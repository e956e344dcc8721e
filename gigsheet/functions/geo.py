"""Geospatial expressions on a spherical Earth. Points are ``struct<lat, lon>`` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, struct, when

EARTH_RADIUS_M = 6_371_000.0


def place(lat: Column, lon: Column) -> Column:
    """Build a point struct, or return null if either coordinate is missing or out of range."""
    is_valid = lat.between(-90, 90) & lon.between(-180, 180)
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))


def distance_m(a: Column, b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_a = radians(a["lat"])
    lat_b = radians(b["lat"])
    lat_term = sin((lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(b["lon"] - a["lon"]) / 2) ** 2
    haversine = lat_term + cos(lat_a) * cos(lat_b) * lon_term
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def whole_metres(a: Column, b: Column) -> Column:
    """Return the great-circle distance rounded to the nearest metre."""
    return floor(distance_m(a, b) + 0.5).cast("int")


def cartesian(point: Column) -> list[Column]:
    """Convert a point to Earth-centred ``[x, y, z]`` coordinates in metres.

    These have no discontinuities at the poles or the antimeridian.
    """
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_M * sin(lat)]
