"""Coordinate validation and distance expressions. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def in_range(lat: Column | str, lng: Column | str) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the haversine distance between two points given by column names. Identical points yield exactly 0."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
