"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check that latitude and longitude are in range. Null and NaN are never valid."""
    return lat.between(-90, 90) & lng.between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two ``lat``/``lng`` structs, or null if either is null."""
    lat_term = F.pow(F.sin(F.radians(end["lat"] - start["lat"]) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(end["lng"] - start["lng"]) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"])) * lng_term
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(start.isNotNull() & end.isNotNull(), distance)
