"""Coordinate validation and distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from vasculum.columns import LATITUDE, LONGITUDE, quoted

EARTH_RADIUS_KM = 6371.0

_COORDINATES_NOT_NULL = f"{LATITUDE} IS NOT NULL AND {LONGITUDE} IS NOT NULL"


def has_coordinates() -> Column:
    """Check that neither coordinate is null or NaN, regardless of range. Never returns null."""
    return expr(
        f"{_COORDINATES_NOT_NULL} AND NOT isnan({LATITUDE}) AND NOT isnan({LONGITUDE})"
    )


def has_coordinates_in_range() -> Column:
    """Check that both coordinates are present and in range. Never returns null."""
    return expr(
        f"{_COORDINATES_NOT_NULL} AND {LATITUDE} BETWEEN -90 AND 90 AND {LONGITUDE} BETWEEN -180 AND 180"
    )


def has_usable_coordinates() -> Column:
    """Check that coordinates are in range, not (0, 0) and not flagged for geospatial issues. Never returns null."""
    return has_coordinates_in_range() & expr(
        f"({LATITUDE} <> 0 OR {LONGITUDE} <> 0) AND hasgeospatialissues IS NOT TRUE"
    )


def distance_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(
        quoted, (latitude, longitude, other_latitude, other_longitude)
    )
    lat_term, lon_term = (
        f"pow(sin(radians({end} - {start}) / 2), 2)"
        for start, end in ((lat1, lat2), (lon1, lon2))
    )
    haversine = (
        f"abs({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term})"
    )
    return expr(
        f"2 * {EARTH_RADIUS_KM}D * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine})))"
    )
