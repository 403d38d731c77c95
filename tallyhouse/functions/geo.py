"""Coordinate and distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tallyhouse.functions.columns import ColumnOrName, as_column

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def earth_radius(unit: str) -> float:
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"Unknown distance unit {unit!r}; use 'mi' or 'km'.")
    return EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude and longitude, in degrees, are within range. NaN is out of range."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def haversine_distance(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points given in degrees."""
    radius = earth_radius(unit)
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    hav = _haversine(from_latitude, to_latitude)
    hav += cos_lat_product * _haversine(from_longitude, to_longitude)
    # Clamp to asin's domain: floating-point error can push the value above 1 for antipodal points.
    return asin(sqrt(when(hav.between(1, 2), 1.0).otherwise(hav))) * (2 * radius)


def unit_vector(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Cartesian (x, y, z) coordinates on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def _haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)
