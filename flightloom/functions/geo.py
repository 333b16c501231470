"""Column functions for great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

from flightloom.functions.numbers import clamp

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance between points given in degrees: exactly 0 if equal, null if any input is null."""
    latitude_scale = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_central_angle = _haversine(to_lat - from_lat) + latitude_scale * _haversine(
        to_lon - from_lon
    )
    # Floating-point error can push the value just outside [0, 1], where sqrt or asin is undefined.
    return 2 * EARTH_RADIUS_MILES * asin(sqrt(clamp(hav_central_angle, 0.0, 1.0)))


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
