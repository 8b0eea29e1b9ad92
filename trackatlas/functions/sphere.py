"""Distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from trackatlas.functions.grid import E7

EARTH_RADIUS_M = 6_371_000


def great_circle_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return ``great_circle_m`` as a SQL string, for use inside a larger expression."""
    haversine = f"""
        pow(sin(radians((({lat_b}) - ({lat_a})) / {2 * E7})), 2)
        + cos(radians(({lat_a}) / {E7})) * cos(radians(({lat_b}) / {E7}))
        * pow(sin(radians((({lon_b}) - ({lon_a})) / {2 * E7})), 2)
    """
    half_angle = f"atan2(sqrt({haversine}), sqrt(greatest(0D, 1 - ({haversine}))))"
    return f"({2 * EARTH_RADIUS_M} * {half_angle})"


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in metres between two points; null if one is missing.

    Coordinates are in degrees times 10^7.
    """
    return expr(great_circle_sql(lat_a, lon_a, lat_b, lon_b))
