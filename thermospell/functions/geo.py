"""Geospatial distance and grid indexing functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two coordinates given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(F.abs(lat_term + lon_term), lit(1.0))))


def grid_cell(latitude: Column, longitude: Column, cell_size_km: float) -> list[Column]:
    """Return a point's (x, y, z) cell indices in an Earth-centered 3D Cartesian grid.

    Points at most ``cell_size_km`` apart fall in the same or adjacent cells. Unlike with a latitude/longitude
    grid, this also holds at the poles and across the antimeridian.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [
        floor(component * (EARTH_RADIUS_KM / cell_size_km)) for component in unit_vector
    ]
