"""Interpolate daily extremes onto a regular latitude/longitude grid by inverse distance weighting (IDW).

The grid is partitioned into tiles. A site's daily rows are replicated to the few tiles within its radius instead of
to about forty grid points, and each tile-year is interpolated by matrix multiplication. Co-located stations are
pre-aggregated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    atan2,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    transform,
    when,
    year,
)

from thermospell.functions.geo import EARTH_RADIUS_KM
from thermospell.functions.values import finite_or_null
from thermospell.operators.rules import MEASURES
from thermospell.operators.sites import NEIGHBOUR_RADIUS_KM

POINT_KEY = ["lat_index", "lon_index"]
POINTS_PER_DEGREE = 10
MIN_STATIONS = 3
# Distances are clamped to this minimum when computing weights.
MIN_DISTANCE_KM = 1.0

_TILE_POINTS = 10
_POLE = 90 * POINTS_PER_DEGREE
_HALF_TURN = 180 * POINTS_PER_DEGREE
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_GRID_DAY_SCHEMA = (
    "lat_index int, lon_index int, obs_date date, daily_max double, daily_min double"
)


def interpolate_to_grid(
    days: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Interpolate daily extremes at each grid point. Grid indices are degrees multiplied by ten.

    Each value is the inverse-squared-distance weighted mean of the stations within ``radius_km``, rounded to six
    decimals, or null if fewer than three stations have a value. Stations without coordinates are excluded.
    """
    station_coords = stations.select(
        "station",
        *[finite_or_null(col(name)).alias(name) for name in _COORDINATE_COLUMNS],
    ).dropna()
    aggregates = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in MEASURES
        for agg_func in (F.sum, count)
    ]
    site_days = (
        days.join(station_coords, "station")
        .groupBy(*_COORDINATE_COLUMNS, "obs_date")
        .agg(*aggregates)
    )
    tiled_days = site_days.join(
        _find_tiles_in_radius(
            station_coords.select(*_COORDINATE_COLUMNS).distinct(), radius_km
        ),
        _COORDINATE_COLUMNS,
    )
    tile_years = tiled_days.withColumn("year", year("obs_date")).groupBy(
        "south", "west", "year"
    )
    return tile_years.applyInArrow(
        lambda table: _interpolate_tile(table, radius_km), _GRID_DAY_SCHEMA
    )


def _find_tiles_in_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Pair each site with every tile (``south``, ``west``) that intersects the bounding box of its search radius."""
    lat, lon = (radians(name) for name in _COORDINATE_COLUMNS)
    # Wrap out-of-range coordinates into the standard latitude and longitude ranges.
    lat, lon = asin(sin(lat)), atan2(cos(lat) * sin(lon), cos(lat) * cos(lon))
    angular_radius = lit(radius_km / EARTH_RADIUS_KM + 1e-6)
    lon_radius = when(
        sin(angular_radius) < cos(lat), asin(sin(angular_radius) / cos(lat))
    ).otherwise(np.pi)

    def get_tile_starts(centre: Column, radius: Column) -> Column:
        first, last = (
            floor(degrees(centre + sign * radius) * POINTS_PER_DEGREE / _TILE_POINTS)
            for sign in (-1, 1)
        )
        return sequence(first * _TILE_POINTS, last * _TILE_POINTS, lit(_TILE_POINTS))

    def wrap_lon_index(index: Column) -> Column:
        return pmod(index + _HALF_TURN, 2 * _HALF_TURN) - _HALF_TURN

    west_indices = transform(get_tile_starts(lon, lon_radius), wrap_lon_index)
    tiles = sites.withColumn("south", explode(get_tile_starts(lat, angular_radius)))
    return tiles.withColumn("west", explode(array_distinct(west_indices)))


def _interpolate_tile(table: pa.Table, radius_km: float) -> pa.Table:
    """Interpolate one tile, returning a row for each grid point and date with at least one value."""
    site_coords, site_idx = np.unique(
        table["latitude"].to_numpy() + 1j * table["longitude"].to_numpy(),
        return_inverse=True,
    )
    dates, date_idx = np.unique(table["obs_date"].to_numpy(), return_inverse=True)
    lat_offset, lon_offset = np.indices((_TILE_POINTS, _TILE_POINTS), np.int32).reshape(
        2, -1
    )
    lat_index = lat_offset + table["south"][0].as_py()
    lon_index = lon_offset + table["west"][0].as_py()

    lat, lon = (
        np.radians(index[:, None] / POINTS_PER_DEGREE)
        for index in (lat_index, lon_index)
    )
    site_lat = np.radians(site_coords.real)
    site_lon = np.radians(site_coords.imag)
    haversine = (
        np.sin((lat - site_lat) / 2) ** 2
        + np.cos(lat) * np.cos(site_lat) * np.sin((lon - site_lon) / 2) ** 2
    )
    distances = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.abs(haversine).clip(max=1)))
    in_radius = (distances <= radius_km) & (np.abs(lat_index[:, None]) <= _POLE)
    weights = in_radius / np.maximum(distances, MIN_DISTANCE_KM) ** 2

    means = np.full((len(MEASURES), len(weights), len(dates)), np.nan)
    for name, mean in zip(MEASURES, means):
        sums, counts = np.zeros((2, len(site_coords), len(dates)))
        sums[site_idx, date_idx], counts[site_idx, date_idx] = (
            table[f"sum_{name}"].fill_null(0),
            table[f"count_{name}"],
        )
        np.divide(
            weights @ sums,
            weights @ counts,
            out=mean,
            where=in_radius @ counts >= MIN_STATIONS,
        )
    valid_point_idx, valid_date_idx = np.nonzero(~np.isnan(means).all(axis=0))
    values = [
        pa.array(mean[valid_point_idx, valid_date_idx].round(6), from_pandas=True)
        for mean in means
    ]
    return pa.table(
        [
            lat_index[valid_point_idx],
            lon_index[valid_point_idx],
            dates[valid_date_idx],
            *values,
        ],
        [*POINT_KEY, "obs_date", *MEASURES],
    )
