"""Spatial neighbour search for stations.

Stations with identical coordinates share a *site*, and distances are computed between sites. This avoids
generating a pair for every combination of co-located stations.
"""

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, explode, lit, zip_with

from thermospell.functions.geo import great_circle_km, grid_cell
from thermospell.functions.values import finite_or_null

NEIGHBOUR_RADIUS_KM = 30.0
# Sites with more stations than this have their series pre-aggregated before being joined to other sites.
DENSE_SITE_THRESHOLD = 8

_COORDINATE_COLUMNS = ("latitude", "longitude")


class SiteMap(NamedTuple):
    """Site membership and adjacency: ``members`` (station, site) and ``links`` (site, near_site, distance_km).

    Links are symmetric, and every site is linked to itself.
    """

    members: DataFrame
    links: DataFrame


def build_site_map(
    stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> SiteMap:
    """Assign stations with finite coordinates to sites, and link sites within ``radius_km`` of each other.

    Distances are computed only between sites in the same or adjacent grid cells, so the cost is linear
    rather than quadratic in the number of sites.
    """
    latitude, longitude = (col(name) for name in _COORDINATE_COLUMNS)
    station_sites = stations.filter(
        finite_or_null(latitude).isNotNull() & finite_or_null(longitude).isNotNull()
    ).withColumn("site", concat_ws(",", latitude, longitude))
    cell = array(*grid_cell(latitude, longitude, radius_km))
    sites = station_sites.select(
        "site", *_COORDINATE_COLUMNS, cell.alias("cell")
    ).distinct()
    offsets = lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    search_cells = sites.withColumn("step", explode(offsets)).withColumn(
        "near_cell", zip_with("cell", "step", lambda index, offset: index + offset)
    )
    candidate_sites = sites.toDF(*[f"near_{name}" for name in sites.columns])
    distance = great_circle_km(
        latitude, longitude, col("near_latitude"), col("near_longitude")
    )
    links = (
        search_cells.join(candidate_sites.hint("shuffle_hash"), "near_cell")
        .select("site", "near_site", distance.alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )
    return SiteMap(station_sites.select("station", "site"), links)


def join_sites(
    df: DataFrame, sites: SiteMap, crowd: int = DENSE_SITE_THRESHOLD
) -> DataFrame:
    """Inner join each row to its station's ``site``. ``crowd_size`` is set for sites with over ``crowd`` stations."""
    dense_sites = (
        sites.members.groupBy("site")
        .agg(count("*").alias("crowd_size"))
        .filter(col("crowd_size") > crowd)
    )
    return df.join(
        sites.members.join(dense_sites, "site", "left").hint("shuffle_hash"), "station"
    )
