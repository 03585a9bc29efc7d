"""Detect spatial outliers by comparing a station's daily values with the median of its neighbours."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from thermospell.operators.daily import DAY_KEY, pack_daily_maxima
from thermospell.operators.packing import YEAR_DAYS, unpack
from thermospell.operators.sites import DENSE_SITE_THRESHOLD, SiteMap, join_sites
from thermospell.sources.storage import checkpoint

MIN_NEIGHBOURS = 3
MAX_DEVIATION = 8.0

_STATIONS_PER_SHARD = 4096
_SITE_YEAR_KEY = ["site", "first_date"]
_MEDIAN_STATS_FIELDS = {
    "pool_size": "bigint",
    "below": "double",
    "centre": "double",
    "above": "double",
}


def find_spatial_outliers(
    reports: DataFrame,
    sites: SiteMap,
    max_deviation: float = MAX_DEVIATION,
    crowd: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Return daily maxima that differ by more than ``max_deviation`` from the median of at least three neighbours."""
    neighbour_stats = with_neighbour_middle_values(
        pack_daily_maxima(reports), sites, MIN_NEIGHBOURS, crowd
    )
    median = (col("lower_middle") + col("upper_middle")) / 2
    deviation = col("value") - median
    # Rounding converts to decimal and is slow, so a cheap check first rules out days well below the threshold.
    is_outlier = (F.abs(deviation) > max_deviation - 1) & (
        F.abs(F.round(deviation, 3)) > max_deviation
    )
    return neighbour_stats.filter(is_outlier).select(
        *DAY_KEY,
        col("value").alias("daily_max"),
        "neighbours",
        median.alias("neighbour_median"),
        F.round(deviation, 3).alias("deviation"),
    )


def with_neighbour_middle_values(
    years: DataFrame,
    sites: SiteMap,
    min_neighbours: int,
    crowd: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Unpack yearly ``value`` arrays into daily rows with neighbour statistics, keeping days with enough neighbours.

    ``neighbours`` counts the other stations within the radius that have a value on that date. ``lower_middle``
    and ``upper_middle`` are their lower and upper medians, which are equal for an odd count.

    All stations at a site share the same pool of values, each excluding its own. Removing one value shifts the median
    by at most one rank, so the pool's three middle values give the leave-one-out median for every station.
    """
    num_shards = ceil(coalesce("crowd_size", lit(1)) / _STATIONS_PER_SHARD)
    sharded_years = checkpoint(
        join_sites(years, sites, crowd).withColumn(
            "shard", pmod(xxhash64("station"), num_shards)
        )
    )
    days = unpack(
        sharded_years.join(
            _compute_pool_median_stats(sharded_years, sites).hint("merge"),
            [*_SITE_YEAR_KEY, "shard"],
        ).repartition("station"),
        "value",
        *_MEDIAN_STATS_FIELDS,
    )
    value, pool_size, below, centre, above = (
        col(name) for name in ("value", *_MEDIAN_STATS_FIELDS)
    )
    lower = when(below < value, below).otherwise(centre)
    upper = (
        when(pool_size % 2 == 0, lower).when(centre < value, centre).otherwise(above)
    )
    return days.filter(pool_size > min_neighbours).select(
        *DAY_KEY,
        value,
        (pool_size - 1).alias("neighbours"),
        lower.alias("lower_middle"),
        upper.alias("upper_middle"),
    )


def _compute_pool_median_stats(sharded_years: DataFrame, sites: SiteMap) -> DataFrame:
    """Compute ``_MEDIAN_STATS_FIELDS`` for each site's daily pools as packed years, replicated per station shard.

    Each year is shuffled as a single row, and only to neighbouring sites that have data for that year. Dense sites
    contribute value counts instead of full series, so the pooled data does not grow with their station count.
    """
    is_dense = col("crowd_size").isNotNull()
    value_counts = (
        sharded_years.filter(is_dense)
        .select(*_SITE_YEAR_KEY, posexplode("value").alias("slot", "value"))
        .filter(col("value").isNotNull())
        .groupBy(*_SITE_YEAR_KEY, "slot", "value")
        .count()
        .groupBy(*_SITE_YEAR_KEY)
        .agg(collect_list(struct("slot", "value", "count")).alias("tallies"))
    )
    pool_inputs = (
        sharded_years.filter(~is_dense)
        .select(*_SITE_YEAR_KEY, "value")
        .unionByName(value_counts, allowMissingColumns=True)
    )
    site_years = sharded_years.groupBy(*_SITE_YEAR_KEY).agg(
        F.max("shard").alias("last_shard")
    )
    site_year_links = sites.links.join(site_years.hint("shuffle_hash"), "site")
    median_stats_udf = arrow_udf(
        _compute_batch_median_stats,
        ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _MEDIAN_STATS_FIELDS.items()
        ),
    )
    return (
        pool_inputs.withColumnRenamed("site", "near_site")
        .join(site_year_links.hint("shuffle_hash"), ["near_site", "first_date"])
        .groupBy(*_SITE_YEAR_KEY, "last_shard")
        .agg(
            *[flatten(collect_list(name)).alias(name) for name in ("value", "tallies")]
        )
        .withColumn("found", median_stats_udf("value", "tallies"))
        .select(
            *_SITE_YEAR_KEY,
            "found.*",
            explode(sequence(lit(0), "last_shard")).alias("shard"),
        )
    )


def _compute_batch_median_stats(series: pa.Array, tallies: pa.Array) -> pa.Array:
    stats = [
        _compute_median_stats(years.values, value_counts.values)
        for years, value_counts in zip(series, tallies)
    ]
    offsets = np.arange(len(stats) + 1) * YEAR_DAYS
    columns = [
        pa.ListArray.from_arrays(offsets, np.concatenate(field_arrays))
        for field_arrays in zip(*stats)
    ]
    return pa.StructArray.from_arrays(columns, list(_MEDIAN_STATS_FIELDS))


def _compute_median_stats(
    years: pa.Array, tallies: pa.StructArray
) -> tuple[np.ndarray, ...]:
    """Return daily pool sizes and middle values for one site-year, using cumulative counts sorted by day and value."""
    slots, values, counts = (field.to_numpy() for field in tallies.flatten())
    raw_values = years.to_numpy(zero_copy_only=False)
    valid_idx = np.flatnonzero(~np.isnan(raw_values))
    # Append a zero-count sentinel for ranks that fall past the end of the year.
    slots = np.concatenate([slots, valid_idx % YEAR_DAYS, [YEAR_DAYS]]).astype(np.int16)
    values = np.concatenate([values, raw_values[valid_idx], [0.0]])
    counts = np.concatenate([counts, np.ones_like(valid_idx), [0]])

    order = values.argsort()
    order = order[slots[order].argsort(kind="stable")]
    pool_sizes = np.bincount(slots, counts)[:YEAR_DAYS].astype(np.int64)
    ranks = pool_sizes.cumsum() - pool_sizes + pool_sizes // 2 + np.arange(3)[:, None]
    return pool_sizes, *values[order].take(
        np.searchsorted(counts[order].cumsum(), ranks), mode="clip"
    )
