"""Daily series: one row per ``station`` and ``obs_date``, with ``daily_max`` and ``daily_min``.

Rows are aggregated before they are partitioned by station. This leaves at most 366 rows per station and
year regardless of input size, so downstream steps can safely use a window over a whole station.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from thermospell.functions.values import finite_or_null
from thermospell.operators.packing import (
    partition_and_sort_by_station,
    pack_blocks,
    pack_years,
    unpack,
)

DAY_KEY = ["station", "obs_date"]
DAY_SCHEMA = "station string, obs_date date, daily_max double, daily_min double"
BLOCK_SCHEMA = (
    "station string, first_date date, daily_max array<double>, daily_min array<double>"
)

# Marks a date in a block that has a report but no maximum. Null means the date has no report.
_MISSING_MAX_SENTINEL = -math.inf


def days_from_readings(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the maximum tx, minimum tn, ``readings`` count and any extra aggregates per station and day."""
    return readings.groupBy(*DAY_KEY).agg(
        F.max("tx").alias("daily_max"),
        F.min("tn").alias("daily_min"),
        count("*").alias("readings"),
        *extra_aggs
    )


def combine_days(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial daily aggregates into one row per station and day."""
    return partials.groupBy(*DAY_KEY).agg(
        F.max("daily_max").alias("daily_max"),
        F.min("daily_min").alias("daily_min"),
        *extra_aggs
    )


def days_from_reports(reports: DataFrame) -> DataFrame:
    """Aggregate reports to the highest finite maximum and lowest finite minimum per station and day."""
    days = days_from_blocks(partition_and_sort_by_station(blocks_from_reports(reports)))
    return days.select(*DAY_KEY, "daily_max", "daily_min")


def blocks_from_reports(reports: DataFrame) -> DataFrame:
    """Aggregate reports like ``days_from_reports``, but return packed blocks."""
    cleaned_columns = {
        "daily_max": coalesce(
            finite_or_null(col("daily_max")), lit(_MISSING_MAX_SENTINEL)
        ),
        "daily_min": finite_or_null(col("daily_min")),
    }
    return pack_blocks(
        reports.withColumns(cleaned_columns), daily_max="max", daily_min="min"
    )


def days_from_blocks(blocks: DataFrame) -> DataFrame:
    """Unpack the output of ``blocks_from_reports`` into daily rows."""
    days = unpack(blocks, "daily_max", "daily_min")
    return days.withColumn("daily_max", nullif("daily_max", lit(_MISSING_MAX_SENTINEL)))


def compute_daily_maxima(
    reports: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Return only ``daily_max`` per station and day, omitting days that have no maximum.

    A report below ``threshold`` cannot be the maximum of a day that reaches it, so that filter is pushed
    down to the scan, before the shuffle.
    """
    if threshold is not None:
        reports = reports.filter(col("daily_max") >= threshold)
    return unpack(
        partition_and_sort_by_station(_pack_maxima_blocks(reports)), "daily_max"
    ).select(*DAY_KEY, "daily_max")


def pack_daily_maxima(reports: DataFrame) -> DataFrame:
    """Pack daily maxima by year into ``value``, the format used to compare neighbouring stations."""
    return pack_years(
        _pack_maxima_blocks(reports).withColumnRenamed("daily_max", "value"), "value"
    )


def _pack_maxima_blocks(reports: DataFrame) -> DataFrame:
    return pack_blocks(
        reports.filter(finite_or_null(col("daily_max")).isNotNull()), daily_max="max"
    )
