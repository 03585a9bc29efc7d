"""Analyses at the grain of individual readings.

A station's readings are never collected in a single task: they are either aggregated by day first or
partitioned into time chunks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    unix_seconds,
    when,
)

from thermospell.functions.stamps import DAY, HOUR, seconds_between, utc_date
from thermospell.operators.daily import DAY_KEY, days_from_readings
from thermospell.operators.joins import prefilter_by_keys
from thermospell.operators.rules import HEATWAVE
from thermospell.operators.runs import CHUNK_SECONDS, find_point_runs
from thermospell.operators.spreading import repartition_by_size
from thermospell.operators.waves import WAVE_KEY, WAVE_VALUE_COLUMNS, find_waves
from thermospell.sources.storage import checkpoint

# Readings further apart than this are not treated as continuous: the temperature between them is unknown.
MAX_GAP_SECONDS = 6 * HOUR
MIN_EPISODE_SECONDS = HOUR
MIN_STUCK_SPAN = 6 * HOUR
MIN_STUCK_POINTS = 4
PLAUSIBLE_DEGREES = 60
SPIKE_DEGREES = 10


def aggregate_by_timestamp(readings: DataFrame) -> DataFrame:
    """Return one row per station and ``observed_at``, with the maximum ``tx`` and minimum ``tn``."""
    # The key is nearly unique, so map-side aggregation would only consume memory. Repartition first to avoid it.
    return _aggregate_extremes(repartition_by_size(readings, "station", "observed_at"))


def _aggregate_extremes(readings: DataFrame, *extra_keys: str) -> DataFrame:
    return readings.groupBy("station", "observed_at", *extra_keys).agg(
        F.max("tx").alias("tx"), F.min("tn").alias("tn")
    )


def get_tx_points(readings: DataFrame) -> DataFrame:
    """Return the maximum ``tx`` per station and timestamp, excluding nulls."""
    return aggregate_by_timestamp(readings).filter(col("tx").isNotNull()).drop("tn")


def find_hot_episodes(
    readings: DataFrame, threshold: float = HEATWAVE.special.limit
) -> DataFrame:
    """Find continuous periods of at least an hour in which every reading is at or above ``threshold``.

    A cooler reading only matters between two hot ones, in which case it shares a date with one of them. All
    other dates can therefore be filtered out before the shuffle. If there are too many hot station-date keys
    to broadcast, dates on which no station was hot are still filtered out.
    """
    is_hot = col("tx") >= threshold
    hot_days = checkpoint(readings.filter(is_hot).select(*DAY_KEY).distinct())
    candidates = prefilter_by_keys(
        readings, hot_days, hot_days.select("obs_date").distinct()
    )
    return find_point_runs(
        get_tx_points(candidates),
        when(is_hot, True),
        MAX_GAP_SECONDS,
        MIN_EPISODE_SECONDS,
    ).drop("state")


def find_stuck_periods(readings: DataFrame) -> DataFrame:
    """Find periods of at least four readings and six hours in which ``tx`` is constant."""
    runs = find_point_runs(
        get_tx_points(readings), col("tx"), MAX_GAP_SECONDS, MIN_STUCK_SPAN
    )
    return runs.filter(col("points") >= MIN_STUCK_POINTS).select(
        "station", "started_at", "ended_at", "points", col("state").alias("tx")
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between consecutive readings with a non-null ``tx``.

    Such a gap always crosses a date boundary, so only each date's first and last readings are shuffled.
    """
    has_tx = col("tx").isNotNull()
    daily_bounds = (
        readings.groupBy(*DAY_KEY)
        .agg(
            F.min(
                when(has_tx, struct("observed_at", (-col("tx")).alias("minus_tx")))
            ).alias("first"),
            F.max(when(has_tx, struct("observed_at", "tx"))).alias("last"),
        )
        .filter(col("first").isNotNull())
        .withColumn(
            "before",
            lag("last").over(Window.partitionBy("station").orderBy("obs_date")),
        )
    )
    gap_start = col("before.observed_at")
    gap_end = col("first.observed_at")
    gap_seconds = seconds_between(gap_start, gap_end)
    return daily_bounds.filter(gap_seconds > DAY).select(
        "station",
        gap_start.alias("last_seen_at"),
        gap_end.alias("back_at"),
        gap_seconds.alias("gap_seconds"),
        (datediff("obs_date", utc_date(gap_start)) - 1)
        .cast("bigint")
        .alias("lost_dates"),
        col("before.tx").alias("tx_before"),
        (-col("first.minus_tx")).alias("tx_after"),
    )


def with_quality_flags(
    readings: DataFrame, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Aggregate readings by station and timestamp, and add data quality flags.

    The flags are ``out_of_range``, ``inverted``, ``spike`` and ``is_faulty`` (any of the three). A spike is far
    above or far below both the previous and the next plausible reading. Readings near a chunk boundary are
    replicated into the adjacent chunk so that both neighbours are available to the window.
    """
    tx = col("tx")
    tn = col("tn")
    observed_at = col("observed_at")
    first_chunk, primary_chunk, last_chunk = (
        floor((unix_seconds(observed_at) + offset) / chunk_seconds)
        for offset in (-MAX_GAP_SECONDS, 0, MAX_GAP_SECONDS)
    )
    is_plausible = F.abs(tx) <= PLAUSIBLE_DEGREES
    window = Window.partitionBy("station", "chunk", "plausible").orderBy(observed_at)

    def get_tx_delta(shift: Callable[[Column], Column]) -> Column:
        within_max_gap = (
            F.abs(seconds_between(shift(observed_at).over(window), observed_at))
            <= MAX_GAP_SECONDS
        )
        return when(within_max_gap, tx - shift(tx).over(window))

    prev_delta = col("rise_from_previous")
    next_delta = col("rise_from_next")
    min_delta = least(F.abs(prev_delta), F.abs(next_delta))
    flags = {
        "out_of_range": greatest(F.abs(tx), F.abs(tn)) > PLAUSIBLE_DEGREES,
        "inverted": tn > tx,
        "spike": is_plausible
        & (prev_delta * next_delta > SPIKE_DEGREES**2)
        & (F.round(min_delta, 2) > SPIKE_DEGREES),
    }
    chunked_readings = readings.withColumn(
        "chunk", explode(sequence(first_chunk, last_chunk))
    )
    return (
        _aggregate_extremes(
            repartition_by_size(chunked_readings, "station", "chunk"), "chunk"
        )
        .withColumn("plausible", is_plausible)
        .withColumns(
            {
                "rise_from_previous": get_tx_delta(lag),
                "rise_from_next": get_tx_delta(lead),
            }
        )
        .filter(col("chunk") == primary_chunk)
        .select(
            "station",
            observed_at,
            tx,
            tn,
            *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()]
        )
        .withColumn("is_faulty", greatest(*flags))
    )


def find_waves_changed_by_screening(readings: DataFrame) -> DataFrame:
    """Find waves that differ once faulty readings are excluded. ``found_in`` is 'raw' or 'screened'."""
    is_valid = ~col("is_faulty")
    days = days_from_readings(
        with_quality_flags(readings).withColumn(
            "obs_date", utc_date(col("observed_at"))
        ),
        F.max(when(is_valid, col("tx"))).alias("screened_max"),
        F.min(when(is_valid, col("tn"))).alias("screened_min"),
    )
    unpivot_expr = stack(
        lit(2),
        lit("raw"),
        "daily_max",
        "daily_min",
        lit("screened"),
        "screened_max",
        "screened_min",
    )
    series = days.select(
        *DAY_KEY, unpivot_expr.alias("found_in", "daily_max", "daily_min")
    )
    return (
        find_waves(series, keys=["found_in", "station"])
        .groupBy(*WAVE_KEY, *WAVE_VALUE_COLUMNS)
        .agg(count("*").alias("sets"), F.min("found_in").alias("found_in"))
        .filter(col("sets") == 1)
        .select("found_in", *WAVE_KEY, *WAVE_VALUE_COLUMNS)
    )
