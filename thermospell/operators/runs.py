"""Find maximal runs (gaps and islands) in time series, at daily or per-reading granularity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    unix_date,
    unix_seconds,
)

from thermospell.functions.stamps import DAY, seconds_between
from thermospell.operators.spreading import repartition_by_size

CHUNK_SECONDS = 7 * DAY


def label_day_runs(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run_id`` shared by consecutive ``obs_date`` values within a key. Dates must be unique per key.

    Date and row number both increase by one within a run, so their difference changes only at a gap.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return days.withColumn("run_id", unix_date("obs_date") - rank)


def summarize_runs(
    labelled_days: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key and ``run_id`` with ``from_date``, ``to_date``, ``duration`` and the ``aggregates``."""
    return (
        labelled_days.groupBy(*keys, "run_id")
        .agg(
            F.min("obs_date").alias("from_date"),
            F.max("obs_date").alias("to_date"),
            count("*").alias("duration"),
            *aggregates,
        )
        .drop("run_id")
    )


def find_day_runs(
    days: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive dates for each key; see ``summarize_runs``."""
    return summarize_runs(label_day_runs(days, keys), keys, *aggregates)


def label_runs(df: DataFrame, window: WindowSpec, continues_run: Column) -> DataFrame:
    """Add a ``run_id`` that increments at each row in ``window`` where ``continues_run`` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start_flags = df.withColumn("run_id", ~continues_run.eqNullSafe(True))
    return with_start_flags.withColumn(
        "run_id", count_if("run_id").over(cumulative_window)
    )


def find_point_runs(
    points: DataFrame,
    state: Column,
    max_gap: int,
    min_duration: int,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Find each station's maximal runs of consecutive points with the same non-null ``state``.

    ``points`` has one ``tx`` per ``station`` and ``observed_at``. A gap of more than ``max_gap`` seconds
    ends a run, and runs shorter than ``min_duration`` seconds are dropped. The result has ``station``,
    ``state``, ``started_at``, ``ended_at``, ``points`` and ``peak_tx``.

    A single station may have too much data for one task, so runs are first found within time chunks. Only
    partial runs that are long enough or touch a chunk boundary are then merged per station, so their
    count is bounded by the time range rather than by the number of readings.
    """
    observed_at = col("observed_at")
    current_state = col("state")
    meets_min_duration = (
        seconds_between(col("started_at"), col("ended_at")) >= min_duration
    )

    def continues_previous(window: WindowSpec, end: Column, start: Column) -> Column:
        same_state = lag(current_state).over(window) == current_state
        return same_state & (seconds_between(lag(end).over(window), start) <= max_gap)

    chunk_window = Window.partitionBy("station", "chunk").orderBy(observed_at)
    # A point with none of these flags is a single-point run that is too short to keep. The first and last points
    # of a chunk are kept even if their state is null, because they separate the runs on either side.
    keep_flags = {
        "opens": lag(observed_at).over(chunk_window).isNull(),
        "closes": lead(observed_at).over(chunk_window).isNull(),
        "continues": continues_previous(chunk_window, observed_at, observed_at),
        "may_go_on": (lead(current_state).over(chunk_window) == current_state)
        | lit(min_duration <= 0),
    }
    chunked = points.withColumns(
        {"state": state, "chunk": floor(unix_seconds(observed_at) / chunk_seconds)}
    )
    candidates = (
        repartition_by_size(chunked, "station", "chunk")
        .withColumns(keep_flags)
        .filter(greatest(*keep_flags))
    )
    partial_runs = (
        label_runs(candidates, chunk_window, col("continues"))
        .groupBy("station", "chunk", "run_id", "state")
        .agg(
            F.min(observed_at).alias("started_at"),
            F.max(observed_at).alias("ended_at"),
            count("*").alias("points"),
            F.max("tx").alias("peak_tx"),
            bool_or("opens").alias("opens"),
            bool_or("closes").alias("closes"),
        )
        .filter(col("opens") | col("closes") | meets_min_duration)
    )
    station_window = Window.partitionBy("station").orderBy("started_at")
    at_chunk_boundary = col("opens") & lag("closes").over(station_window)
    continues_run = at_chunk_boundary & continues_previous(
        station_window, col("ended_at"), col("started_at")
    )
    return (
        label_runs(partial_runs, station_window, continues_run)
        .groupBy("station", "run_id", "state")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
            F.max("peak_tx").alias("peak_tx"),
        )
        .filter(meets_min_duration & current_state.isNotNull())
        .drop("run_id")
    )
