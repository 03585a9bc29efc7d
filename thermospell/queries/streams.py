"""Queries that backfill a streaming job's tables by replaying historical data, then return its result."""

from pyspark.sql import DataFrame, SparkSession

from thermospell.queries.shared_sql import CLEAN_READINGS, REPORTED_WAVES
from thermospell.sources.storage import new_scratch_path
from thermospell.sources.tables import read_table
from thermospell.streaming.readings import (
    DailyExtremes,
    DistinctReadings,
    DistrictHeat,
    LateReadings,
)
from thermospell.streaming.replay import replay
from thermospell.streaming.spells import OpenSpells, WaveAlerts


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned readings, regardless of how late the duplicates arrive."""
    scratch_dir = new_scratch_path(spark, "distinct-readings")
    return replay(
        spark, data_dir, "readings", DistinctReadings(spark, scratch_dir), scratch_dir
    )


STREAM_DISTINCT_READINGS_SQL = (
    f"WITH {CLEAN_READINGS} SELECT DISTINCT station, observed_at, tx, tn FROM clean"
)


def stream_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily extremes per station, updated incrementally with each micro-batch."""
    scratch_dir = new_scratch_path(spark, "daily-extremes")
    return replay(
        spark, data_dir, "readings", DailyExtremes(spark, scratch_dir), scratch_dir
    )


STREAM_DAILY_EXTREMES_SQL = f"""WITH {CLEAN_READINGS}
SELECT station, obs_date, max(tx) AS daily_max, min(tn) AS daily_min, count(*) AS readings,
    max(loaded_at) AS last_loaded_at
FROM clean GROUP BY ALL"""


def stream_district_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's sliding 24-hour windows with a peak of at least 30 degrees."""
    scratch_dir = new_scratch_path(spark, "district-heat")
    job = DistrictHeat(read_table(spark, data_dir, "stations"), scratch_dir)
    return replay(spark, data_dir, "readings", job, scratch_dir)


STREAM_DISTRICT_HEAT_SQL = f"""WITH {CLEAN_READINGS},
windowed AS (
    SELECT district, tx, time_bucket(INTERVAL 6 HOUR, observed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM clean JOIN stations USING (station) WHERE tx IS NOT NULL AND district IS NOT NULL)
SELECT district, window_start, max(tx) AS peak_tx, count(*) AS readings,
    count(*) FILTER (tx >= 30) AS tropical_readings
FROM windowed GROUP BY ALL HAVING peak_tx >= 30"""


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days to recompute because readings arrived behind their station's watermark."""
    scratch_dir = new_scratch_path(spark, "late-readings")
    return replay(
        spark, data_dir, "readings", LateReadings(spark, scratch_dir), scratch_dir
    )


STREAM_LATE_READINGS_SQL = f"""WITH {CLEAN_READINGS},
marked AS (
    SELECT *, max(observed_at) OVER (
        PARTITION BY station ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS mark
    FROM clean)
SELECT station, loaded_at, obs_date, count(*) AS late_rows,
    date_diff('second', min(observed_at), max(mark)) AS seconds_behind
FROM marked WHERE observed_at < mark - INTERVAL 24 HOUR GROUP BY ALL"""


def stream_wave_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alerts: one per wave, with the date on which it first met its definition."""
    scratch_dir = new_scratch_path(spark, "wave-alerts")
    return replay(
        spark, data_dir, "daily_reports", WaveAlerts(spark, scratch_dir), scratch_dir
    )


STREAM_WAVE_ALERTS_SQL = f"""WITH {REPORTED_WAVES},
progress AS (
    SELECT station, wave_type, from_date, obs_date AS confirmed_on,
        count(*) FILTER (is_special) OVER so_far AS special_days,
        if(wave_type = 'heatwave', max(daily_max) OVER so_far, min(daily_min) OVER so_far) AS extreme_so_far
    FROM days_in_waves WINDOW so_far AS (PARTITION BY station, from_date ORDER BY obs_date))
FROM progress WHERE confirmed_on - from_date >= 4 AND special_days >= 3
QUALIFY confirmed_on = min(confirmed_on) OVER (PARTITION BY station, from_date)"""


def stream_open_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's ongoing hot or cold spell, if any, and the days it still needs to qualify as a wave."""
    scratch_dir = new_scratch_path(spark, "open-spells")
    return replay(
        spark, data_dir, "daily_reports", OpenSpells(spark, scratch_dir), scratch_dir
    )


STREAM_OPEN_SPELLS_SQL = f"""WITH {REPORTED_WAVES},
latest AS (SELECT station, max(obs_date) AS to_date FROM maxima GROUP BY station)
SELECT station, to_date AS latest_date,
    CASE wave_type WHEN 'heatwave' THEN 'hot' WHEN 'coldwave' THEN 'cold' ELSE 'none' END AS spell,
    coalesce(s.duration, 0) AS duration, coalesce(s.special_days, 0) AS special_days,
    CASE WHEN spell <> 'none' THEN greatest(0, 5 - s.duration, 3 - s.special_days)::INT END AS days_to_wave
FROM latest LEFT JOIN spells s USING (station, to_date)"""
