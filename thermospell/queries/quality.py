"""Data quality and profiling queries over the landed ``readings``."""

from pyspark.sql import DataFrame, SparkSession

from thermospell.operators import profiles, sensors
from thermospell.queries.inputs import read_clean
from thermospell.queries.readings import ALL_STATION_WAVES_SQL
from thermospell.queries.shared_sql import CLEAN_READINGS, WAVES_FROM_DAYS
from thermospell.sources.tables import read_table

_POINTS = f"""{CLEAN_READINGS},
points AS (
    SELECT *, lag(observed_at) OVER timeline AS previous_at, lag(tx) OVER timeline AS previous_tx,
        date_diff('second', previous_at, observed_at) AS pause
    FROM (SELECT station, observed_at, max(tx) AS tx FROM clean WHERE tx IS NOT NULL GROUP BY ALL)
    WINDOW timeline AS (PARTITION BY station ORDER BY observed_at))"""


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamp formats and the missing or unparseable values in each monthly file."""
    return profiles.profile_values(read_table(spark, data_dir, "readings"))


RAW_VALUE_PROFILE_SQL = f"""WITH {CLEAN_READINGS}
SELECT file_month, count(*) AS row_count,
    count(observed_at) FILTER (length(stamp) = 19) AS long_year_stamps,
    count(observed_at) FILTER (length(stamp) = 17) AS short_year_stamps,
    count(observed_at) FILTER (length(stamp) = 14) AS compact_stamps,
    row_count - count(observed_at) AS bad_stamps,
    2 * row_count - count(nullif(trim(tx_dryb_10, ' '), '')) - count(nullif(trim(tn_dryb_10, ' '), ''))
        AS empty_measures,
    2 * row_count - empty_measures - count(tx) - count(tn) AS bad_measures
FROM typed GROUP BY file_month"""


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of ten-minute intervals per station and month."""
    return profiles.compute_completeness(read_clean(spark, data_dir))


STATION_COMPLETENESS_SQL = f"""WITH {CLEAN_READINGS},
slotted AS (
    SELECT *, date_trunc('month', observed_at) AS month, time_bucket(INTERVAL 10 MINUTE, observed_at) AS slot
    FROM clean),
calendar AS (
    SELECT station, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM slotted GROUP BY station)
SELECT station, (year(month) * 100 + month(month))::INT AS obs_month, count(DISTINCT slot) AS filled_slots,
    filled_slots / (144 * day(last_day(month))) AS coverage, count(DISTINCT obs_date) AS days_with_tx,
    day(last_day(month)) - days_with_tx AS blind_days
FROM calendar LEFT JOIN (FROM slotted WHERE tx IS NOT NULL) USING (station, month) GROUP BY station, month"""


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per station and calendar month."""
    return profiles.estimate_seasonal_quantiles(read_clean(spark, data_dir))


def distinct_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of readings and station-days per month, per year and overall."""
    return profiles.estimate_distinct_counts(read_clean(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than a day, which can split or hide a wave."""
    return sensors.find_outages(read_clean(spark, data_dir))


STATION_OUTAGES_SQL = f"""WITH {_POINTS}
SELECT station, previous_at AS last_seen_at, observed_at AS back_at, pause AS gap_seconds,
    observed_at::DATE - previous_at::DATE - 1 AS lost_dates, previous_tx AS tx_before, tx AS tx_after
FROM points WHERE pause > 86400"""


def tropical_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings at or above 30 degrees that last at least an hour."""
    return sensors.find_hot_episodes(read_clean(spark, data_dir))


TROPICAL_EPISODES_SQL = f"""WITH {_POINTS},
labelled AS (
    SELECT *, count(*) FILTER (previous_tx < 30 OR pause > 21600)
        OVER (PARTITION BY station ORDER BY observed_at) AS episode
    FROM points WHERE tx >= 30)
SELECT station, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS points,
    max(tx) AS peak_tx
FROM labelled GROUP BY station, episode HAVING ended_at >= started_at + INTERVAL 1 HOUR"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported an identical temperature."""
    return sensors.find_stuck_periods(read_clean(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""WITH {_POINTS},
labelled AS (
    SELECT *, count(*) FILTER (previous_tx <> tx OR pause > 21600)
        OVER (PARTITION BY station ORDER BY observed_at) AS run
    FROM points)
SELECT station, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS points, tx
FROM labelled GROUP BY station, run, tx HAVING count(*) >= 4 AND ended_at >= started_at + INTERVAL 6 HOUR"""


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric readings that fail a quality check: out of range, minimum above maximum, or an isolated spike."""
    return (
        sensors.with_quality_flags(read_clean(spark, data_dir))
        .filter("is_faulty")
        .drop("is_faulty")
    )


READING_QUALITY_FLAGS_SQL = f"""WITH {CLEAN_READINGS},
instants AS (SELECT station, observed_at, max(tx) AS tx, min(tn) AS tn FROM clean GROUP BY ALL),
jumps AS (
    SELECT station, observed_at, round(tx - lag(tx) OVER timeline, 2) AS a, round(tx - lead(tx) OVER timeline, 2) AS b
    FROM instants WHERE tx BETWEEN -60 AND 60 WINDOW timeline AS (PARTITION BY station ORDER BY observed_at)
    QUALIFY lag(observed_at) OVER timeline >= observed_at - INTERVAL 6 HOUR
        AND lead(observed_at) OVER timeline <= observed_at + INTERVAL 6 HOUR)
SELECT station, observed_at, tx, tn, coalesce(abs(tx) > 60 OR abs(tn) > 60, false) AS out_of_range,
    coalesce(tn > tx, false) AS inverted, coalesce(a > 10 AND b > 10 OR a < -10 AND b < -10, false) AS spike
FROM instants LEFT JOIN jumps USING (station, observed_at) WHERE out_of_range OR inverted OR spike"""


def screened_wave_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the waves whose existence, duration or extreme temperature depends on flagged readings."""
    return sensors.find_waves_changed_by_screening(read_clean(spark, data_dir))


SCREENED_WAVE_CHANGES_SQL = f"""WITH {CLEAN_READINGS},
flagged AS ({READING_QUALITY_FLAGS_SQL}), raw_waves AS ({ALL_STATION_WAVES_SQL}),
days AS (
    SELECT station, obs_date, max(tx) AS daily_max, min(tn) AS daily_min
    FROM clean ANTI JOIN flagged USING (station, observed_at) GROUP BY ALL),
{WAVES_FROM_DAYS}
SELECT 'raw' AS found_in, * FROM (FROM raw_waves EXCEPT FROM waves)
UNION ALL
SELECT 'screened', * FROM (FROM waves EXCEPT FROM raw_waves)"""
