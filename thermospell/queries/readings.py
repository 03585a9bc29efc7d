"""Queries that transform the landed ``readings`` into typed rows, daily aggregates and waves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thermospell.functions.months import MonthRange
from thermospell.functions.stamps import start_of_day
from thermospell.operators.cleaning import (
    DEFAULT_STATION,
    clean_readings,
    find_invalid_readings,
)
from thermospell.operators.daily import days_from_readings
from thermospell.operators.requests import validate_requests
from thermospell.operators.wave_analysis import summarize_heatwave_nights
from thermospell.operators.waves import find_waves
from thermospell.plans import merges
from thermospell.plans.reports import build_lake_report, store_readings_by_month
from thermospell.plans.requests import serve_requests
from thermospell.queries.inputs import read_clean
from thermospell.queries.shared_sql import (
    CLEAN_READINGS,
    DAYS_FROM_CLEAN,
    WAVES_FROM_DAYS,
    WAVES_FROM_LANDED,
)
from thermospell.sources.storage import new_scratch_path, write_table
from thermospell.sources.tables import read_table

REPORTED_MONTHS = MonthRange(199912, 200207)
FIRST_MERGED_LOAD = date(2002, 8, 15)


def _split_by_load_date(
    spark: SparkSession, data_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    readings = read_clean(spark, data_dir)
    is_before_cutoff = col("loaded_at") < start_of_day(day)
    return readings.filter(is_before_cutoff), readings.filter(~is_before_cutoff)


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed readings of all stations and return that table."""
    return write_table(
        read_clean(spark, data_dir), new_scratch_path(spark, "readings"), "clean"
    )


READINGS_CLEAN_SQL = f"""WITH {CLEAN_READINGS}
SELECT station, observed_at, obs_date, tx, tn, file_month, loaded_at FROM clean"""


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of the rows that cleaning drops or partly nulls out, with the reason."""
    invalid_readings = find_invalid_readings(read_table(spark, data_dir, "readings"))
    return write_table(
        invalid_readings, new_scratch_path(spark, "readings"), "quarantine"
    )


READINGS_QUARANTINE_SQL = f"""WITH {CLEAN_READINGS}
SELECT station, dtg, tx_dryb_10, tn_dryb_10, file_month,
    CASE WHEN coalesce(trim(station, ' '), '') = '' THEN 'no_station' WHEN observed_at IS NULL THEN 'bad_stamp'
        WHEN trim(tx_dryb_10, ' ') <> '' AND tx IS NULL OR trim(tn_dryb_10, ' ') <> '' AND tn IS NULL
            THEN 'bad_measure' END AS reason,
    reason <> 'bad_measure' AS dropped
FROM typed WHERE reason IS NOT NULL"""


def station_series(
    spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION
) -> DataFrame:
    """Return the date and both temperatures of every valid reading for one station."""
    return clean_readings(read_table(spark, data_dir, "readings"), station).select(
        "obs_date", "tx", "tn"
    )


STATION_SERIES_SQL = f"WITH {CLEAN_READINGS} SELECT obs_date, tx, tn FROM clean WHERE station = '260_T_a'"


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's daily maximum and minimum temperature and return that table."""
    days = days_from_readings(read_clean(spark, data_dir))
    return write_table(days, new_scratch_path(spark, "readings"), "daily")


DAILY_EXTREMES_SQL = f"WITH {CLEAN_READINGS}, {DAYS_FROM_CLEAN} FROM days"


def all_station_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heatwaves and coldwaves of every station in one pass over the readings."""
    return find_waves(days_from_readings(read_clean(spark, data_dir)))


ALL_STATION_WAVES_SQL = (
    f"WITH landed AS (FROM readings), {WAVES_FROM_LANDED} FROM waves"
)


def heatwave_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overnight low temperatures during each heatwave."""
    return summarize_heatwave_nights(read_clean(spark, data_dir))


HEATWAVE_NIGHTS_SQL = f"""WITH landed AS (FROM readings), {WAVES_FROM_LANDED},
lows AS (
    SELECT station, (observed_at - INTERVAL 20 HOUR)::DATE AS night, min(tn) AS low
    FROM clean WHERE tn IS NOT NULL AND hour(observed_at) NOT BETWEEN 8 AND 19 GROUP BY ALL)
SELECT w.station, from_date, to_date, count(low) AS nights, count(*) FILTER (low >= 20) AS warm_nights,
    max(low) AS highest_low, first(night ORDER BY low DESC, night) AS warmest_night
FROM waves w LEFT JOIN lows ON w.station = lows.station AND night BETWEEN from_date AND to_date
WHERE wave_type = 'heatwave' GROUP BY ALL"""


def lake_wave_report(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange = REPORTED_MONTHS,
    station: str = DEFAULT_STATION,
) -> DataFrame:
    """Write all readings partitioned by month, then report one station's waves from the partitions for ``months``."""
    lake_path = new_scratch_path(spark, "lake")
    store_readings_by_month(read_table(spark, data_dir, "readings"), lake_path)
    return build_lake_report(spark, lake_path, months, station)


LAKE_WAVE_REPORT_SQL = f"""
WITH landed AS (FROM readings WHERE file_month BETWEEN 199912 AND 200207), {WAVES_FROM_LANDED}
SELECT * EXCLUDE (station) FROM shown_waves WHERE station = '260_T_a'"""


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report request and return its status, station and month range."""
    return validate_requests(read_table(spark, data_dir, "wave_requests")).drop(
        "wave_type"
    )


REQUEST_VALIDATION_SQL = """
WITH filled AS (
    SELECT *, start_year::BIGINT AS y1, coalesce(start_month, 1) AS m1,
        end_year::BIGINT AS y2, coalesce(end_month, 12) AS m2
    FROM wave_requests)
SELECT request_id,
    CASE WHEN wave_type IS NULL OR wave_type NOT IN ('heatwave', 'coldwave') THEN 'unknown_type'
        WHEN y1 IS NULL OR y2 IS NULL THEN 'missing_year'
        WHEN least(m1, m2) < 1 OR greatest(m1, m2) > 12 THEN 'bad_month'
        WHEN (y2, m2) < (y1, m1) THEN 'end_before_start' ELSE 'ok' END AS status,
    coalesce(station, '260_T_a') AS station,
    CASE status WHEN 'ok' THEN y1 * 100 + m1 END AS first_month,
    CASE status WHEN 'ok' THEN y2 * 100 + m2 END AS last_month,
    CASE status WHEN 'ok' THEN (y2 - y1) * 12 + m2 - m1 + 1 END AS month_count
FROM filled"""


def request_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waves for each valid report request."""
    requests = read_table(spark, data_dir, "wave_requests")
    raw_readings = read_table(spark, data_dir, "readings")
    return serve_requests(requests, raw_readings, new_scratch_path(spark, "requests"))


REQUEST_WAVES_SQL = f"""WITH {CLEAN_READINGS}, checked AS ({REQUEST_VALIDATION_SQL}),
days AS (
    SELECT request_id AS station, obs_date, max(tx) AS daily_max, min(tn) AS daily_min
    FROM checked JOIN clean USING (station) WHERE file_month BETWEEN first_month AND last_month
    GROUP BY request_id, obs_date),
{WAVES_FROM_DAYS}
SELECT request_id, from_date, to_date, duration, special_days, extreme_temp
FROM waves JOIN wave_requests r ON waves.station = r.request_id AND waves.wave_type = r.wave_type"""


def readings_upsert(
    spark: SparkSession, data_dir: str, merged_from: date = FIRST_MERGED_LOAD
) -> DataFrame:
    """Store the latest version of each reading loaded before ``merged_from``, then upsert the rest."""
    table = merges.latest_readings_table(
        spark, new_scratch_path(spark, "latest-readings")
    )
    for batch in _split_by_load_date(spark, data_dir, merged_from):
        merges.upsert_readings(table, batch)
    return table.read()


READINGS_UPSERT_SQL = f"""WITH {CLEAN_READINGS}
SELECT station, observed_at, tx, tn, loaded_at, min(loaded_at) OVER versions AS first_loaded_at
FROM clean WINDOW versions AS (PARTITION BY station, observed_at)
QUALIFY row_number() OVER (versions ORDER BY loaded_at DESC, tx DESC NULLS LAST, tn DESC NULLS LAST) = 1"""


def daily_extremes_merge(
    spark: SparkSession, data_dir: str, merged_from: date = FIRST_MERGED_LOAD
) -> DataFrame:
    """Build the daily table from loads before ``merged_from``, merge in the rest, and report each row's outcome."""
    table = merges.daily_table(spark, new_scratch_path(spark, "days"))
    initial_batch, incremental_batch = _split_by_load_date(spark, data_dir, merged_from)
    merges.merge_into_days(table, initial_batch)
    days_before = table.read()
    merges.merge_into_days(table, incremental_batch)
    return merges.compare_days(days_before, table.read())


DAILY_EXTREMES_MERGE_SQL = f"""WITH {CLEAN_READINGS}
SELECT station, obs_date, max(tx) AS daily_max, min(tn) AS daily_min,
    CASE WHEN NOT bool_or(is_old) THEN 'inserted'
        WHEN max(tx) FILTER (is_old) IS DISTINCT FROM daily_max
            OR min(tn) FILTER (is_old) IS DISTINCT FROM daily_min THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM (SELECT *, loaded_at < '2002-08-15' AS is_old FROM clean) GROUP BY station, obs_date"""
