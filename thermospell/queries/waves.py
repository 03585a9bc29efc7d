"""Heatwave and coldwave queries over ``daily_reports``."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thermospell.functions.stamps import start_of_day
from thermospell.operators import wave_analysis
from thermospell.operators.daily import days_from_reports
from thermospell.operators.rules import COLDWAVE, HEATWAVE, rules_from_table
from thermospell.operators.waves import find_waves, build_wave_calendar
from thermospell.plans import merges
from thermospell.queries.inputs import read_days, read_maxima
from thermospell.queries.shared_sql import REPORTED_DAYS, REPORTED_WAVES
from thermospell.sources.exports import EXPORT_OPTIONS, export_waves
from thermospell.sources.storage import checkpoint, new_scratch_path
from thermospell.sources.tables import read_table

PERIOD_START = date(1999, 8, 1)
PERIOD_END = date(2004, 7, 31)
FIRST_MERGED_REPORT = date(2004, 8, 15)
SWEPT_LIMITS = (23, 24, 25, 26, 27)
SWEPT_LENGTHS = (3, 5, 7)


def reporting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's runs of consecutive reported days. Waves can only be detected within these runs."""
    return wave_analysis.find_streaks(read_maxima(spark, data_dir))


REPORTING_STREAKS_SQL = f"""WITH {REPORTED_DAYS},
labelled AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station ORDER BY obs_date))::INT AS run FROM maxima)
SELECT station, min(obs_date) AS from_date, max(obs_date) AS to_date, count(*) AS duration,
    run - lag(run) OVER (PARTITION BY station ORDER BY run) AS gap_before
FROM labelled GROUP BY station, run"""


def heatwaves_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least five days reaching 25 degrees, including at least three reaching 30."""
    return find_waves(
        read_maxima(spark, data_dir, HEATWAVE.qualify.limit), [HEATWAVE]
    ).drop("wave_type")


HEATWAVES_BY_STATION_SQL = f"""WITH {REPORTED_WAVES}
SELECT * EXCLUDE (wave_type) FROM waves WHERE wave_type = 'heatwave'"""


def coldwaves_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least five days that stay below 0 degrees, including at least three with a minimum below -10."""
    return find_waves(read_days(spark, data_dir), [COLDWAVE]).drop("wave_type")


COLDWAVES_BY_STATION_SQL = f"""WITH {REPORTED_WAVES}
SELECT * EXCLUDE (wave_type) FROM waves WHERE wave_type = 'coldwave'"""


def rule_driven_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves for every rule in ``wave_rules``, so that new definitions need no code changes."""
    rules = rules_from_table(read_table(spark, data_dir, "wave_rules"))
    waves = find_waves(read_days(spark, data_dir), rules)
    return waves.select(col("wave_type").alias("rule_name"), "*").drop("wave_type")


_PASSES = """CASE {0}_op WHEN '<' THEN {0}_value < {0}_limit WHEN '<=' THEN {0}_value <= {0}_limit
    WHEN '>' THEN {0}_value > {0}_limit WHEN '>=' THEN {0}_value >= {0}_limit END"""

RULE_DRIVEN_WAVES_SQL = f"""WITH {REPORTED_DAYS},
measures AS (UNPIVOT days ON daily_max, daily_min INTO NAME qualify_measure VALUE qualify_value),
tested AS (
    SELECT *, if(special_measure = 'daily_max', daily_max, daily_min) AS special_value,
        if(extreme_measure = 'daily_max', daily_max, daily_min) AS extreme_value,
        obs_date - (row_number() OVER (PARTITION BY rule_name, station ORDER BY obs_date))::INT AS run
    FROM days JOIN measures USING (station, obs_date) JOIN wave_rules USING (qualify_measure)
    WHERE {_PASSES.format("qualify")} AND special_op IN ('<', '<=', '>', '>=')
        AND special_measure IN ('daily_max', 'daily_min') AND extreme_measure IN ('daily_max', 'daily_min')
        AND extreme_kind IN ('highest', 'lowest'))
SELECT rule_name, station, min(obs_date) AS from_date, max(obs_date) AS to_date, count(*) AS duration,
    count(*) FILTER ({_PASSES.format("special")}) AS special_days,
    if(extreme_kind = 'highest', max(extreme_value), min(extreme_value)) AS extreme_temp
FROM tested GROUP BY rule_name, station, run, extreme_kind, min_days, min_special
HAVING duration >= min_days AND special_days >= min_special"""


def wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a calendar with one row per wave day, for joining with health, energy or harvest data."""
    return build_wave_calendar(read_days(spark, data_dir))


WAVE_DAYS_SQL = f"""WITH {REPORTED_WAVES}
SELECT station, obs_date, wave_type, from_date, (obs_date - from_date + 1)::INT AS day_no, is_special,
    count(*) FILTER (is_special) OVER (wave ORDER BY obs_date) AS special_so_far,
    obs_date = min(obs_date) FILTER (if(wave_type = 'heatwave', daily_max, daily_min) = extreme_temp) OVER wave
        AS is_peak
FROM days_in_waves WINDOW wave AS (PARTITION BY station, from_date)"""


def near_miss_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells one day short of qualifying as a wave, and flag those adjacent to missing data."""
    return wave_analysis.find_near_misses(read_days(spark, data_dir))


NEAR_MISS_SPELLS_SQL = f"""WITH {REPORTED_WAVES}
SELECT * EXCLUDE (extreme_temp),
    CASE WHEN special_days >= 3 THEN 'days' WHEN duration >= 5 THEN 'special_days' ELSE 'both' END AS lacks,
    (SELECT count(*) < 2 FROM maxima m
        WHERE m.station = s.station AND obs_date IN (from_date - 1, to_date + 1)) AS borders_gap
FROM spells s WHERE duration >= 4 AND special_days >= 2 AND (duration < 5 OR special_days < 3)"""


def gap_tolerant_heatwaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heatwaves, allowing single-day reporting gaps."""
    return wave_analysis.find_gap_tolerant_heatwaves(read_maxima(spark, data_dir))


GAP_TOLERANT_HEATWAVES_SQL = f"""WITH {REPORTED_DAYS},
hot AS (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS step,
        EXISTS (FROM maxima y WHERE y.station = m.station AND y.obs_date = m.obs_date - 1) AS yesterday_known
    FROM maxima m WHERE daily_max >= 25),
labelled AS (
    SELECT *, count(*) FILTER (step > 2 OR step = 2 AND yesterday_known)
        OVER (PARTITION BY station ORDER BY obs_date) AS chain
    FROM hot)
SELECT station, min(obs_date) AS from_date, max(obs_date) AS to_date, count(*) AS hot_days,
    count(*) FILTER (daily_max >= 30) AS special_days, to_date - from_date + 1 - hot_days AS bridged_days,
    max(daily_max) AS extreme_temp
FROM labelled GROUP BY station, chain HAVING hot_days >= 5 AND special_days >= 3"""


def range_edge_waves(
    spark: SparkSession,
    data_dir: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Return the full waves overlapping a date range, flagging those a run over that range would truncate or miss."""
    return wave_analysis.find_overlapping_waves(read_days(spark, data_dir), first, last)


RANGE_EDGE_WAVES_SQL = f"""WITH {REPORTED_WAVES}
SELECT station, wave_type, from_date, to_date, duration, count(*) AS days_inside,
    count(*) FILTER (is_special) AS special_inside,
    CASE WHEN days_inside = duration THEN 'whole' WHEN days_inside >= 5 AND special_inside >= 3 THEN 'cut'
        ELSE 'missed' END AS effect
FROM days_in_waves WHERE obs_date BETWEEN '1999-08-01' AND '2004-07-31'
GROUP BY station, wave_type, from_date, to_date, duration"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heatwaves for each combination of temperature threshold and minimum duration."""
    maxima = read_maxima(spark, data_dir, min(SWEPT_LIMITS))
    return wave_analysis.compute_heatwave_sensitivity(
        maxima, SWEPT_LIMITS, SWEPT_LENGTHS
    )


THRESHOLD_SWEEP_SQL = f"""WITH {REPORTED_DAYS},
grid AS (SELECT *, unnest([3, 5, 7]) AS min_days FROM unnest([23, 24, 25, 26, 27]) t(qualify_limit)),
labelled AS (
    SELECT *, obs_date - (row_number()
        OVER (PARTITION BY qualify_limit, min_days, station ORDER BY obs_date))::INT AS run
    FROM maxima JOIN grid ON daily_max >= qualify_limit),
runs AS (
    SELECT qualify_limit, min_days, station, run, count(*) AS duration FROM labelled GROUP BY ALL
    HAVING duration >= min_days AND count(*) FILTER (daily_max >= qualify_limit + 5) >= 3)
SELECT qualify_limit, min_days, count(run) AS waves, count(DISTINCT station) AS station_count,
    coalesce(sum(duration), 0)::BIGINT AS wave_days, coalesce(max(duration), 0) AS longest
FROM grid LEFT JOIN runs USING (qualify_limit, min_days) GROUP BY ALL"""


def wave_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count threshold days, waves and wave days per station and year, including years without waves."""
    return wave_analysis.summarize_by_year(read_days(spark, data_dir))


WAVE_YEAR_SUMMARY_SQL = f"""WITH {REPORTED_WAVES}
SELECT station, year(obs_date)::INT AS obs_year, count(daily_max) AS valid_days,
    count(*) FILTER (daily_max >= 25) AS summer_days, count(*) FILTER (daily_max >= 30) AS tropical_days,
    count(*) FILTER (daily_max < 0) AS ice_days, count(*) FILTER (daily_min < -10) AS high_frost_days,
    count(*) FILTER (wave_type = 'heatwave' AND obs_date = from_date) AS heatwaves,
    count(*) FILTER (wave_type = 'coldwave' AND obs_date = from_date) AS coldwaves,
    count(*) FILTER (wave_type = 'heatwave') AS heatwave_days,
    count(*) FILTER (wave_type = 'coldwave') AS coldwave_days
FROM days LEFT JOIN (SELECT station, obs_date, wave_type, from_date FROM days_in_waves) USING (station, obs_date)
GROUP BY ALL"""


def wave_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all waves in display format to CSV and JSON, then read both back and return their union."""
    waves = checkpoint(find_waves(read_days(spark, data_dir)))
    export_dir = new_scratch_path(spark, "export")
    exports = (
        export_waves(waves, export_dir, export_format).select(
            lit(export_format).alias("export_format"), "*"
        )
        for export_format in EXPORT_OPTIONS
    )
    return reduce(DataFrame.unionByName, exports)


WAVE_EXPORT_SQL = f"WITH {REPORTED_WAVES} SELECT unnest(['csv', 'json']) AS export_format, * FROM shown_waves"


def wave_table_merge(
    spark: SparkSession, data_dir: str, merged_from: date = FIRST_MERGED_REPORT
) -> DataFrame:
    """Build the wave table from reports received before ``merged_from``, merge in the rest, and return the changes."""
    reports = read_table(spark, data_dir, "daily_reports")
    is_new = col("received_at") >= start_of_day(merged_from)
    table = merges.wave_table(spark, new_scratch_path(spark, "waves"))
    table.replace(find_waves(days_from_reports(reports.filter(~is_new))))
    return merges.update_waves(table, reports, reports.filter(is_new))


WAVE_TABLE_MERGE_SQL = f"""
WITH earlier_reports AS (FROM daily_reports WHERE received_at < '2004-08-15'),
old_waves AS (WITH daily_reports AS (FROM earlier_reports), {REPORTED_WAVES} FROM waves),
new_waves AS (WITH {REPORTED_WAVES} FROM waves)
SELECT *, 'inserted' AS outcome FROM new_waves ANTI JOIN old_waves USING (station, wave_type, from_date)
UNION ALL
SELECT *, 'deleted' FROM old_waves ANTI JOIN new_waves USING (station, wave_type, from_date)
UNION ALL
SELECT *, 'updated'
FROM (FROM new_waves EXCEPT FROM old_waves) SEMI JOIN old_waves USING (station, wave_type, from_date)"""
