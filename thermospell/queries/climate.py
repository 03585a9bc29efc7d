"""Queries that describe, model and forecast each station's climate from ``daily_reports``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermospell.models.clipping import compute_clipped_statistics
from thermospell.models.district_series import fit_summer_levels
from thermospell.models.extremes import estimate_gumbel_return_levels
from thermospell.models.forecasts import forecast_next_day, warn_of_heatwaves
from thermospell.models.trend import fit_seasonal_trends
from thermospell.models.zones import assign_zones, build_seasonal_profiles
from thermospell.operators import climatology
from thermospell.queries.inputs import read_days, read_maxima
from thermospell.queries.shared_sql import REPORTED_DAYS
from thermospell.sources.tables import read_table

FIRST_FORECAST = date(2003, 1, 1)
FIRST_WARNING = date(2002, 1, 1)


def percentile_warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warm spells above the 90th percentile for their station and calendar month."""
    return climatology.find_unusually_warm_spells(read_maxima(spark, data_dir))


PERCENTILE_WARM_SPELLS_SQL = f"""WITH {REPORTED_DAYS},
limits AS (
    SELECT station, month(obs_date) AS month, list_sort(list(daily_max))[(9 * count(*) + 9) // 10] AS top
    FROM maxima GROUP BY ALL HAVING count(*) >= 100),
warm AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station ORDER BY obs_date))::INT AS run
    FROM maxima JOIN limits USING (station) WHERE month = month(obs_date) AND daily_max > top)
SELECT station, min(obs_date) AS from_date, max(obs_date) AS to_date, count(*) AS duration,
    max(daily_max) AS extreme_temp, sum(daily_max - top) AS total_excess
FROM warm GROUP BY station, run HAVING duration >= 5"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily maximum with the station's climate normal for that time of year."""
    return climatology.compute_anomalies(read_maxima(spark, data_dir))


DAILY_ANOMALIES_SQL = f"""WITH {REPORTED_DAYS},
slotted AS (SELECT *, dayofyear(make_date(2000, month(obs_date), day(obs_date))) AS slot FROM maxima),
pools AS (
    SELECT station, (slot + step + 365) % 366 + 1 AS slot, count(*) AS pool_size, avg(daily_max) AS normal_max
    FROM (SELECT *, unnest(range(-7, 8)) AS step FROM slotted) GROUP BY ALL)
SELECT station, obs_date, daily_max, pool_size, normal_max, daily_max - normal_max AS anomaly
FROM slotted JOIN pools USING (station, slot) WHERE pool_size >= 30"""


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days that broke their station's record high or low for that calendar day."""
    return climatology.find_record_breaking_days(read_days(spark, data_dir))


RECORD_DAYS_SQL = f"""WITH {REPORTED_DAYS},
entries AS (
    SELECT *, if(record_type = 'high', temperature, -temperature) AS score, strftime(obs_date, '%m%d') AS slot
    FROM (UNPIVOT days ON daily_max AS high, daily_min AS low INTO NAME record_type VALUE temperature))
SELECT station, a.obs_date, record_type, a.temperature, arg_max(b.temperature, b.score) AS previous_record,
    first(b.obs_date ORDER BY b.score DESC, b.obs_date) AS previous_date
FROM entries a JOIN entries b USING (station, record_type, slot) WHERE b.obs_date < a.obs_date
GROUP BY station, a.obs_date, record_type, a.temperature, a.score
HAVING count(*) >= 5 AND a.score > max(b.score)"""


def hottest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hottest five consecutive days per station and year, a heat metric that applies to any year."""
    return climatology.find_hottest_spans(read_maxima(spark, data_dir))


HOTTEST_FIVE_DAYS_SQL = f"""WITH {REPORTED_DAYS}
SELECT station, year(to_date)::INT AS obs_year, to_date - 4 AS from_date, to_date,
    round(sum(daily_max), 2) / 5 AS mean_max, min(daily_max) AS coolest_max
FROM (SELECT *, obs_date + unnest([0, 1, 2, 3, 4]) AS to_date FROM maxima)
GROUP BY station, to_date HAVING count(*) = 5
QUALIFY row_number() OVER (PARTITION BY station, obs_year ORDER BY mean_max DESC, to_date) = 1"""


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread per station and calendar month, excluding outliers from data entry errors."""
    return compute_clipped_statistics(read_maxima(spark, data_dir))


def district_series_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a summer temperature series per district, adjusted for station openings and closures."""
    return fit_summer_levels(
        read_maxima(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10-year and 50-year return levels for maximum temperature."""
    return estimate_gumbel_return_levels(read_maxima(spark, data_dir))


def seasonal_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's baseline level, warming trend and seasonal amplitude."""
    return fit_seasonal_trends(read_maxima(spark, data_dir))


def next_day_max_forecast(
    spark: SparkSession, data_dir: str, train_before: date = FIRST_FORECAST
) -> DataFrame:
    """Return day-ahead forecasts and observed values of the daily maximum for the holdout period."""
    return forecast_next_day(read_days(spark, data_dir), train_before)


def heatwave_early_warning(
    spark: SparkSession, data_dir: str, train_before: date = FIRST_WARNING
) -> DataFrame:
    """Predict the probability that each holdout hot spell becomes a heatwave, as of its second day."""
    return warn_of_heatwaves(read_days(spark, data_dir), train_before)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four zones by seasonal profile, so waves can be compared within similar climates."""
    return assign_zones(build_seasonal_profiles(read_maxima(spark, data_dir)))
