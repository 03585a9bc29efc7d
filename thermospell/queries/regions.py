"""District-level and spatial queries over ``daily_reports`` and ``stations``."""

from pyspark.sql import DataFrame, SparkSession

from thermospell.models import homogenization
from thermospell.operators import districts
from thermospell.operators.events import group_into_events
from thermospell.operators.gap_filling import fill_gaps, find_gap_filled_waves
from thermospell.operators.gridding import POINT_KEY, interpolate_to_grid
from thermospell.operators.neighbours import find_spatial_outliers
from thermospell.operators.register import audit_station_register
from thermospell.operators.waves import find_waves
from thermospell.queries.inputs import read_days, read_reports, read_sites
from thermospell.queries.shared_sql import (
    NEARBY_STATIONS,
    REPORTED_DAYS,
    REPORTED_WAVES,
    WAVES_FROM_DAYS,
)
from thermospell.sources.tables import read_table


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with a missing, incomplete or unused register entry, with affected row counts."""
    stations = read_table(spark, data_dir, "stations")
    raw_readings = read_table(spark, data_dir, "readings")
    return audit_station_register(stations, raw_readings, read_reports(spark, data_dir))


STATION_REGISTER_AUDIT_SQL = """
WITH landed AS (SELECT trim(station, ' ') AS station FROM readings WHERE trim(station, ' ') <> ''),
active AS (FROM landed UNION SELECT station FROM daily_reports),
problems AS (
    SELECT station, 'unregistered' AS problem FROM active ANTI JOIN stations USING (station)
    UNION ALL SELECT station, 'no_data' FROM stations ANTI JOIN active USING (station)
    UNION ALL SELECT station, 'no_district' FROM stations WHERE district IS NULL
    UNION ALL SELECT station, 'no_position' FROM stations WHERE isfinite(latitude + longitude) IS NOT TRUE)
SELECT *, (SELECT count(*) FROM landed WHERE station = p.station) AS readings,
    (SELECT count(*) FROM daily_reports WHERE station = p.station) AS reports
FROM problems p"""


def top_waves_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most severe waves per district and wave type."""
    return districts.find_most_severe_waves(
        read_days(spark, data_dir), read_table(spark, data_dir, "stations")
    )


TOP_WAVES_BY_DISTRICT_SQL = f"""WITH {REPORTED_WAVES},
scored AS (
    SELECT coalesce(district, 'unknown') AS district, wave_type, station, from_date, to_date,
        round(sum(if(wave_type = 'heatwave', daily_max - 25, -daily_max)), 2) AS severity
    FROM days_in_waves LEFT JOIN stations USING (station) GROUP BY ALL)
SELECT district, wave_type,
    (row_number() OVER (PARTITION BY district, wave_type ORDER BY severity DESC, from_date, station))::INT
        AS place,
    station, from_date, to_date, severity
FROM scored QUALIFY place <= 3"""


def district_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which at least half of a district's reporting stations were in a wave."""
    return districts.find_widespread_waves(
        read_days(spark, data_dir), read_table(spark, data_dir, "stations")
    )


DISTRICT_WAVES_SQL = f"""WITH {REPORTED_WAVES},
reporting AS (SELECT district, obs_date, count(*) AS total FROM maxima JOIN stations USING (station) GROUP BY ALL),
inside AS (
    SELECT district, wave_type, obs_date, count(*) AS hit
    FROM days_in_waves JOIN stations USING (station) GROUP BY ALL),
affected AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY district, wave_type ORDER BY obs_date))::INT AS run
    FROM inside JOIN reporting USING (district, obs_date) WHERE hit >= 2 AND hit >= total / 2)
SELECT district, wave_type, min(obs_date) AS from_date, max(obs_date) AS to_date, count(*) AS duration,
    max(hit) AS peak_stations, sum(hit)::BIGINT AS station_days
FROM affected GROUP BY district, wave_type, run"""


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily maxima that are outliers relative to the same-day median of stations within 30 km."""
    return find_spatial_outliers(
        read_reports(spark, data_dir), read_sites(spark, data_dir)
    )


NEIGHBOUR_CHECK_SQL = f"""WITH {REPORTED_DAYS}, {NEARBY_STATIONS}
SELECT a.station, a.obs_date, a.daily_max, count(*) AS neighbours, median(b.daily_max) AS neighbour_median,
    round(a.daily_max - neighbour_median, 3) AS deviation
FROM maxima a JOIN nearby USING (station) JOIN maxima b ON b.station = other AND b.obs_date = a.obs_date
GROUP BY a.station, a.obs_date, a.daily_max HAVING neighbours >= 3 AND abs(deviation) > 8"""


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily maxima from the nearest stations so that waves can be detected across gaps."""
    return fill_gaps(read_reports(spark, data_dir), read_sites(spark, data_dir))


NEIGHBOUR_GAP_FILL_SQL = f"""WITH {REPORTED_DAYS}, {NEARBY_STATIONS},
offsets AS (
    SELECT a.station, other, km, avg(a.daily_max - b.daily_max) AS shift
    FROM maxima a JOIN nearby USING (station) JOIN maxima b ON b.station = other AND b.obs_date = a.obs_date
    GROUP BY ALL HAVING count(*) >= 30),
gaps AS (
    SELECT station, unnest(range(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM maxima GROUP BY station
    EXCEPT SELECT station, obs_date FROM maxima),
chosen AS (
    SELECT g.station, g.obs_date, other, daily_max + shift AS estimate,
        row_number() OVER (PARTITION BY g.station, g.obs_date ORDER BY round(km * 1000), other) AS choice
    FROM gaps g JOIN offsets USING (station) JOIN maxima m ON m.station = other AND m.obs_date = g.obs_date
    QUALIFY choice <= 3)
SELECT station, obs_date, count(*)::INT AS donors, arg_min(other, choice) AS nearest_donor,
    avg(estimate) AS estimated_max
FROM chosen GROUP BY ALL"""


def gap_filled_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves hidden or truncated by missing data, using values imputed from the nearest stations."""
    return find_gap_filled_waves(
        read_days(spark, data_dir), neighbour_gap_fill(spark, data_dir)
    )


GAP_FILLED_WAVES_SQL = f"""
WITH estimates AS ({NEIGHBOUR_GAP_FILL_SQL}), reported AS (WITH {REPORTED_DAYS} FROM days),
days AS (
    SELECT station, obs_date, coalesce(daily_max, round(estimated_max, 6)) AS daily_max, daily_min, estimated_max
    FROM reported FULL JOIN estimates USING (station, obs_date)),
{WAVES_FROM_DAYS}
SELECT station, wave_type, from_date, to_date, duration, special_days, extreme_temp,
    count(estimated_max) AS estimated_days
FROM days_in_waves GROUP BY ALL HAVING estimated_days > 0"""


def gridded_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves on an interpolated 0.1-degree grid, including points without a station."""
    return find_waves(
        interpolate_to_grid(
            read_days(spark, data_dir), read_table(spark, data_dir, "stations")
        ),
        keys=POINT_KEY,
    )


_WEIGHTED_MEAN = """CASE WHEN count({0}) >= 3
        THEN round(sum(weight * {0}) / sum(weight) FILTER ({0} IS NOT NULL), 6) END AS {0}"""

GRIDDED_WAVES_SQL = f"""
WITH reported AS (WITH {REPORTED_DAYS} FROM days),
parallels AS (
    SELECT station, latitude, longitude, ((latitude * 10)::INT + unnest(range(-4, 5)))::INT AS lat_index
    FROM stations WHERE isfinite(latitude) AND isfinite(longitude)),
weights AS (
    SELECT station, lat_index, lon_index::INT AS lon_index, 2 * 6371 * asin(least(1, sqrt(abs(
        sin(radians(lat_index / 10 - latitude) / 2) ^ 2 + cos(radians(latitude)) * cos(radians(lat_index / 10))
            * sin(radians(lon_index / 10 - longitude) / 2) ^ 2)))) AS km, 1 / greatest(km, 1) ^ 2 AS weight
    FROM parallels, range(-1800, 1800) meridians(lon_index) WHERE abs(lat_index) <= 900 AND km <= 30),
days AS (
    SELECT [lat_index, lon_index] AS station, obs_date,
        {_WEIGHTED_MEAN.format("daily_max")}, {_WEIGHTED_MEAN.format("daily_min")}
    FROM reported JOIN weights USING (station) GROUP BY lat_index, lon_index, obs_date),
{WAVES_FROM_DAYS}
SELECT station[1] AS lat_index, station[2] AS lon_index, * EXCLUDE (station) FROM waves"""


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and size of each level shift relative to neighbouring stations, e.g. after a relocation."""
    sites = read_sites(spark, data_dir, homogenization.REFERENCE_RADIUS_KM)
    return homogenization.find_level_shifts(read_reports(spark, data_dir), sites)


def series_homogenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's daily series to its latest level so that wave counts are comparable across years."""
    return homogenization.remove_level_shifts(
        read_days(spark, data_dir), level_shifts(spark, data_dir)
    )


def homogenized_wave_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waves and wave days per station and year, before and after removing level shifts."""
    return homogenization.compare_wave_counts(series_homogenization(spark, data_dir))


def wave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping waves at neighbouring stations into weather events."""
    return group_into_events(
        find_waves(read_days(spark, data_dir)), read_sites(spark, data_dir)
    )


WAVE_EVENTS_SQL = f"""WITH RECURSIVE {REPORTED_WAVES}, {NEARBY_STATIONS},
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY from_date, station) AS id FROM waves),
links AS MATERIALIZED (
    SELECT a.id, b.id AS linked_id
    FROM numbered a JOIN nearby USING (station) JOIN numbered b ON b.station = other
    WHERE a.wave_type = b.wave_type AND a.from_date <= b.to_date AND b.from_date <= a.to_date),
reached(id, origin) AS (
    SELECT id, id FROM numbered WHERE id NOT IN (SELECT id FROM links WHERE linked_id < id)
    UNION SELECT linked_id, origin FROM reached JOIN links USING (id) WHERE linked_id > origin)
SELECT wave_type, min(from_date) AS from_date, arg_min(station, id) AS first_station, max(to_date) AS to_date,
    count(*) AS waves, count(DISTINCT station) AS station_count, sum(duration)::BIGINT AS station_days,
    if(wave_type = 'heatwave', max(extreme_temp), min(extreme_temp)) AS extreme_temp
FROM numbered JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY wave_type, event"""
