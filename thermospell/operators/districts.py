"""Wave and heat statistics by district. Rows are aggregated per station before joining the stations table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from thermospell.functions.stamps import HOUR
from thermospell.operators.rules import HEATWAVE, STANDARD_RULES
from thermospell.operators.runs import find_day_runs
from thermospell.operators.waves import explode_run_dates, find_waves, per_rule

UNKNOWN_DISTRICT = "unknown"
MIN_STATIONS_IN_WAVE = 2
HEAT_WINDOW_HOURS = 24
HEAT_STEP_HOURS = 6


def get_district_members(stations: DataFrame) -> DataFrame:
    """Return ``station`` and ``district`` for stations with a non-null district."""
    return stations.filter(col("district").isNotNull()).select("station", "district")


def find_most_severe_waves(
    days: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` waves per district and type, ranked by degree-days beyond the qualifying threshold.

    Spark also applies the rank filter before the shuffle, so even a large district shuffles few rows.
    """
    exceedance = F.abs(
        col("daily_max") - per_rule(STANDARD_RULES, lambda rule: rule.qualify.limit)
    )
    waves = find_waves(days, extras=[F.round(F.sum(exceedance), 2).alias("severity")])
    rank_window = Window.partitionBy("district", "wave_type").orderBy(
        desc("severity"), "from_date", "station"
    )
    return (
        waves.join(get_district_members(stations), "station", "left")
        .fillna({"district": UNKNOWN_DISTRICT})
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "district",
            "wave_type",
            "place",
            "station",
            "from_date",
            "to_date",
            "severity",
        )
    )


def find_widespread_waves(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Find runs of days when at least two, and at least half, of a district's reporting stations are in a wave."""
    members = get_district_members(stations)
    reporting_counts = (
        days.filter(col("daily_max").isNotNull())
        .join(members, "station")
        .groupBy("district", "obs_date")
        .agg(count("*").alias("reporting"))
    )
    stations_in_wave = col("in_wave")
    widespread_days = (
        find_waves(days)
        .join(members, "station")
        .select("district", "wave_type", explode_run_dates())
        .groupBy("district", "wave_type", "obs_date")
        .agg(count("*").alias("in_wave"))
        .hint("shuffle_hash")
        .join(reporting_counts, ["district", "obs_date"])
        .filter(
            (stations_in_wave >= MIN_STATIONS_IN_WAVE)
            & (2 * stations_in_wave >= col("reporting"))
        )
    )
    run_aggs = [
        F.max(stations_in_wave).alias("peak_stations"),
        F.sum(stations_in_wave).alias("station_days"),
    ]
    return find_day_runs(widespread_days, ["district", "wave_type"], *run_aggs)


def aggregate_heat_windows(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute peak tx and total and tropical reading counts per district in 24-hour windows sliding by six hours."""
    step_seconds = HEAT_STEP_HOURS * HOUR
    step_start = timestamp_seconds(
        floor(unix_seconds("observed_at") / step_seconds) * step_seconds
    )
    step_stats = (
        readings.groupBy("station", step_start.alias("step_start"))
        .agg(
            F.max("tx").alias("peak_tx"),
            count("tx").alias("readings"),
            count_if(col("tx") >= HEATWAVE.special.limit).alias("tropical_readings"),
        )
        .filter(col("readings") > 0)
    )
    window = F.window(
        "step_start", f"{HEAT_WINDOW_HOURS} hours", f"{HEAT_STEP_HOURS} hours"
    )
    return combine_heat_windows(
        step_stats.join(get_district_members(stations), "station").withColumn(
            "window_start", window["start"]
        )
    )


def combine_heat_windows(partials: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_heat_windows`` results into one row per district and window."""
    return partials.groupBy("district", "window_start").agg(
        F.max("peak_tx").alias("peak_tx"),
        F.sum("readings").alias("readings"),
        F.sum("tropical_readings").alias("tropical_readings"),
    )
