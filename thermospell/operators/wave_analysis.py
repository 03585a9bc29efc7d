"""Analyses of the standard waves: near misses, effects of data gaps and period boundaries, and summaries."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from thermospell.functions.stamps import HOUR, second_of_day
from thermospell.operators.daily import days_from_readings
from thermospell.operators.rules import COLDWAVE, HEATWAVE, STANDARD_RULES, WaveRule
from thermospell.operators.runs import find_day_runs, label_runs, summarize_runs
from thermospell.operators.waves import (
    explode_run_dates,
    find_spells,
    find_waves,
    is_wave,
    per_rule,
)

NIGHT_START = 20 * HOUR
NIGHT_END = 8 * HOUR
WARM_NIGHT_THRESHOLD = 20.0


def station_date_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by date."""
    return Window.partitionBy("station").orderBy("obs_date")


def find_streaks(daily_maxima: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive days, with the number of missing dates before each run."""
    previous_end = lag("to_date").over(
        Window.partitionBy("station").orderBy("from_date")
    )
    gap_before = (datediff("from_date", previous_end) - 1).cast("bigint")
    return find_day_runs(daily_maxima, ["station"]).withColumn("gap_before", gap_before)


def find_near_misses(
    days: DataFrame, rules: Sequence[WaveRule] = STANDARD_RULES
) -> DataFrame:
    """Find spells that would become waves with one more special day.

    ``lacks`` identifies which count is below its minimum. ``borders_gap`` is true if the date before or after
    the spell has no maximum, meaning the required day may have occurred without being recorded.
    """
    obs_date = col("obs_date")
    has_prev_day = (
        lag(obs_date).over(station_date_window()).eqNullSafe(date_sub(obs_date, 1))
    )
    has_next_day = (
        lead(obs_date).over(station_date_window()).eqNullSafe(date_add(obs_date, 1))
    )
    valid_days = days.filter(col("daily_max").isNotNull()).withColumn(
        "at_gap", ~(has_prev_day & has_next_day)
    )

    duration = col("duration")
    special_days = col("special_days")
    unmet_criteria = (
        when(special_days >= per_rule(rules, lambda rule: rule.min_special), "days")
        .when(duration >= per_rule(rules, lambda rule: rule.min_days), "special_days")
        .otherwise("both")
    )
    return (
        find_spells(valid_days, rules, extras=[bool_or("at_gap").alias("borders_gap")])
        .filter(
            is_wave(rules, duration + 1, special_days + 1)
            & ~is_wave(rules, duration, special_days)
        )
        .withColumn("lacks", unmet_criteria)
        .select(
            "station",
            "wave_type",
            "from_date",
            "to_date",
            duration,
            special_days,
            "lacks",
            "borders_gap",
        )
    )


def find_gap_tolerant_heatwaves(
    daily_maxima: DataFrame, max_gap_days: int = 1
) -> DataFrame:
    """Find heatwaves, allowing gaps of up to ``max_gap_days`` consecutive dates without a maximum."""
    is_hot = HEATWAVE.qualify.passes()
    gap_days = datediff("obs_date", lag("obs_date").over(station_date_window())) - 1
    continues_run = lag(is_hot).over(station_date_window()) & (gap_days <= max_gap_days)
    runs = summarize_runs(
        label_runs(daily_maxima, station_date_window(), continues_run).filter(is_hot),
        ["station"],
        count_if(HEATWAVE.special.passes()).alias("special_days"),
        (datediff(F.max("obs_date"), F.min("obs_date")) + 1 - count("*")).alias(
            "bridged_days"
        ),
        F.max("daily_max").alias("extreme_temp"),
    )
    is_heatwave = (col("duration") >= HEATWAVE.min_days) & (
        col("special_days") >= HEATWAVE.min_special
    )
    return runs.filter(is_heatwave).withColumnRenamed("duration", "hot_days")


def find_overlapping_waves(
    days: DataFrame,
    start_date: date,
    end_date: date,
    rules: Sequence[WaveRule] = STANDARD_RULES,
) -> DataFrame:
    """Find complete waves that overlap the period, with the ``effect`` of restricting each to that period."""
    in_period = col("obs_date").between(start_date, end_date)
    extras = [
        count_if(in_period).alias("days_inside"),
        count_if(in_period & col("is_special")).alias("special_inside"),
    ]
    effect = (
        when(col("days_inside") == col("duration"), "whole")
        .when(is_wave(rules, col("days_inside"), col("special_inside")), "cut")
        .otherwise("missed")
    )
    waves = find_waves(days, rules, extras=extras).filter(col("days_inside") > 0)
    return waves.withColumn("effect", effect).drop("special_days", "extreme_temp")


def compute_heatwave_sensitivity(
    daily_maxima: DataFrame, thresholds: Sequence[int], min_durations: Sequence[int]
) -> DataFrame:
    """Compute heatwave totals for every combination of threshold and minimum duration, including zero totals.

    The special-day threshold keeps a fixed offset from the qualifying threshold. Runs are computed once per
    threshold and then filtered by minimum duration.
    """
    special_offset = HEATWAVE.special.limit - HEATWAVE.qualify.limit
    rules = [
        replace(
            HEATWAVE,
            name=str(threshold),
            qualify=replace(HEATWAVE.qualify, limit=threshold),
            special=replace(HEATWAVE.special, limit=threshold + special_offset),
            min_days=min(min_durations),
        )
        for threshold in thresholds
    ]
    exploded_durations = explode(lit(list(min_durations)))
    totals = (
        find_waves(daily_maxima, rules)
        .withColumn("min_days", exploded_durations)
        .filter(col("duration") >= col("min_days"))
        .groupBy(col("wave_type").cast("int").alias("qualify_limit"), "min_days")
        .agg(
            count("*").alias("waves"),
            count_distinct("station").alias("station_count"),
            F.sum("duration").alias("wave_days"),
            F.max("duration").alias("longest"),
        )
    )
    grid = daily_maxima.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(thresholds))).alias("qualify_limit")
    )
    return (
        grid.withColumn("min_days", exploded_durations)
        .join(totals, ["qualify_limit", "min_days"], "left")
        .fillna(0)
    )


def summarize_by_year(days: DataFrame) -> DataFrame:
    """Count threshold days, waves and wave days per station and year. A wave is counted in its start year."""
    year = F.year("obs_date").alias("obs_year")
    day_counts = days.groupBy("station", year).agg(
        count("daily_max").alias("valid_days"),
        count_if(HEATWAVE.qualify.passes()).alias("summer_days"),
        count_if(HEATWAVE.special.passes()).alias("tropical_days"),
        count_if(COLDWAVE.qualify.passes()).alias("ice_days"),
        count_if(COLDWAVE.special.passes()).alias("high_frost_days"),
    )
    type_conditions = {
        rule.name: col("wave_type") == rule.name for rule in STANDARD_RULES
    }
    is_wave_start = col("obs_date") == col("from_date")
    wave_counts = (
        find_waves(days)
        .select("station", "wave_type", "from_date", explode_run_dates())
        .groupBy("station", year)
        .agg(
            *[
                count_if(condition & is_wave_start).alias(f"{name}s")
                for name, condition in type_conditions.items()
            ],
            *[
                count_if(condition).alias(f"{name}_days")
                for name, condition in type_conditions.items()
            ],
        )
    )
    # Unlike a join, a union keeps the input of both branches identical, so Spark scans and shuffles it once.
    counts = day_counts.unionByName(wave_counts, allowMissingColumns=True)
    totals = [zeroifnull(F.sum(name)).alias(name) for name in counts.columns[2:]]
    return counts.groupBy("station", "obs_year").agg(*totals)


def summarize_heatwave_nights(readings: DataFrame) -> DataFrame:
    """Count the warm nights in each heatwave and find the night with the highest minimum temperature.

    A date's night spans its evening and the next morning. Both minima are computed in the daily
    aggregation, so the readings are scanned once and no join is needed.
    """
    time_of_day = second_of_day(col("observed_at"))
    days = days_from_readings(
        readings,
        F.min(when(time_of_day >= NIGHT_START, col("tn"))).alias("evening_low"),
        F.min(when(time_of_day < NIGHT_END, col("tn"))).alias("morning_low"),
    )
    has_next_day = lead("obs_date").over(station_date_window()) == date_add(
        "obs_date", 1
    )
    next_morning_low = when(
        has_next_day, lead("morning_low").over(station_date_window())
    )
    night_low = col("night_low")
    sort_key = when(
        night_low.isNotNull(), struct((-night_low).alias("coolness"), "obs_date")
    )
    extras = [
        count(night_low).alias("nights"),
        count_if(night_low >= WARM_NIGHT_THRESHOLD).alias("warm_nights"),
        F.max(night_low).alias("highest_low"),
        F.min(sort_key)["obs_date"].alias("warmest_night"),
    ]
    nights = days.withColumn("night_low", least("evening_low", next_morning_low))
    return find_waves(nights, [HEATWAVE], extras=extras).drop(
        "wave_type", "duration", "special_days", "extreme_temp"
    )
