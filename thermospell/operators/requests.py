"""Validate a batch of report requests and process them in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from thermospell.functions.months import DECEMBER, JANUARY
from thermospell.operators.cleaning import DEFAULT_STATION, clean_readings
from thermospell.operators.joins import lookup_join, prefilter_by_keys
from thermospell.operators.rules import STANDARD_RULES
from thermospell.operators.runs import find_day_runs
from thermospell.operators.waves import WAVE_VALUE_COLUMNS, find_waves, is_wave
from thermospell.sources.storage import checkpoint

_ARGUMENT_COLUMNS = ["station", "wave_type", "first_month", "last_month"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and assign each request a ``status`` ('ok' or its first validation error).

    Valid requests get their range as ``first_month`` and ``last_month`` (YYYYMM) and its ``month_count``.
    """
    start_year = col("start_year").cast("bigint")
    end_year = col("end_year").cast("bigint")
    start_month = coalesce("start_month", lit(JANUARY))
    end_month = coalesce("end_month", lit(DECEMBER))
    month_count = (end_year - start_year) * 12 + end_month - start_month + 1
    is_known_type = (
        col("wave_type").isin([rule.name for rule in STANDARD_RULES]).eqNullSafe(True)
    )
    status = (
        when(~is_known_type, "unknown_type")
        .when(start_year.isNull() | end_year.isNull(), "missing_year")
        .when(
            ~(
                start_month.between(JANUARY, DECEMBER)
                & end_month.between(JANUARY, DECEMBER)
            ),
            "bad_month",
        )
        .when(month_count < 1, "end_before_start")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return requests.withColumn("status", status).select(
        "request_id",
        "status",
        "wave_type",
        coalesce("station", lit(DEFAULT_STATION)).alias("station"),
        when(is_valid, start_year * 100 + start_month).alias("first_month"),
        when(is_valid, end_year * 100 + end_month).alias("last_month"),
        when(is_valid, month_count).alias("month_count"),
    )


def answer_requests(valid_requests: DataFrame, raw_readings: DataFrame) -> DataFrame:
    """Return the waves for each valid request, using only the raw readings for its station and file month range.

    Requests are deduplicated by their arguments, and only the requested stations are cleaned. Arguments are joined
    to the few candidate spells that could contain a wave, not to readings or daily rows. The work per request is
    therefore roughly proportional to its result size, even when requests are skewed towards one station.
    """
    distinct_args = checkpoint(valid_requests.select(*_ARGUMENT_COLUMNS).distinct())
    requested_readings = prefilter_by_keys(
        raw_readings.withColumn("station", trim("station")),
        distinct_args.select("station").distinct(),
    )
    first_month = col("first_month")
    last_month = col("last_month")
    matched_spells = lookup_join(
        distinct_args,
        _find_candidate_spells(clean_readings(requested_readings)),
        _ARGUMENT_COLUMNS[:2],
        _ARGUMENT_COLUMNS[2:],
    )
    parts_in_range = F.filter(
        "parts", lambda part: part["file_month"].between(first_month, last_month)
    )
    days = (
        matched_spells.filter(
            (first_month <= col("last_file_month"))
            & (last_month >= col("first_file_month"))
        )
        .select(
            "station",
            col("wave_type").alias("wanted"),
            first_month,
            last_month,
            inline("days"),
        )
        .withColumn("parts", parts_in_range)
        .withColumns(
            {
                "daily_max": array_max("parts.daily_max"),
                "daily_min": array_min("parts.daily_min"),
            }
        )
    )
    waves = find_waves(
        days, keys=["station", "wanted", "first_month", "last_month"]
    ).filter("wave_type = wanted")
    return lookup_join(valid_requests, waves, _ARGUMENT_COLUMNS, ["request_id"]).select(
        "request_id", "from_date", *WAVE_VALUE_COLUMNS
    )


def _find_candidate_spells(readings: DataFrame) -> DataFrame:
    """Return runs of consecutive days that cover every wave any month range could produce.

    A day's readings may span several monthly files, so its extremes depend on the range. Each extreme comes from
    one file month's partial aggregate (``parts``), so a day can only meet a condition if one of its parts does.
    The qualifying and special conditions may be met by different parts.
    """
    rule_matches = [
        struct(
            when(bool_or(rule.qualify.passes()), rule.name).alias("wave_type"),
            bool_or(rule.special.passes()).alias("is_special"),
        )
        for rule in STANDARD_RULES
    ]
    partial_extremes = struct("file_month", "daily_max", "daily_min")
    candidate_days = (
        readings.groupBy("station", "obs_date", "file_month")
        .agg(F.max("tx").alias("daily_max"), F.min("tn").alias("daily_min"))
        .repartition("station")
        .groupBy("station", "obs_date")
        .agg(
            collect_list(partial_extremes).alias("parts"),
            array(*rule_matches).alias("chances"),
        )
        .select("station", "obs_date", "parts", inline("chances"))
        .filter(col("wave_type").isNotNull())
    )
    spells = find_day_runs(
        candidate_days,
        ["station", "wave_type"],
        count_if("is_special").alias("special_days"),
        F.min(array_min("parts.file_month")).alias("first_file_month"),
        F.max(array_max("parts.file_month")).alias("last_file_month"),
        collect_list(struct("obs_date", "parts")).alias("days"),
    )
    return spells.filter(
        is_wave(STANDARD_RULES, col("duration"), col("special_days"))
    ).select("station", "wave_type", "first_file_month", "last_file_month", "days")
