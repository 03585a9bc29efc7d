"""Data profiles of the readings. Each runs in a single pass and shuffles only counters, bitsets or sketches."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    day,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    lead,
    lit,
    month,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from thermospell.functions.months import to_month_code, months_until, month_code_to_year
from thermospell.functions.stamps import (
    DAY,
    TIMESTAMP_FORMATS,
    has_format,
    second_of_day,
)
from thermospell.functions.values import is_blank, is_invalid_number
from thermospell.operators.cleaning import MEASURE_COLUMNS, with_observed_at
from thermospell.operators.daily import DAY_KEY

SLOT_SECONDS = 600
SLOTS_PER_DAY = DAY // SLOT_SECONDS
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
_SKETCH_BITS = 15
_SLOTS_PER_WORD = 48


def profile_values(raw_readings: DataFrame) -> DataFrame:
    """Count rows, timestamps by format, and missing or unparseable timestamps and temperatures per ``file_month``."""
    has_valid_timestamp = col("observed_at").isNotNull()
    measures = [col(name) for name in MEASURE_COLUMNS]
    return (
        with_observed_at(raw_readings)
        .groupBy("file_month")
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(has_valid_timestamp & has_format(col("dtg"), name)).alias(
                    f"{name}_stamps"
                )
                for name in TIMESTAMP_FORMATS
            ],
            count_if(~has_valid_timestamp).alias("bad_stamps"),
            sum(count_if(is_blank(measure)) for measure in measures).alias(
                "empty_measures"
            ),
            sum(count_if(is_invalid_number(measure)) for measure in measures).alias(
                "bad_measures"
            ),
        )
    )


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Count the ten-minute slots and dates with a ``tx`` per station and month, including months with no readings.

    Each day's slots form a three-word bitset, which deduplicates them without shuffling distinct slots.
    """
    slot = when(
        col("tx").isNotNull(), floor(second_of_day(col("observed_at")) / SLOT_SECONDS)
    )
    slot_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("slot") % _SLOTS_PER_WORD).cast("int")
    )
    bitset_words = [
        bit_or(
            when(floor(col("slot") / _SLOTS_PER_WORD) == word_idx, slot_mask).otherwise(
                0
            )
        )
        for word_idx in range(SLOTS_PER_DAY // _SLOTS_PER_WORD)
    ]
    monthly_counts = (
        readings.withColumn("slot", slot)
        .groupBy(*DAY_KEY)
        .agg(sum(bit_count(word) for word in bitset_words).alias("slots"))
        .groupBy("station", trunc("obs_date", "month").alias("month"))
        .agg(F.sum("slots").alias("slots"), count_if(col("slots") > 0).alias("days"))
        .withColumn(
            "next_month",
            lead("month").over(Window.partitionBy("station").orderBy("month")),
        )
        .withColumn(
            "calendar_month", explode(months_until(col("month"), col("next_month")))
        )
    )
    has_rows = col("calendar_month") == col("month")
    slot_count, day_count = (
        when(has_rows, col(name)).otherwise(0) for name in ("slots", "days")
    )
    days_in_month = day(last_day("calendar_month"))
    return monthly_counts.select(
        "station",
        to_month_code(col("calendar_month")).alias("obs_month"),
        slot_count.alias("filled_slots"),
        (slot_count / (days_in_month * SLOTS_PER_DAY)).alias("coverage"),
        day_count.alias("days_with_tx"),
        (days_in_month - day_count).alias("blind_days"),
    )


def estimate_seasonal_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` of ``tx`` per station and calendar month across all years."""
    estimates = percentile_approx("tx", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        readings.groupBy("station", month("obs_date").alias("calendar_month"))
        .agg(
            count("tx").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .filter(col("value_count") > 0)
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct readings and station-days per file month, per year and overall ('all').

    Only monthly HyperLogLog sketches are built from the readings; yearly and overall estimates use their unions.
    """
    sketch_columns = {"distinct_readings": "observed_at", "station_days": "obs_date"}
    monthly_sketches = readings.groupBy("file_month").agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(xxhash64("station", column), _SKETCH_BITS).alias(name)
            for name, column in sketch_columns.items()
        ],
    )
    aggregates = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ],
    ]
    month_code = col("file_month")
    rollups = [
        monthly_sketches.groupBy(period.cast("string").alias("period")).agg(*aggregates)
        for period in (month_code, month_code_to_year(month_code))
    ]
    return reduce(
        DataFrame.unionByName,
        [*rollups, monthly_sketches.agg(lit("all").alias("period"), *aggregates)],
    )
