"""Compare each station's daily temperatures with its own history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    day,
    dayofyear,
    explode,
    expr,
    inline,
    lag,
    lit,
    make_date,
    month,
    row_number,
    size,
    stack,
    struct,
    when,
    year,
)

from thermospell.operators.runs import find_day_runs

_LEAP_YEAR = 2000
_LEAP_YEAR_DAYS = 366


def find_unusually_warm_spells(
    maxima: DataFrame, percentile: int = 90, min_samples: int = 100, min_days: int = 5
) -> DataFrame:
    """Find runs of days above the given ``percentile`` for their station and calendar month.

    A month with fewer than ``min_samples`` days across all years has no threshold, and so no warm days.
    """
    month_window = Window.partitionBy("station", "calendar_month")
    ranked = maxima.withColumn("calendar_month", month("obs_date")).withColumns(
        {
            "rank": row_number().over(month_window.orderBy("daily_max")),
            "size": count("*").over(month_window),
        }
    )
    reaches_percentile = col("rank") * 100 >= col("size") * percentile
    threshold = F.min(when(reaches_percentile, col("daily_max"))).over(month_window)
    warm_days = ranked.withColumn("excess", col("daily_max") - threshold).filter(
        (col("size") >= min_samples) & (col("excess") > 0)
    )
    run_aggs = [
        F.max("daily_max").alias("extreme_temp"),
        F.sum("excess").alias("total_excess"),
    ]
    return find_day_runs(warm_days, ["station"], *run_aggs).filter(
        col("duration") >= min_days
    )


def compute_anomalies(
    maxima: DataFrame, radius_days: int = 7, min_samples: int = 30
) -> DataFrame:
    """Compare each maximum with its normal: the mean, across all years, of the days within ``radius_days`` of it.

    Dates are mapped onto a leap year, and those near New Year are repeated at the other end so the window wraps.
    Values are pre-aggregated by day of year, so the sliding sum runs over only about one year of rows.
    """
    day_of_year = col("slot")
    wrapped_positions = explode(
        array(day_of_year - _LEAP_YEAR_DAYS, day_of_year, day_of_year + _LEAP_YEAR_DAYS)
    )
    window = (
        Window.partitionBy("station")
        .orderBy("position")
        .rangeBetween(-radius_days, radius_days)
    )
    return (
        maxima.withColumn(
            "slot",
            dayofyear(make_date(lit(_LEAP_YEAR), month("obs_date"), day("obs_date"))),
        )
        .groupBy("station", "slot")
        .agg(
            F.sum("daily_max").alias("total"),
            collect_list(struct("obs_date", "daily_max")).alias("days"),
        )
        .withColumn("position", wrapped_positions)
        .filter(col("position").between(1 - radius_days, _LEAP_YEAR_DAYS + radius_days))
        .withColumns(
            {
                "pool_size": F.sum(size("days")).over(window),
                "pool_total": F.sum("total").over(window),
            }
        )
        .filter((col("position") == day_of_year) & (col("pool_size") >= min_samples))
        .select(
            "station",
            inline("days"),
            "pool_size",
            expr("pool_total / pool_size").alias("normal_max"),
        )
        .withColumn("anomaly", col("daily_max") - col("normal_max"))
    )


def find_record_breaking_days(days: DataFrame, min_prior_years: int = 5) -> DataFrame:
    """Find days that set a record maximum ('high') or minimum ('low') for their station and calendar day.

    After filtering to the first value and each later record, ``lag`` gives the record that each day broke.
    """
    day_window = Window.partitionBy("station", "day_of_year").orderBy("obs_date")
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    high, low = col("daily_max"), col("daily_min")
    with_history = days.withColumn(
        "day_of_year", month("obs_date") * 100 + day("obs_date")
    ).withColumns(
        {
            "highest": F.max(high).over(history_window),
            "highs": count(high).over(history_window),
            "lowest": F.min(low).over(history_window),
            "lows": count(low).over(history_window),
        }
    )
    record_candidates = stack(
        lit(2),
        *(lit("high"), high, "highs", high > col("highest")),
        *(lit("low"), low, "lows", low < col("lowest")),
    ).alias("record_type", "temperature", "earlier_years", "beats_them")
    record_window = Window.partitionBy("station", "day_of_year", "record_type").orderBy(
        "obs_date"
    )
    return (
        with_history.select("station", "obs_date", "day_of_year", record_candidates)
        .filter(coalesce("beats_them", col("temperature").isNotNull()))
        .withColumn("previous_record", lag("temperature").over(record_window))
        .withColumn("previous_date", lag("obs_date").over(record_window))
        .filter(col("earlier_years") >= min_prior_years)
        .drop("day_of_year", "earlier_years", "beats_them")
    )


def find_hottest_spans(maxima: DataFrame, span_days: int = 5) -> DataFrame:
    """Find the hottest ``span_days`` consecutive days per station and end year, breaking ties by earliest date."""
    station_window = Window.partitionBy("station").orderBy("obs_date")
    rolling_window = station_window.rowsBetween(1 - span_days, Window.currentRow)
    spans = maxima.select(
        "station",
        year("obs_date").alias("obs_year"),
        lag("obs_date", span_days - 1).over(station_window).alias("from_date"),
        col("obs_date").alias("to_date"),
        F.sum("daily_max").over(rolling_window).alias("total"),
        F.min("daily_max").over(rolling_window).alias("coolest_max"),
    ).filter(datediff("to_date", "from_date") == span_days - 1)
    year_window = Window.partitionBy("station", "obs_year")
    total = F.round("total", 2)
    # Rounding is slow, so only round and rank the spans that could tie for first place once rounded.
    return (
        spans.withColumn("behind", F.max("total").over(year_window) - col("total"))
        .filter(col("behind") < 0.02)
        .withColumn(
            "place", row_number().over(year_window.orderBy(total.desc(), "to_date"))
        )
        .filter(col("place") == 1)
        .select(
            "station",
            "obs_year",
            "from_date",
            "to_date",
            (total / span_days).alias("mean_max"),
            "coolest_max",
        )
    )
