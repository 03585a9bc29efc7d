"""Validate the station register against readings and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lit,
    trim,
    when,
)

from thermospell.functions.values import finite_or_null


def audit_station_register(
    stations: DataFrame, raw_readings: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per station and ``problem``, with counts of the affected ``readings`` and ``reports``.

    Stations flagged 'unregistered', 'no_district' or 'no_position' are silently excluded from the district
    or neighbour analyses. Those flagged 'no_data' may have data under a different station code.
    """
    register_flags = stations.select(
        "station",
        col("district").isNull().alias("no_district"),
        (
            finite_or_null(col("latitude")).isNull()
            | finite_or_null(col("longitude")).isNull()
        ).alias("no_position"),
    )
    record_counts = (
        raw_readings.select(
            trim("station").alias("station"), lit("readings").alias("source")
        )
        .filter(col("station") != "")
        .unionByName(reports.select("station", lit("reports").alias("source")))
        .groupBy("station")
        .agg(
            *[
                count_if(col("source") == source).alias(source)
                for source in ("readings", "reports")
            ]
        )
    )
    checks = {
        "unregistered": col("no_district").isNull(),
        "no_data": col("readings").isNull(),
        "no_district": col("no_district"),
        "no_position": col("no_position"),
    }
    problems = array_compact(
        array(*[when(condition, problem) for problem, condition in checks.items()])
    )
    return (
        register_flags.join(record_counts, "station", "full")
        .select("station", explode(problems).alias("problem"), "readings", "reports")
        .fillna(0)
    )
