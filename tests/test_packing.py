"""Tests that packing a time series into arrays preserves its values."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, explode, size

from tests.helpers import assert_rows, make_daily_df, get_physical_plan
from thermospell.operators.daily import (
    compute_daily_maxima,
    days_from_reports,
    pack_daily_maxima,
)
from thermospell.operators.packing import YEAR_DAYS, dates_with, unpack, value_on
from thermospell.queries.catalog import all_queries


@pytest.fixture(scope="module")
def reports():
    """Generate reports with duplicates, gaps and invalid values, dated before and after the Unix epoch."""
    rng = random.Random(11)
    values = [None, math.nan, math.inf, -math.inf, -12.5, 0.0, 3.5, 31.0]
    dates = [
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        *[date(1969, 1, 1) + timedelta(n) for n in range(-20, 750)],
    ]
    return [
        (station, day, *rng.choices(values, k=2))
        for day in dates
        for station in rng.choices("AB", k=3)
    ]


@pytest.fixture(scope="module")
def days(reports):
    by_day = defaultdict(list)
    for station, day, *extremes in reports:
        if day:
            by_day[station, day].append(extremes)

    def aggregate_finite(agg_func, values):
        return agg_func(
            (value for value in values if value is not None and math.isfinite(value)),
            default=None,
        )

    return [
        (*key, *map(aggregate_finite, (max, min), zip(*extremes)))
        for key, extremes in by_day.items()
    ]


def test_daily_extremes_match_reference_aggregation(spark, reports, days):
    assert_rows(days_from_reports(make_daily_df(spark, reports)), days)
    assert_rows(
        compute_daily_maxima(make_daily_df(spark, reports)),
        [day[:3] for day in days if day[2] is not None],
    )


def test_packed_years_preserve_daily_maxima_and_dates(spark, reports, days):
    years = pack_daily_maxima(make_daily_df(spark, reports))
    maxima = [day[:3] for day in days if day[2] is not None]
    assert_rows(years.select(size("value")).distinct(), [(YEAR_DAYS,)])
    assert_rows(unpack(years, "value").select("station", "obs_date", "value"), maxima)
    exploded = years.withColumn("day", explode(dates_with("value")))
    assert_rows(
        exploded.select("station", "day", value_on("value", col("day"))), maxima
    )


@pytest.mark.parametrize(
    "name", ["wave_days", "record_days", "daily_anomalies", "percentile_warm_spells"]
)
def test_days_are_unpacked_only_after_the_last_shuffle(spark, sample_dir, name):
    after_unpacking, _ = get_physical_plan(
        all_queries()[name](spark, sample_dir)
    ).split("Generate posexplode")
    assert "Exchange" not in after_unpacking
