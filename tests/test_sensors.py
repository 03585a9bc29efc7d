"""Tests that splitting a series into time chunks does not change the results."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.helpers import assert_matches_sql, assert_rows, make_df, rows_of, run_sql
from thermospell.functions.stamps import DAY, HOUR
from thermospell.operators.profiles import QUANTILES
from thermospell.operators.runs import find_point_runs
from thermospell.operators.sensors import with_quality_flags
from thermospell.queries import quality
from thermospell.queries.inputs import read_clean
from thermospell.queries.shared_sql import CLEAN_READINGS

CHUNK_DURATIONS = [1000, 5 * HOUR, 10_000 * DAY]


def reference_runs(points, get_state, max_gap, min_span):
    runs = []
    for station, timestamp, tx in sorted(points):
        last_run = runs[-1] if runs else None
        if (
            last_run
            and last_run[:2] == [station, get_state(tx)]
            and (timestamp - last_run[3]).total_seconds() <= max_gap
        ):
            last_run[3:] = [timestamp, last_run[4] + 1, max(last_run[5], tx)]
        else:
            runs.append([station, get_state(tx), timestamp, timestamp, 1, tx])
    return [
        tuple(run)
        for run in runs
        if run[1] is not None and (run[3] - run[2]).total_seconds() >= min_span
    ]


@pytest.mark.parametrize("chunk_seconds", CHUNK_DURATIONS)
def test_chunked_runs_match_sequential_reference(spark, chunk_seconds):
    rng, points = random.Random(chunk_seconds), []
    for station in "AB":
        timestamp, tx = datetime(1969, 12, 20), 1.0
        for _ in range(1500):
            timestamp += timedelta(
                seconds=rng.choices([1, 600, HOUR, HOUR + 1], [20, 65, 10, 5])[0]
            )
            tx = rng.choice([-1.0, 0.0, -0.0, 1.0]) if rng.random() < 0.2 else tx
            points.append((station, timestamp, tx))
    state = when(col("tx") >= 0, col("tx"))
    df = make_df(spark, points, "station string, observed_at timestamp, tx double")
    expected = reference_runs(points, lambda tx: tx if tx >= 0 else None, HOUR, HOUR)
    assert len(expected) > 50
    assert_rows(find_point_runs(df, state, HOUR, HOUR, chunk_seconds), expected)


@pytest.mark.parametrize("chunk_seconds", CHUNK_DURATIONS)
def test_spikes_are_detected_across_chunk_boundaries(spark, awkward_dir, chunk_seconds):
    flagged = (
        with_quality_flags(read_clean(spark, awkward_dir), chunk_seconds)
        .filter("is_faulty")
        .drop("is_faulty")
    )
    assert_matches_sql(flagged, quality.READING_QUALITY_FLAGS_SQL, awkward_dir)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = f"""WITH {CLEAN_READINGS}
        SELECT station, month(obs_date), list(tx ORDER BY tx) FROM clean WHERE tx IS NOT NULL GROUP BY ALL"""
    estimates = rows_of(quality.temperature_quantiles(spark, data_dir))
    for (*key, values), row in zip(
        rows_of(run_sql(exact_sql, data_dir)), estimates, strict=True
    ):
        assert row[:3] == (*key, len(values))
        for quantile, estimate in zip(QUANTILES.values(), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""WITH {CLEAN_READINGS}
        SELECT period, count(*), count(DISTINCT (station, observed_at)), count(DISTINCT (station, obs_date))
        FROM (SELECT *, unnest([file_month::TEXT, (file_month // 100)::TEXT, 'all']) AS period FROM clean)
        GROUP BY period"""
    estimates = rows_of(quality.distinct_reading_counts(spark, data_dir))
    for expected, row in zip(
        rows_of(run_sql(exact_sql, data_dir)), estimates, strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
