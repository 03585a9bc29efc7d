from dataclasses import replace
from datetime import date

import pytest

from tests.helpers import (
    assert_rows,
    make_daily_df,
    make_df,
    collect_ordered_rows,
    get_physical_plan,
    make_daily_rows,
)
from thermospell.operators.display import build_report_table, with_labels
from thermospell.operators.rules import HEATWAVE, DayCondition
from thermospell.operators.wave_analysis import (
    find_gap_tolerant_heatwaves,
    find_near_misses,
    find_overlapping_waves,
)
from thermospell.operators.waves import WAVE_SCHEMA, find_waves, build_wave_calendar
from thermospell.plans.reports import find_station_waves
from thermospell.queries.waves import heatwaves_by_station

HEATWAVE_MAXIMA = [31.0, 31.0, 31.0, 26.0, 26.0]
COLDWAVE_MAXIMA = [-0.5] * 5
COLDWAVE_MINIMA = [-12.0, -12.0, -12.0, -5.0, -5.0]


def august(day):
    return date(2003, 8, day)


@pytest.mark.parametrize(
    ("maxima", "minima", "expected"),
    [
        pytest.param(
            HEATWAVE_MAXIMA, None, [("heatwave", 1, 5, 3, 31.0)], id="shortest heatwave"
        ),
        pytest.param(
            COLDWAVE_MAXIMA,
            COLDWAVE_MINIMA,
            [("coldwave", 1, 5, 3, -12.0)],
            id="shortest coldwave",
        ),
        pytest.param(
            [30.0, 25.0, 30.0, 25.0, 30.0],
            None,
            [("heatwave", 1, 5, 3, 30.0)],
            id="heat limits count",
        ),
        pytest.param([31.0] * 4, None, [], id="four days"),
        pytest.param([31.0, 31.0, 29.9, 26.0, 26.0], None, [], id="two tropical days"),
        pytest.param(
            [-0.5, -0.5, -0.5, -0.5, 0.0],
            COLDWAVE_MINIMA,
            [],
            id="zero is not freezing",
        ),
        pytest.param(
            COLDWAVE_MAXIMA,
            [-12.0, -12.0, -10.0, -5.0, -5.0],
            [],
            id="minus ten is no high frost",
        ),
        pytest.param(COLDWAVE_MAXIMA, [None] * 5, [], id="no minima"),
        pytest.param(
            COLDWAVE_MAXIMA,
            [-11.0, None, -13.0, None, -11.0],
            [("coldwave", 1, 5, 3, -13.0)],
            id="some minima",
        ),
        pytest.param([], None, [], id="no days"),
    ],
)
def test_standard_definitions(spark, maxima, minima, expected):
    waves = find_waves(
        make_daily_df(spark, make_daily_rows("2003-08-01", maxima, minima))
    )
    assert waves.dtypes == make_df(spark, [], WAVE_SCHEMA).dtypes
    assert_rows(
        waves,
        [
            ("A", kind, august(start), august(end), end - start + 1, *rest)
            for kind, start, end, *rest in expected
        ],
    )


@pytest.mark.parametrize(
    "between", [..., None, 24.9], ids=["missing", "null", "cooler"]
)
def test_one_non_qualifying_day_splits_a_heatwave(spark, between):
    waves = find_waves(
        make_daily_df(
            spark,
            make_daily_rows(
                "2003-08-01", [*HEATWAVE_MAXIMA, between, *HEATWAVE_MAXIMA]
            ),
        )
    )
    assert_rows(
        waves.select("from_date", "to_date"),
        [(august(1), august(5)), (august(7), august(11))],
    )


def test_waves_span_year_boundaries_but_not_stations(spark):
    days = make_daily_rows(
        "2011-12-30", COLDWAVE_MAXIMA, COLDWAVE_MINIMA
    ) + make_daily_rows("2012-01-04", [-1.0] * 4, [-20.0] * 4, "B")
    expected = [("A", "coldwave", date(2011, 12, 30), date(2012, 1, 3), 5, 3, -12.0)]
    assert_rows(find_waves(make_daily_df(spark, days)), expected)


def test_single_series_needs_no_grouping_key(spark):
    days = make_daily_df(spark, make_daily_rows("2003-08-01", HEATWAVE_MAXIMA)).drop(
        "station"
    )
    assert_rows(
        find_waves(days, keys=[]), [("heatwave", august(1), august(5), 5, 3, 31.0)]
    )


def test_finds_heatwave_for_one_station_from_raw_readings(spark):
    rows = [
        (code, f"{day} 12:00:00", str(high), "18.0", 200308)
        for code, day, high, _ in make_daily_rows("2003-08-01", HEATWAVE_MAXIMA)
    ]
    rows.append(("999_X_x", "2003-08-01 12:00:00", "35.0", "22.0", 200308))
    raw_readings = make_df(
        spark,
        rows,
        "station string, dtg string, tx_dryb_10 string, tn_dryb_10 string, file_month int",
    )
    assert_rows(
        find_station_waves(raw_readings, "A", [HEATWAVE]),
        [("A", "heatwave", august(1), august(5), 5, 3, 31.0)],
    )


@pytest.mark.parametrize(
    ("wave_type", "labels"),
    [
        ("heatwave", ["Number of tropical days", "Max temperature"]),
        ("coldwave", ["Number of high frost days", "Min temperature"]),
    ],
)
def test_report_sorts_by_date_and_rounds_half_away_from_zero(spark, wave_type, labels):
    waves = [
        ("A", wave_type, august(10), august(15), 6, 3, -10.25),
        ("A", wave_type, august(2), august(8), 7, 4, 35.05),
    ]
    report = with_labels(
        build_report_table(make_df(spark, waves, WAVE_SCHEMA), wave_type)
    )
    assert report.columns == [
        "From date",
        "To date (inc.)",
        "Duration (in days)",
        *labels,
    ]
    assert collect_ordered_rows(report) == [
        ("2 Aug 2003", "8 Aug 2003", 7, 4, 35.1),
        ("10 Aug 2003", "15 Aug 2003", 6, 3, -10.3),
    ]


def test_calendar_breaks_peak_ties_by_earliest_date(spark):
    days = make_daily_df(
        spark,
        make_daily_rows(
            "2003-08-01", COLDWAVE_MAXIMA, [None, -11.0, -13.0, -5.0, -13.0]
        ),
    )
    assert_rows(
        build_wave_calendar(days).select(
            "day_no", "is_special", "special_so_far", "is_peak"
        ),
        [
            (1, False, 0, False),
            (2, True, 1, False),
            (3, True, 2, True),
            (4, False, 2, False),
            (5, True, 3, False),
        ],
    )


def test_only_single_day_gaps_are_bridged(spark):
    maxima = [
        31.0,
        ...,
        31.0,
        26.0,
        ...,
        32.0,
        26.0,
        ...,
        ...,
        31.0,
        31.0,
        20.0,
        31.0,
        31.0,
        31.0,
    ]
    waves = find_gap_tolerant_heatwaves(
        make_daily_df(spark, make_daily_rows("2003-08-01", maxima))
    )
    assert_rows(waves, [("A", august(1), august(7), 5, 3, 2, 32.0)])


def test_near_misses_report_unmet_criteria(spark):
    maxima = [
        9.0,
        *[31.0] * 4,
        9.0,
        31.0,
        31.0,
        26.0,
        26.0,
        26.0,
        None,
        9.0,
        31.0,
        31.0,
        26.0,
        26.0,
    ]
    spells = find_near_misses(
        make_daily_df(spark, make_daily_rows("2003-08-01", maxima))
    )
    assert_rows(
        spells.select("from_date", "lacks", "borders_gap"),
        [
            (august(2), "days", False),
            (august(7), "special_days", True),
            (august(14), "both", True),
        ],
    )


@pytest.mark.parametrize(
    ("last_day", "effect"), [(7, "whole"), (5, "cut"), (4, "missed")]
)
def test_period_end_can_truncate_a_wave_or_prevent_its_detection(
    spark, last_day, effect
):
    waves = find_overlapping_waves(
        make_daily_df(spark, make_daily_rows("2003-08-01", [31.0] * 7)),
        august(1),
        august(last_day),
    )
    assert_rows(
        waves, [("A", "heatwave", august(1), august(7), 7, last_day, last_day, effect)]
    )


def test_find_waves_supports_large_rule_sets(spark):
    rules = [replace(HEATWAVE, name=str(i), min_days=i % 7) for i in range(1001)]
    waves = find_waves(
        make_daily_df(spark, make_daily_rows("2003-08-01", HEATWAVE_MAXIMA)), rules
    )
    assert_rows(
        waves.select("wave_type"),
        [(rule.name,) for rule in rules if rule.min_days <= 5],
    )


def test_unknown_comparison_operator_is_rejected():
    with pytest.raises(ValueError, match="unknown test"):
        DayCondition("daily_max", "=", 25.0)


def test_heatwave_threshold_filter_is_pushed_down_to_the_scan(
    spark, setting, sample_dir
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    assert "GreaterThanOrEqual(daily_max,25.0)" in get_physical_plan(
        heatwaves_by_station(spark, sample_dir)
    )
