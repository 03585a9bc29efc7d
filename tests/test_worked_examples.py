"""Query tests on small synthetic boundary cases, checked against complete, hand-computed results."""

import itertools
import random
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import (
    HEADER,
    assert_rows,
    make_data_line,
    make_df,
    number_lines,
    make_daily_rows,
    write_tables,
)
from thermospell.plans.requests import serve_requests
from thermospell.queries.catalog import all_queries
from thermospell.sources.tables import SCHEMAS

ARRIVAL_TIME = datetime(2005, 1, 1)
HEATWAVE_MAXIMA = [30.0, 30.0, 30.0, 25.0, 25.0]


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query against tables containing only the given rows."""
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def august(day, year=2003):
    return date(year, 8, day)


def make_reports(*all_series):
    return [(*row, ARRIVAL_TIME) for series in all_series for row in series]


def make_raw_reading(timestamp, tx, tn=None, station="A", file_month=200308):
    raw_values = [None if value is None else str(value) for value in (tx, tn)]
    return (station, timestamp, *raw_values, None, None, file_month, ARRIVAL_TIME)


def make_noon_readings(daily_rows, file_month=200308):
    return [
        make_raw_reading(f"{day} 12:00:00", high, low, station, file_month)
        for station, day, high, low in daily_rows
    ]


def registered(station, district="D", latitude=52.0, longitude=5.0):
    return (station, None, "manual", district, latitude, longitude, None)


def test_request_waves_merges_daily_extremes_across_files(query):
    readings = make_noon_readings(
        make_daily_rows("2003-01-28", [-1.0] * 4, [-12.0, -12.0, -5.0, -5.0]), 200301
    )
    readings += [make_raw_reading("2003-02-01 00:00:00", "", -15, file_month=200301)]
    readings += [make_raw_reading("2003-02-01 12:00:00", -1, -5, " A ", 200302)]
    requests = [
        (request_id, "coldwave", "A", 2003, None, 2003, end_month)
        for request_id, end_month in enumerate([None, None, 1])
    ]
    wave = (date(2003, 1, 28), date(2003, 2, 1), 5, 3, -15.0)
    assert_rows(
        query("request_waves", readings=readings, wave_requests=requests),
        [(0, *wave), (1, *wave)],
    )


def reference_waves(readings, wave_type):
    """Yield the waves in (date, tx, tn) rows, as a pure-Python reference implementation."""
    days = []
    for offset in range(200):
        day = date(2003, 1, 1) + timedelta(offset)
        high = max(
            (
                tx
                for reading_date, tx, _ in readings
                if reading_date == day and tx is not None
            ),
            default=10,
        )
        low = min(
            (
                tn
                for reading_date, _, tn in readings
                if reading_date == day and tn is not None
            ),
            default=0,
        )
        days.append(
            (day, high >= 25, high >= 30, high)
            if wave_type == "heatwave"
            else (day, high < 0, low < -10, low)
        )
    for qualifies, run in itertools.groupby(days, key=lambda day: day[1]):
        dates, _, special_flags, values = zip(*run)
        if qualifies and len(dates) >= 5 and sum(special_flags) >= 3:
            yield dates[0], dates[-1], len(dates), sum(special_flags), (
                max if wave_type == "heatwave" else min
            )(values)


def test_request_waves_matches_reference_when_days_span_files(query):
    rng, samples = random.Random(2), []
    for offset, month in itertools.product(range(200), (1, 2, 3)):
        highs = (
            [24.9, 25.0, 30.0, 33.0, None]
            if offset < 100
            else [*[-3.0] * 9, 0.0, *[None] * 6]
        )
        tx, tn = rng.choice(highs), rng.choice([-10.0, -10.1, -2.0, None])
        samples.append((month, date(2003, 1, 1) + timedelta(offset), tx, tn))
    cases = itertools.product(
        ["heatwave", "coldwave"], itertools.combinations_with_replacement((1, 2, 3), 2)
    )
    requests = [
        (request_id, wave_type, "A", 2003, start, 2003, end)
        for request_id, (wave_type, (start, end)) in enumerate(cases)
    ]
    expected = [
        (request_id, *wave)
        for request_id, wave_type, _, _, start, _, end in requests
        for wave in reference_waves(
            [sample[1:] for sample in samples if start <= sample[0] <= end], wave_type
        )
    ]
    assert len({wave[0] for wave in expected}) > 8
    readings = [
        make_raw_reading(f"{day} 00:00:00", tx, tn, file_month=200300 + month)
        for month, day, tx, tn in samples
    ]
    assert_rows(
        query("request_waves", readings=readings, wave_requests=requests), expected
    )


def test_requests_are_resolved_or_rejected_with_first_validation_error(
    spark, query, tmp_path
):
    requests = [
        (1, "heatwave", None, 2003, None, 2004, None),
        (2, "coldwave", "B", 2003, 12, 2003, 12),
        (3, "Heatwave", "B", None, 0, 2003, 1),
        (4, "heatwave", "B", 2003, 13, None, 1),
        (5, "heatwave", "B", 2004, 1, 2003, 0),
        (6, "coldwave", "B", 2003, 2, 2003, 1),
    ]
    errors = list(
        enumerate(["unknown_type", "missing_year", "bad_month", "end_before_start"], 3)
    )
    valid = [
        (1, "ok", "260_T_a", 200301, 200412, 24),
        (2, "ok", "B", 200312, 200312, 1),
    ]
    expected = valid + [(*error, "B", None, None, None) for error in errors]
    assert_rows(query("request_validation", wave_requests=requests), expected)
    empty_readings = make_df(spark, [], SCHEMAS["readings"])
    serve_requests(
        make_df(spark, requests, SCHEMAS["wave_requests"]),
        empty_readings,
        str(tmp_path),
    )
    assert_rows(spark.read.parquet(str(tmp_path / "rejected")), errors)


def test_rule_driven_waves(query):
    rules = [
        (
            "strict",
            "daily_min",
            ">",
            15.0,
            2,
            "daily_max",
            ">",
            30.0,
            1,
            "daily_max",
            "lowest",
        ),
        (
            "loose",
            "daily_min",
            ">=",
            15.0,
            3,
            "daily_max",
            "<=",
            30.0,
            0,
            "daily_min",
            "highest",
        ),
    ]
    reports = make_reports(
        make_daily_rows(
            "2003-08-01",
            [30.0, 31.0, None, 30.0, 30.0, 30.0],
            [16.0, 17.0, 15.0, None, 16.0, 16.0],
        )
    )
    assert_rows(
        query("rule_driven_waves", daily_reports=reports, wave_rules=rules),
        [
            ("strict", "A", august(1), august(2), 2, 1, 30.0),
            ("loose", "A", august(1), august(3), 3, 1, 17.0),
        ],
    )


def test_heatwave_nights(query):
    lows = {"01 07:59": 1, "01 19:59": 2, "01 20:00": 20, "02 08:00": 3}
    lows |= {"02 23:00": 25, "03 07:59": 19.9, "06 07:59": 20}
    readings = make_noon_readings(
        make_daily_rows("2003-08-01", HEATWAVE_MAXIMA)
        + make_daily_rows("2003-08-01", HEATWAVE_MAXIMA, station="B")
    )
    readings += [
        make_raw_reading(f"2003-08-{day_and_time}:00", None, low)
        for day_and_time, low in lows.items()
    ]
    assert_rows(
        query("heatwave_nights", readings=readings),
        [
            ("A", august(1), august(5), 3, 2, 20.0, august(1)),
            ("B", august(1), august(5), 0, 0, None, None),
        ],
    )


def test_record_days(query):
    extremes = zip(
        range(1995, 2002),
        [20.0, 22.0, 22.0, 21.0, 20.0, 22.0, 22.1],
        [9.0, None, 8.0, 8.0, 9.0, 7.0, 6.0],
    )
    reports = make_reports(
        [("A", august(1, year), high, low) for year, high, low in extremes]
    )
    assert_rows(
        query("record_days", daily_reports=reports).drop("station"),
        [
            (august(1, 2001), "high", 22.1, 22.0, august(1, 1996)),
            (august(1, 2001), "low", 6.0, 7.0, august(1, 2000)),
        ],
    )


def test_daily_anomalies(query):
    """Only January 1 has all 30 observations within its +/-7-day window."""
    reports = make_reports(
        make_daily_rows("2001-12-25", [1.0] * 15),
        make_daily_rows("2002-12-25", [3.0] * 14 + [6.0]),
    )
    assert_rows(
        query("daily_anomalies", daily_reports=reports),
        [
            ("A", date(2002, 1, 1), 1.0, 30, 2.1, -1.1),
            ("A", date(2003, 1, 1), 3.0, 30, 2.1, 0.9),
        ],
    )


def test_hottest_five_days(query):
    reports = make_reports(
        make_daily_rows(
            "2002-12-27", [1.0, 0.1, 5.0, 5.0, 5.0, 5.0, 0.1, None, 9.0, 9.0, 9.0, 9.0]
        )
    )
    assert_rows(
        query("hottest_five_days", daily_reports=reports).drop("station"),
        [
            (2002, date(2002, 12, 27), date(2002, 12, 31), 3.22, 0.1),
            (2003, date(2002, 12, 28), date(2003, 1, 1), 4.02, 0.1),
        ],
    )


def test_percentile_warm_spells(query):
    """The 90th percentile of A's 100 values is 21. B is one value short of the minimum sample size."""
    baseline = [
        make_daily_rows(f"{year}-08-01", [20.0] * 29, station=station)
        for year in (2000, 2001, 2002)
        for station in "AB"
    ]
    warm_highs = [
        22.0,
        23.0,
        22.0,
        22.0,
        22.0,
        21.0,
        25.0,
        25.0,
        25.0,
        25.0,
        20.0,
        25.0,
        20.0,
    ]
    reports = make_reports(
        *baseline,
        make_daily_rows("2003-08-01", warm_highs),
        make_daily_rows("2003-08-01", warm_highs[:-1], station="B"),
    )
    assert_rows(
        query("percentile_warm_spells", daily_reports=reports),
        [("A", august(1), august(5), 5, 23.0, 6.0)],
    )


def test_district_waves(query):
    """Two of four stations qualify as a district wave; two of five, or a single station, do not."""
    wave_series = [
        make_daily_rows(start, HEATWAVE_MAXIMA, station=station)
        for start, station in (("2003-08-01", "A"), ("2003-08-02", "B"))
    ]
    cool_series = [
        make_daily_rows("2003-08-02", [9.0] * 4, station=station) for station in "CD"
    ]
    cool_series.append(make_daily_rows("2003-08-03", [9.0, None], station="E"))
    assert_rows(
        query(
            "district_waves",
            daily_reports=make_reports(*wave_series, *cool_series),
            stations=list(map(registered, "ABCDE")),
        ),
        [
            ("D", "heatwave", august(2), august(2), 1, 2, 2),
            ("D", "heatwave", august(4), august(5), 2, 2, 4),
        ],
    )


def test_top_waves_by_district(query):
    tied_series = [
        make_daily_rows(f"2003-08-0{day}", HEATWAVE_MAXIMA, station=station)
        for day, station in ((2, "A"), (1, "a"), (1, "B"))
    ]
    reports = make_reports(
        *tied_series,
        make_daily_rows("2003-08-20", [*HEATWAVE_MAXIMA, 25.1]),
        make_daily_rows("2003-08-01", [-0.5] * 5, [-11.0] * 5, "Z"),
    )
    assert_rows(
        query(
            "top_waves_by_district",
            daily_reports=reports,
            stations=list(map(registered, "AaB")),
        ),
        [
            ("D", "heatwave", 1, "A", august(20), august(25), 15.1),
            ("D", "heatwave", 2, "B", august(1), august(5), 15.0),
            ("D", "heatwave", 3, "a", august(1), august(5), 15.0),
            ("unknown", "coldwave", 1, "Z", august(1), august(5), 2.5),
        ],
    )


def test_wave_year_summary(query):
    winter_rows = make_daily_rows(
        "2002-12-30", [-1.0] * 5 + [0.0], [-11.0, -10.0, -11.0, -11.0, None, -11.0]
    )
    reports = make_reports(
        winter_rows,
        make_daily_rows("2003-08-01", [*HEATWAVE_MAXIMA, 24.9]),
        make_daily_rows("2004-01-01", [None]),
    )
    assert_rows(
        query("wave_year_summary", daily_reports=reports),
        [
            ("A", 2002, 2, 0, 0, 2, 1, 0, 1, 0, 2),
            ("A", 2003, 10, 5, 3, 3, 3, 1, 0, 5, 3),
            ("A", 2004, *[0] * 9),
        ],
    )


def test_threshold_sweep(query):
    reports = make_reports(
        make_daily_rows("2003-08-01", [*HEATWAVE_MAXIMA, 24.0, 23.0]),
        make_daily_rows("2003-08-01", [31.0] * 3, station="B"),
    )
    expected = dict.fromkeys(itertools.product(range(23, 28), (3, 5, 7)), (0, 0, 0, 0))
    expected |= {
        (23, 3): (2, 2, 10, 7),
        (23, 5): (1, 1, 7, 7),
        (23, 7): (1, 1, 7, 7),
        (24, 3): (2, 2, 9, 6),
    }
    expected |= {
        (24, 5): (1, 1, 6, 6),
        (25, 3): (2, 2, 8, 5),
        (25, 5): (1, 1, 5, 5),
        (26, 3): (1, 1, 3, 3),
    }
    assert_rows(
        query("threshold_sweep", daily_reports=reports),
        [(*thresholds, *counts) for thresholds, counts in expected.items()],
    )


def test_layout_drift(query):
    files = {
        "n/1/kis_tot_200211": ["# DTG A B"],
        "n/1/kis_tot_200212": ["# DTG replaced"],
        "n/2/kis_tot_200212": ["# DTG A B", "# DTG second"],
        "n/1/kis_tot_200301": ["no header"],
        "n/1/kis_tot_200302": ["# DTG B a C"],
        "n/1/kis_tot_200303": ["# DTG B  a C"],
    }
    assert_rows(
        query("layout_drift", archive_lines=number_lines(files)),
        [("n", 200302, 200212, "C,a", "A", 1), ("n", 200303, 200302, "", "", 2)],
    )


def test_missing_months(query):
    files = {
        "n/1/kis_tot_200211": [HEADER, make_data_line("t")],
        "n/1/kis_tot_200212.bak": [HEADER, make_data_line("t")],
        "n/1/kis_tot_200301": [HEADER, make_data_line("t")],
        "n/2/kis_tot_200301": [make_data_line("t"), HEADER],
        "n/1/kis_tot_200302": [HEADER, make_data_line("t", "")],
    }
    assert_rows(
        query("missing_months", archive_lines=number_lines(files)),
        [
            ("n", 200212, "no_file"),
            ("n", 200301, "no_rows"),
            ("n", 200302, "no_station"),
        ],
    )


def test_raw_value_profile(query):
    readings = [
        make_raw_reading(" 2003-08-01 00:00:00", "+1.5", " "),
        make_raw_reading("03-08-01 00:00:00", "NaN", None, station=None),
        *[make_raw_reading("20030801000000", "1,5", "2")] * 2,
        make_raw_reading("2003-02-30 00:00:00", "", "Infinity"),
        make_raw_reading(None, 1, 2, file_month=200309),
    ]
    expected = [(200308, 5, 1, 1, 2, 1, 3, 4), (200309, 1, 0, 0, 0, 1, 0, 0)]
    assert_rows(query("raw_value_profile", readings=readings), expected)


def test_station_completeness(query):
    readings = [
        make_raw_reading(f"2004-01-31 00:{mm_ss}", 1)
        for mm_ss in ("00:00", "09:59", "10:00")
    ]
    assert_rows(
        query(
            "station_completeness",
            readings=[*readings, make_raw_reading("2004-03-01 00:00:00", None, 1)],
        ),
        [
            ("A", 200401, 2, 2 / (31 * 144), 1, 30),
            ("A", 200402, 0, 0.0, 0, 29),
            ("A", 200403, 0, 0.0, 0, 31),
        ],
    )


def test_station_outages(query):
    samples = [
        ("01 12:00:00", 1),
        ("02 12:00:00", 2),
        ("02 12:00:00", 3),
        ("03 00:00:00", None),
        ("03 12:00:01", 4),
    ]
    readings = [
        make_raw_reading(f"2003-08-{day_and_time}", tx)
        for day_and_time, tx in [*samples, ("06 00:00:01", 5), ("06 00:00:01", 6)]
    ]
    assert_rows(
        query("station_outages", readings=readings),
        [
            (
                "A",
                datetime(2003, 8, 2, 12),
                datetime(2003, 8, 3, 12, 0, 1),
                86_401,
                0,
                3.0,
                4.0,
            ),
            (
                "A",
                datetime(2003, 8, 3, 12, 0, 1),
                datetime(2003, 8, 6, 0, 0, 1),
                216_000,
                2,
                4.0,
                6.0,
            ),
        ],
    )


def test_screened_wave_changes(query):
    maxima = {
        "altered": [*HEATWAVE_MAXIMA, 60.1],
        "gone": [30.0, 30.0, 99.9, 25.0, 25.0],
        "untouched": [*HEATWAVE_MAXIMA, 60.0],
    }
    readings = make_noon_readings(
        [
            row
            for station, highs in maxima.items()
            for row in make_daily_rows("2003-08-01", highs, station=station)
        ]
    )
    assert_rows(
        query("screened_wave_changes", readings=readings),
        [
            ("raw", "altered", "heatwave", august(1), august(6), 6, 4, 60.1),
            ("screened", "altered", "heatwave", august(1), august(5), 5, 3, 30.0),
            ("raw", "gone", "heatwave", august(1), august(5), 5, 3, 99.9),
        ],
    )


def test_station_register_audit(query):
    stations = [
        registered("A"),
        registered("B", None, longitude=float("nan")),
        registered("C"),
    ]
    readings = [
        make_raw_reading("t", 1, station=station)
        for station in (" A", "a", "a", "", None)
    ]
    reports = make_reports(make_daily_rows("2003-08-01", [1.0], station="B"))
    assert_rows(
        query(
            "station_register_audit",
            stations=stations,
            readings=readings,
            daily_reports=reports,
        ),
        [
            ("a", "unregistered", 2, 0),
            ("B", "no_district", 0, 1),
            ("B", "no_position", 0, 1),
            ("C", "no_data", 0, 0),
        ],
    )


def test_gap_filled_waves(query):
    """B is 2 degrees cooler than A on their 30 overlapping dates, so its 28 is bias-corrected to 30."""
    target_rows = make_daily_rows(
        "2003-07-06", [10.0] * 26 + [30.0, 30.0, ..., 25.0, 25.0]
    )
    donor_rows = make_daily_rows(
        "2003-07-06", [8.0] * 26 + [28.0, 28.0, 28.0, 23.0, 23.0], station="B"
    )
    assert_rows(
        query(
            "gap_filled_waves",
            daily_reports=make_reports(target_rows, donor_rows),
            stations=list(map(registered, "AB")),
        ),
        [("A", "heatwave", august(1), august(5), 5, 3, 30.0, 1)],
    )


def test_gridded_waves(query):
    """At the equator, only the three grid points midway between the hot and cool stations are within 30 km of all."""
    stations = [
        registered(station, latitude=0.0, longitude=lon)
        for station, lon in zip("ABC", (-0.25, -0.25, 0.25))
    ]
    hot_series = [
        make_daily_rows(
            "2003-08-01", [35.0, 35.0, 38.0, 27.5, 27.5, 40.0], station=station
        )
        for station in "AB"
    ]
    reports = make_reports(
        *hot_series, make_daily_rows("2003-08-01", [20.0] * 5 + [None], station="C")
    )
    expected = [
        (lat_index, 0, "heatwave", august(1), august(5), 5, 3, 32.0)
        for lat_index in (-1, 0, 1)
    ]
    assert_rows(
        query("gridded_waves", daily_reports=reports, stations=stations), expected
    )
