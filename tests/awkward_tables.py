"""Synthetic input tables dominated by edge cases: deliberately malformed text, ties, boundary values and gaps."""

import math
import random
from datetime import date, datetime, timedelta

from tests.helpers import (
    HEADER,
    make_tar_archive,
    make_data_line,
    make_month_lines,
    number_lines,
)

INVALID_TIMESTAMPS = [
    None,
    "",
    "  ",
    "no clock",
    "2002-02-30 00:00:00",
    "2002-07-01 24:00:00",
    "2002-07-01 00:00:60",
    "2002-7-01 00:00:000",
    "2002-07-01T00:00:00",
    "2002-07-01",
    "200207010000",
    "20021301000000",
    "0000-07-01 00:00:00",
    "2002-07-01 00:00:00\t",
    "2002-07-01 00:00:0Z",
    "+002-07-01 00:00:00",
    "٢٠٠٢-07-01 00:00:00",
    "2002-07-01 00:00:00\n",
    "01-02-29 00:00:00",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "-inf",
    "12,5",
    "21.5C",
    "1f",
    "2d",
    "0x1p3",
    "1e999",
    "\t3",
    "1 2",
    ".",
    "-",
    "e5",
    "1.2.3",
    "+3",
    "12.",
    ".5",
    "1e1",
    " 7.5 ",
    "-0",
    "0",
    "99.9",
    "-99.9",
    "60",
    "60.1",
]
EDGE_CASE_STATIONS = [
    None,
    "",
    "  ",
    " 260_T_a ",
    "260_t_a",
    "260_T_a\t",
    "Ünregistered",
]

# Six co-located stations, some nearby, pairs across the date line and the pole, and some with missing coordinates.
STATIONS = [
    ("260_T_a", "D1", 52.0, 5.0),
    *[(f"crowd{index}", "D1", 52.1, 5.0) for index in range(6)],
    ("east", "D1", 52.1, 5.4),
    ("far east", "D2", 52.1, 5.8),
    ("line_e", "D2", 0.0, 179.95),
    ("line_w", "D2", 0.0, -179.95),
    ("pole_a", "unknown", 89.95, 0.0),
    ("pole_b", None, 89.95, 180.0),
    ("no_place", "D2", None, 5.0),
    ("nan_place", None, 52.1, math.nan),
]
RULES = [
    (
        "heatwave",
        "daily_max",
        ">=",
        25.0,
        5,
        "daily_max",
        ">=",
        30.0,
        3,
        "daily_max",
        "highest",
    ),
    (
        "coldwave",
        "daily_max",
        "<",
        0.0,
        5,
        "daily_min",
        "<",
        -10.0,
        3,
        "daily_min",
        "lowest",
    ),
    (
        "any_freeze",
        "daily_max",
        "<=",
        0.0,
        1,
        "daily_min",
        "<=",
        -10.0,
        0,
        "daily_min",
        "highest",
    ),
    (
        "mild_nights",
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
        "bad_measure",
        "humidity",
        ">",
        0.0,
        1,
        "daily_max",
        ">",
        0.0,
        0,
        "daily_max",
        "highest",
    ),
    (
        "bad_op",
        "daily_max",
        ">",
        0.0,
        1,
        "daily_max",
        "=",
        0.0,
        0,
        "daily_max",
        "highest",
    ),
    (
        "bad_kind",
        "daily_max",
        ">",
        0.0,
        1,
        "daily_max",
        ">",
        0.0,
        0,
        "daily_max",
        "mean",
    ),
]
TEMPERATURES_BY_WEATHER_TYPE = {
    "hot": [25.0, 25.0, 29.9, 30.0, 30.0, 31.0, 31.0, 35.05],
    "mild": [0.0, 12.0, 24.9],
    "cold": [-0.1, -2.0, -2.0, -5.25],
}


def build_tables():
    rng = random.Random(7)
    files = _generate_archive(rng)
    return {
        "readings": _generate_readings(rng),
        "archive_lines": rng.sample(number_lines(files), k=len(number_lines(files))),
        "archive_bundles": [
            (1, "upload.tgz", make_tar_archive(files.items())),
            (2, "upload.tgz", None),
        ],
        "landing_files": [
            ("run 1/a+b%41.csv", 'LOCATION,DTG\r\n"a,""b""",\\\r\n\r\nshort\n'),
            ("_empty", ""),
        ],
        "daily_reports": _generate_reports(rng),
        "stations": [
            (code, None, "manual", district, lat, lon, None)
            for code, district, lat, lon in STATIONS
        ],
        "wave_requests": _generate_requests(rng),
        "wave_rules": RULES,
    }


def _generate_weather_types(rng, num_days):
    weather_types = []
    while len(weather_types) < num_days:
        weather_types += [rng.choice(list(TEMPERATURES_BY_WEATHER_TYPE))] * rng.randint(
            1, 14
        )
    return weather_types[:num_days]


def _generate_reports(rng):
    """Generate daily reports around year ends, leap days and the end of July. Stations share one weather pattern."""
    start_dates = [
        date(year, month, 5) for year in range(1996, 2005) for month in (2, 7, 12)
    ]
    dates = [start + timedelta(offset) for start in start_dates for offset in range(40)]
    rows = []
    for day, weather_type in zip(dates, _generate_weather_types(rng, len(dates))):
        for station in [code for code, *_ in STATIONS] + [
            " 260_T_a",
            "",
            'say "a",\nb',
        ]:
            for _ in range(rng.choices([0, 1, 2], [5, 85, 10])[0]):
                high = rng.choice(
                    TEMPERATURES_BY_WEATHER_TYPE[
                        (
                            weather_type
                            if rng.random() < 0.95
                            else rng.choice(list(TEMPERATURES_BY_WEATHER_TYPE))
                        )
                    ]
                )
                high += 20 * (date(2003, 7, 28) <= day <= date(2003, 8, 3))
                temperatures = [high, high - rng.choice([8.0, 9.9, 10.0, 12.0])]
                if rng.random() < 0.06:
                    temperatures[rng.randrange(2)] = rng.choice(
                        [None, math.nan, math.inf, -math.inf]
                    )
                received_at = datetime(day.year, day.month, 1) + timedelta(
                    rng.choices([35, 3000], [9, 1])[0]
                )
                rows.append(
                    (
                        station,
                        day if rng.random() < 0.99 else None,
                        *temperatures,
                        received_at,
                    )
                )
    return rows


def _generate_readings(rng):
    rows = []
    for station in ["260_T_a", "east", "pole_b"]:
        for start in (datetime(1999, 11, 20), datetime(2002, 6, 20)):
            timestamp, weather_types = start, _generate_weather_types(rng, 80)
            while (day := (timestamp - start).days) < len(weather_types):
                rows += [
                    _generate_reading(rng, station, timestamp, weather_types[day])
                    for _ in range(rng.choice([1, 1, 2]))
                ]
                (gap_seconds,) = rng.choices(
                    [1, 3600, 21600, 21601, 86400, 90000], [9, 40, 40, 4, 1, 1]
                )
                timestamp += timedelta(seconds=gap_seconds)
    return rows + rng.sample(rows, 200)


def _generate_reading(rng, station, timestamp, weather_type):
    filed_at = timestamp + timedelta(
        seconds=-1, days=rng.choices([0, 45, 400], [90, 8, 2])[0]
    )
    high = rng.choice(TEMPERATURES_BY_WEATHER_TYPE[weather_type])
    raw_fields = [
        station,
        timestamp.strftime(
            rng.choice(["%Y-%m-%d %H:%M:%S", " %y-%m-%d %H:%M:%S", "%Y%m%d%H%M%S  "])
        ),
        str(high),
        str(high - rng.choices([10, 5, -1], [60, 39, 1])[0]),
    ]
    for index, edge_cases in enumerate(
        [EDGE_CASE_STATIONS, INVALID_TIMESTAMPS, EDGE_CASE_NUMBERS, EDGE_CASE_NUMBERS]
    ):
        if rng.random() < 0.03:
            raw_fields[index] = rng.choice(edge_cases)
    return (
        *raw_fields,
        None,
        None,
        filed_at.year * 100 + filed_at.month,
        datetime(filed_at.year, filed_at.month, 15) + timedelta(31),
    )


def _generate_archive(rng):
    def generate_month_lines(year, month):
        highs = [
            rng.choice(TEMPERATURES_BY_WEATHER_TYPE[weather_type])
            for weather_type in _generate_weather_types(rng, 31)
        ]
        return make_month_lines(
            f"{year}-{month:02d}-01", highs, [round(high - 10, 2) for high in highs]
        )

    files = {
        f"a/1/kis_tot_{year}{month:02d}": generate_month_lines(year, month)
        for year in (1999, 2001, 2004)
        for month in (1, 2, 7, 8, 12)
    }
    line = make_data_line("01-07-01 00:00:00", "x", "1.0", "2.0")
    return files | {
        "a/2/kis_tot_200107": generate_month_lines(2001, 7),
        "a/2/kis_tot_200108": ["# nothing to report"],
        "a/0/kis_tot_200112": [HEADER],
        "a/3/kis_tot_all/kis_tot_ 200407 ": generate_month_lines(2004, 7),
        "a/9/kis_tot_200101.bak": generate_month_lines(2001, 1),
        "a/9/kis_tot_200101.gz": ["not compressed, whatever its name says"],
        "a/9/KIS_TOT_200101": generate_month_lines(2001, 1),
        "a/9/kis_tot_200113": [HEADER, line],
        "a/9/kis_tot_200101\n": [HEADER, line],
        "kis_tot_200101": [HEADER, line],
        "b/1/kis_tot_200011": [line, "#DTG is no header", line],
        "b/1/kis_tot_200012": [
            line,
            "",
            " \t\r",
            HEADER + " \t\r",
            line + "\r",
            line,
            "#" + line,
            line[:25],
            "ü😀",
        ],
        "b/1/kis_tot_200101": [HEADER.replace("LOCATION", "SITE    "), line],
        "b/1/kis_tot_200104": [
            HEADER,
            line,
            "# DTG TN_DRYB_10 😀 LOCATION LOCATION year",
            "a😀\tb c\t" * 7,
            "# DTG",
        ],
        "b/1/kis_tot_200105": [
            "# DTGX  DTG  Location  a\tb  X  x  X",
            "0123456789" * 400,
            "\t   \t x",
        ],
        "b/é/kis_tot_200106": [HEADER[:-12], line],
        "b/z/kis_tot_200106": [HEADER, line],
    }


def _generate_requests(rng):
    years = [None, -(2**31), 1999, 2000, 2002, 2002, 2**31 - 1]
    months = [None, None, 0, 1, 7, 8, 12, 13]
    return [
        (
            request_id,
            rng.choice(["heatwave", "coldwave"] * 4 + ["Heatwave", None]),
            rng.choice([None, "260_T_a", " 260_T_a ", "east", "nowhere"]),
            *[rng.choice(options) for options in (years, months, years, months)],
        )
        for request_id in range(400)
    ]
