import itertools
import math
import random
import re
from datetime import date, datetime

import pytest

from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.helpers import assert_rows, make_df, collect_ordered_rows, get_physical_plan
from thermospell.operators.cleaning import clean_readings, find_invalid_readings
from thermospell.operators.daily import days_from_readings
from thermospell.queries.readings import all_station_waves, station_series

RAW_READING_SCHEMA = (
    "station string, dtg string, tx_dryb_10 string, tn_dryb_10 string, file_month int"
)
NOON = "2003-08-01 12:00:00"


def test_parses_all_timestamp_formats(spark):
    cases = [
        ("2019-07-01 00:10:00", 201907, datetime(2019, 7, 1, 0, 10)),
        (" 2019-07-01 23:59:59  ", 199901, datetime(2019, 7, 1, 23, 59, 59)),
        ("20030701001000", 200307, datetime(2003, 7, 1, 0, 10)),
        ("03-07-01 00:10:00", 200307, datetime(2003, 7, 1, 0, 10)),
        ("97-01-05 00:10:00", 199701, datetime(1997, 1, 5, 0, 10)),
        ("00-01-01 00:00:00", 199912, datetime(2000, 1, 1)),
        ("99-12-31 00:00:00", 200001, datetime(1999, 12, 31)),
        ("00-02-29 00:00:00", 200002, datetime(2000, 2, 29)),
        ("50-01-01 00:00:00", 200012, datetime(1950, 1, 1)),
        ("49-01-01 00:00:00", 200001, datetime(2049, 1, 1)),
    ]
    raw_df = make_df(
        spark,
        [("A", timestamp, "1", "1", month) for timestamp, month, _ in cases],
        RAW_READING_SCHEMA,
    )
    actual = collect_ordered_rows(
        clean_readings(raw_df).select("observed_at", "obs_date")
    )
    assert actual == [(observed_at, observed_at.date()) for *_, observed_at in cases]


def reference_parse_timestamp(text, file_year):
    trimmed = text.strip(" ")
    delimited_pattern = (
        r"([0-9]{4}|[0-9]{2})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
    )
    if not (
        match := re.fullmatch(delimited_pattern, trimmed)
        or re.fullmatch("([0-9]{4})" + "([0-9]{2})" * 5, trimmed)
    ):
        return None
    year, *rest = map(int, match.groups())
    if len(match[1]) == 2:
        year = min(
            range(year, 10_000, 100), key=lambda candidate: abs(candidate - file_year)
        )
    try:
        return datetime(year, *rest)
    except ValueError:
        return None


def test_fuzzed_timestamp_parsing_matches_strict_parser(spark):
    # Fuzz by replacing, deleting and inserting characters, including all that are significant to Spark's cast.
    rng, timestamps = random.Random(2), set()
    while len(timestamps) < 60_000:
        timestamp = rng.choice(
            ["2004-02-29 23:59:50", "04-02-09 03:05:00", "20040229235950"]
        )
        for _ in range(rng.randint(1, 4)):
            position = rng.randint(0, len(timestamp))
            replacement = rng.choice([*"0169-+:. TZ\t\né", "", "", ""])
            timestamp = (
                timestamp[:position]
                + replacement
                + timestamp[position + rng.randint(0, 1) :]
            )
        timestamps.add(timestamp)
    raw_df = make_df(
        spark,
        [(f"<{timestamp}>", timestamp, "", "", 200402) for timestamp in timestamps],
        RAW_READING_SCHEMA,
    )
    expected = [
        (f"<{timestamp}>", observed_at)
        for timestamp in timestamps
        if (observed_at := reference_parse_timestamp(timestamp, 2004))
    ]
    assert len(expected) > 100
    assert_rows(clean_readings(raw_df).select("station", "observed_at"), expected)


def test_numeric_parsing_of_short_strings_matches_strict_parser(spark):
    # Synthetic input: every five-character string over this alphabet.
    texts = ["".join(chars) for chars in itertools.product("01.-e \tfx", repeat=5)] + [
        "0x.1p1",
        "9" * 400 + ".0",
    ]
    numeric_texts = [
        text
        for text in texts
        if re.fullmatch(r" *-?([0-9]+\.?[0-9]*|\.[0-9]+)(e-?[0-9]+)? *", text)
    ]
    raw_df = make_df(
        spark,
        [(f"<{text}>", NOON, text, "", 200308) for text in texts],
        RAW_READING_SCHEMA,
    )
    assert_rows(
        clean_readings(raw_df).select("station", "tx").dropna(),
        [
            (f"<{text}>", float(text))
            for text in numeric_texts
            if math.isfinite(float(text))
        ],
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_invalid_timestamps_are_quarantined_under_any_parser_policy(
    spark, setting, policy
):
    setting("spark.sql.legacy.timeParserPolicy", policy)
    raw_df = make_df(
        spark,
        [("A", timestamp, "1", "1", 200207) for timestamp in INVALID_TIMESTAMPS],
        RAW_READING_SCHEMA,
    )
    assert clean_readings(raw_df).count() == 0
    assert_rows(
        find_invalid_readings(raw_df),
        [
            ("A", timestamp, "1", "1", 200207, "bad_stamp", True)
            for timestamp in INVALID_TIMESTAMPS
        ],
    )


def test_only_finite_decimals_are_valid_temperatures(spark):
    valid_values = {
        "180": 180.0,
        "+3": 3.0,
        "12.": 12.0,
        ".5": 0.5,
        "1e1": 10.0,
        " -99.9 ": -99.9,
    }
    # Synthetic invalid values, including some that Spark's built-in cast would accept.
    invalid_values = [
        "abc",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "21.5C",
        "1f",
        "0x1p3",
        "\t3",
        "1 2",
        "-",
        "1.2.3",
    ]
    texts = [*valid_values, *invalid_values, "", " ", None]
    raw_df = make_df(
        spark, [("A", NOON, text, "", 200308) for text in texts], RAW_READING_SCHEMA
    )
    assert collect_ordered_rows(clean_readings(raw_df).select("tx", "tn")) == [
        (valid_values.get(text), None) for text in texts
    ]
    invalid_df = find_invalid_readings(raw_df).select("tx_dryb_10", "reason", "dropped")
    assert_rows(invalid_df, [(text, "bad_measure", False) for text in invalid_values])


def test_station_filter_trims_spaces_and_is_case_sensitive(spark):
    codes = [
        "260_T_a",
        "260_T_a  ",
        " 260_T_a",
        "260_T_ab",
        "260_t_a",
        "999_X_x",
        " ",
        None,
    ]
    raw_df = make_df(
        spark, [(code, NOON, "1", "1", 200308) for code in codes], RAW_READING_SCHEMA
    )
    assert_rows(clean_readings(raw_df, "260_T_a").select("station"), [("260_T_a",)] * 3)
    assert clean_readings(raw_df).count() == 6
    assert_rows(
        find_invalid_readings(raw_df).select("station", "reason"),
        [(" ", "no_station"), (None, "no_station")],
    )


@pytest.mark.parametrize("column", ["station", "dtg"])
def test_missing_key_column_raises_with_column_name(spark, column):
    with pytest.raises(ValueError, match=f"lack the column {column};"):
        clean_readings(make_df(spark, [], RAW_READING_SCHEMA).drop(column))


def test_missing_measure_column_defaults_to_null(spark):
    raw_df = make_df(spark, [("A", NOON, "31", "18", 200308)], RAW_READING_SCHEMA).drop(
        "tn_dryb_10"
    )
    assert_rows(clean_readings(raw_df).select("tx", "tn"), [(31.0, None)])


def test_daily_aggregation_starts_at_midnight_and_keeps_all_null_days(spark):
    rows = [
        ("A", "2003-08-01 00:00:00", "20", "19", 200307),
        ("A", "2003-08-01 23:50:00", "31", "", 200308),
        ("A", "2003-08-02 00:00:00", "NaN", "", 200308),
    ]
    daily_df = days_from_readings(
        clean_readings(make_df(spark, rows, RAW_READING_SCHEMA))
    )
    assert_rows(
        daily_df,
        [
            ("A", date(2003, 8, 1), 31.0, 19.0, 2),
            ("A", date(2003, 8, 2), None, None, 1),
        ],
    )


def test_waves_plan_has_one_column_pruned_scan_and_one_timestamp_cast(
    spark, sample_dir
):
    plan = get_physical_plan(all_station_waves(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 2
    assert plan.count("as timestamp)") == 1
    assert "remark" not in plan


def test_station_filter_is_pushed_down_to_scan(spark, setting, sample_dir):
    setting("spark.sql.maxMetadataStringLength", "1000")
    assert "StringStartsWith(station,260_T_a)" in get_physical_plan(
        station_series(spark, sample_dir)
    )
