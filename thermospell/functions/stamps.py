"""Timestamp utilities. All functions use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    trim,
    unix_seconds,
    when,
)

from thermospell.functions.months import month_code_to_year

HOUR = 3600
DAY = 24 * HOUR

# Timestamp formats that stations have used over the years.
TIMESTAMP_FORMATS = {
    "long_year": "yyyy-MM-dd HH:mm:ss",
    "short_year": "yy-MM-dd HH:mm:ss",
    "compact": "yyyyMMddHHmmss",
}


def has_format(text: Column, format_name: str) -> Column:
    """Return whether a parseable timestamp uses the named ``TIMESTAMP_FORMATS`` entry, based on length alone."""
    return octet_length(trim(text)) == len(TIMESTAMP_FORMATS[format_name])


def to_long_format(text: Column, file_month: Column) -> Column:
    """Normalize a timestamp string to the long format, as binary, which Spark slices faster than strings.

    A two-digit year resolves to the year nearest that of ``file_month`` (YYYYMM), or the earlier one on a tie.
    For example, '00-01-01' in the December 1999 file resolves to 2000.
    """
    ts_bytes = trim(text).cast("binary")
    century = floor(
        (
            month_code_to_year(file_month)
            + 49
            - ts_bytes.substr(1, 2).cast("string").try_cast("int")
        )
        / 100
    )
    parts = [ts_bytes.substr(1, 4)]
    for index, separator in enumerate("-- ::"):
        parts += [lit(separator.encode()), ts_bytes.substr(5 + 2 * index, 2)]
    return (
        when(has_format(text, "long_year"), ts_bytes)
        .when(
            has_format(text, "short_year"),
            concat(century.cast("string").cast("binary"), ts_bytes),
        )
        .when(has_format(text, "compact"), concat(*parts))
    )


def parse_long_format(ts_bytes: Column) -> Column:
    """Parse ``to_long_format`` output, returning null unless it is a valid timestamp in exactly that format.

    A cast is several times faster than pattern parsing and does not depend on the session's parser policy.
    It also accepts single-digit fields, fractional seconds and time zones, but checking the separator
    positions and the trailing digit rules those out. Year 0000 is rejected.
    """
    has_separators = (
        (ts_bytes.substr(5, 1) == b"-")
        & (ts_bytes.substr(11, 1) == b" ")
        & (ts_bytes.substr(17, 1) == b":")
    )
    matches_format = (
        has_separators
        & ts_bytes.substr(19, 1).between(b"0", b"9")
        & (ts_bytes >= b"0001")
    )
    # A time zone lookup costs as much as the rest of the cast, so only append "Z" in non-UTC sessions.
    utc_bytes = when(current_timezone().isin("UTC", "Etc/UTC"), ts_bytes).otherwise(
        concat(ts_bytes, lit(b"Z"))
    )
    return when(matches_format, utc_bytes.cast("string").try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp. Midnight belongs to the day it starts."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def second_of_day(timestamp: Column) -> Column:
    """Return the number of seconds since midnight UTC."""
    return pmod(unix_seconds(timestamp), lit(DAY))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for 00:00:00 UTC on the given day."""
    return lit(datetime.combine(day, time(), UTC))
