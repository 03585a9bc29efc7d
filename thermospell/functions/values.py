"""Parsing and validation of raw string values. Malformed input never fails the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, octet_length, trim, when

# Spark's cast also accepts 'NaN', '1f', tabs and hexadecimal numbers; allowing only these characters makes it strict.
_DECIMAL_CHARACTERS = r"\A[-+.0-9eE ]++\z"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above all numbers, so it would exceed heat thresholds."""
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces. Return null if it is invalid."""
    number = text.try_cast("double")
    # Fast path: short strings with no leading whitespace and one decimal place are unambiguous, so skip the regex.
    is_simple_decimal = (
        (octet_length(text) < 10)
        & (text >= "+")
        & text.cast("binary").substr(-2, 2).between(b".0", b".9")
    )
    return when(is_simple_decimal, number).when(
        text.rlike(_DECIMAL_CHARACTERS), finite_or_null(number)
    )


def is_invalid_number(text: Column) -> Column:
    """Return whether a string is non-blank but cannot be parsed as a finite decimal number."""
    return parse_decimal(text).isNull() & ~is_blank(text)
