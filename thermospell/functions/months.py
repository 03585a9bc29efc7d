"""Utilities for calendar months encoded as YYYYMM integers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    expr,
    floor,
    lit,
    make_date,
    sequence,
)

JANUARY = 1
DECEMBER = 12


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last`` (both YYYYMM)."""

    first: int
    last: int

    def __post_init__(self) -> None:
        _validate_months(self.first % 100, self.last % 100)
        if self.last < self.first:
            raise ValueError(
                f"the range ends ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of(
        cls,
        start_year: int,
        end_year: int,
        start_month: int = JANUARY,
        end_month: int = DECEMBER,
    ) -> Self:
        """Create a range from start and end years and optional months."""
        _validate_months(start_month, end_month)
        return cls(start_year * 100 + start_month, end_year * 100 + end_month)

    def __contains__(self, code: int) -> bool:
        return self.first <= code <= self.last

    def contains(self, code: Column) -> Column:
        """Return whether a YYYYMM column is within the range."""
        return code.between(self.first, self.last)

    def glob(self) -> str:
        """Build a glob matching the range's YYYYMM codes, collapsing each full year into one alternative."""
        alternatives = []
        for year in range(max(self.first // 100, 0), min(self.last // 100, 9999) + 1):
            codes = range(
                max(self.first, year * 100 + JANUARY),
                min(self.last, year * 100 + DECEMBER) + 1,
            )
            alternatives += (
                [f"{year:04d}[01][0-9]"]
                if len(codes) == 12
                else [f"{code:06d}" for code in codes]
            )
        return "{" + ",".join(alternatives) + "}"


def _validate_months(*months: int) -> None:
    for month in months:
        if not JANUARY <= month <= DECEMBER:
            raise ValueError(f"month {month} is not between {JANUARY} and {DECEMBER}")


def to_month_code(day: Column) -> Column:
    """Convert a date to a YYYYMM code."""
    return F.year(day) * 100 + F.month(day)


def month_code_to_year(code: Column) -> Column:
    """Extract the year from a YYYYMM code."""
    return floor(code / 100).cast("int")


def month_code_to_date(code: Column) -> Column:
    """Convert a YYYYMM code to the first day of that month."""
    return make_date(month_code_to_year(code), code % 100, lit(1))


def months_until(month: Column, next_month: Column) -> Column:
    """Return the month start dates in [``month``, ``next_month``), or only ``month`` if ``next_month`` is null.

    Pass a ``lead`` as ``next_month`` and explode the result to fill gaps in a monthly series without a join.
    """
    return sequence(
        month, coalesce(add_months(next_month, -1), month), expr("interval 1 month")
    )
