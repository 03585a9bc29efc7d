"""Wave definitions."""

import logging
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

MEASURES = ("daily_max", "daily_min")
COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}
EXTREME_SIGNS = {"highest": 1, "lowest": -1}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayCondition:
    """A comparison of one daily measure against a threshold in degrees Celsius."""

    measure: str
    op: str
    limit: float

    def __post_init__(self) -> None:
        if self.measure not in MEASURES or self.op not in COMPARISONS:
            raise ValueError(f"unknown test: {self.measure} {self.op} {self.limit}")

    def passes(self) -> Column:
        """Return the condition as a boolean column, which is null where the measure is null."""
        return COMPARISONS[self.op](col(self.measure), self.limit)


@dataclass(frozen=True)
class WaveRule:
    """A wave is a run of at least ``min_days`` qualifying days, at least ``min_special`` of them special."""

    name: str
    qualify: DayCondition
    min_days: int
    special: DayCondition
    min_special: int
    extreme_measure: str
    extreme_kind: str

    def __post_init__(self) -> None:
        if (
            self.extreme_measure not in MEASURES
            or self.extreme_kind not in EXTREME_SIGNS
        ):
            raise ValueError(
                f"unknown extreme: {self.extreme_kind} {self.extreme_measure}"
            )

    @property
    def sign(self) -> int:
        """The multiplier (1 or -1) that makes more extreme temperatures compare greater."""
        return EXTREME_SIGNS[self.extreme_kind]


# Standard definitions. Special days are tropical days for heatwaves and high frost days for coldwaves.
HEATWAVE = WaveRule(
    name="heatwave",
    qualify=DayCondition("daily_max", ">=", 25.0),
    min_days=5,
    special=DayCondition("daily_max", ">=", 30.0),
    min_special=3,
    extreme_measure="daily_max",
    extreme_kind="highest",
)
COLDWAVE = WaveRule(
    name="coldwave",
    qualify=DayCondition("daily_max", "<", 0.0),
    min_days=5,
    special=DayCondition("daily_min", "<", -10.0),
    min_special=3,
    extreme_measure="daily_min",
    extreme_kind="lowest",
)
STANDARD_RULES = (HEATWAVE, COLDWAVE)


def rules_from_table(table: DataFrame) -> list[WaveRule]:
    """Parse wave rules from a table, skipping invalid definitions with a warning.

    Rules are configuration: they are embedded in the query plan, so applying them needs no join.
    """
    rules = []
    for row in table.toLocalIterator():
        try:
            rules.append(
                WaveRule(
                    name=row.rule_name,
                    qualify=DayCondition(
                        row.qualify_measure, row.qualify_op, row.qualify_limit
                    ),
                    min_days=row.min_days,
                    special=DayCondition(
                        row.special_measure, row.special_op, row.special_limit
                    ),
                    min_special=row.min_special,
                    extreme_measure=row.extreme_measure,
                    extreme_kind=row.extreme_kind,
                )
            )
        except ValueError as error:
            _log.warning("skipping wave rule %r: %s", row.rule_name, error)
    return rules
