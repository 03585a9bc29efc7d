"""Wave detection over daily series.

A *spell* is a maximal run of consecutive dates that meet a rule's qualifying condition; a missing date or a
null value ends it. A *wave* is a spell that meets the rule's minimum duration and special-day count. All
rules are applied in one pass, with a single shuffle of only the qualifying days.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_sub,
    explode,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    when,
)

from thermospell.operators.rules import HEATWAVE, STANDARD_RULES, WaveRule
from thermospell.operators.runs import label_day_runs, summarize_runs

STATION_KEY = ("station",)
# More rules than this in one pass would generate too much code for Spark to compile.
RULES_PER_PASS = 64
WAVE_KEY = ["station", "wave_type", "from_date"]
WAVE_VALUE_COLUMNS = ["to_date", "duration", "special_days", "extreme_temp"]
WAVE_SCHEMA = (
    "station string, wave_type string, from_date date, to_date date, "
    "duration bigint, special_days bigint, extreme_temp double"
)


def per_rule(
    rules: Sequence[WaveRule], get_value: Callable[[WaveRule], float]
) -> Column:
    """Look up ``get_value(rule)`` for the rule matching each row's ``wave_type``."""
    names = lit([rule.name for rule in rules]).cast("array<string>")
    return map_from_arrays(names, lit([get_value(rule) for rule in rules]))[
        col("wave_type")
    ]


def is_wave(
    rules: Sequence[WaveRule], duration: Column, special_days: Column
) -> Column:
    """Check whether the counts satisfy the rule matching each row's ``wave_type``."""
    meets_min_duration = duration >= per_rule(rules, lambda rule: rule.min_days)
    return meets_min_duration & (
        special_days >= per_rule(rules, lambda rule: rule.min_special)
    )


def find_qualifying_days(days: DataFrame, rules: Sequence[WaveRule]) -> DataFrame:
    """Return one row for each day and each rule it qualifies under.

    Adds ``wave_type``, ``is_special`` and ``intensity``. Intensity is the rule's extreme measure, signed so
    that higher values are more extreme.
    """
    if not rules:
        return find_qualifying_days(days, [HEATWAVE]).filter(lit(False))
    rule_structs = [
        struct(
            lit(rule.name).alias("wave_type"),
            rule.special.passes().eqNullSafe(True).alias("is_special"),
            (col(rule.extreme_measure) * rule.sign).alias("intensity"),
        )
        for rule in rules
    ]
    rule_matches = [
        when(rule.qualify.passes(), rule_struct)
        for rule, rule_struct in zip(rules, rule_structs)
    ]
    return days.select("*", inline(array(*rule_matches))).filter(
        col("wave_type").isNotNull()
    )


def find_spells(
    days: DataFrame,
    rules: Sequence[WaveRule] = STANDARD_RULES,
    keys: Sequence[str] = STATION_KEY,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Find spells of any length in each series, grouping by ``keys`` (empty for a single series).

    The result contains the keys, ``wave_type``, ``from_date``, ``to_date``, ``duration``, ``special_days``,
    ``extreme_temp`` and the ``extras``, which are additional aggregates over the spell's days.
    """
    group_keys = [*keys, "wave_type"]
    return summarize_runs(
        label_day_runs(find_qualifying_days(days, rules), group_keys),
        group_keys,
        count_if("is_special").alias("special_days"),
        _intensity_to_temperature(rules, F.max("intensity")).alias("extreme_temp"),
        *extras,
    )


def find_waves(
    days: DataFrame,
    rules: Sequence[WaveRule] = STANDARD_RULES,
    keys: Sequence[str] = STATION_KEY,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Return the spells from ``find_spells`` that qualify as waves. Supports any number of rules."""
    if len(rules) > RULES_PER_PASS:
        batches = (
            rules[start : start + RULES_PER_PASS]
            for start in range(0, len(rules), RULES_PER_PASS)
        )
        return reduce(
            DataFrame.unionByName,
            (find_waves(days, batch, keys, extras) for batch in batches),
        )
    spells = find_spells(days, rules, keys, extras)
    return spells.filter(is_wave(rules, col("duration"), col("special_days")))


def compute_spell_progress(
    days: DataFrame, rules: Sequence[WaveRule] = STANDARD_RULES
) -> DataFrame:
    """Compute cumulative statistics for each day of each station's spells, up to and including that day.

    Adds ``wave_type``, ``run_id``, ``is_special``, ``day_no``, ``special_so_far``, ``extreme_so_far`` and
    ``is_confirmed``, which is true once the spell qualifies as a wave.
    """
    labelled_days = label_day_runs(
        find_qualifying_days(days, rules), ["station", "wave_type"]
    )
    cumulative_window = _spell_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return labelled_days.withColumns(
        {
            "day_no": row_number().over(cumulative_window),
            "special_so_far": count_if("is_special").over(cumulative_window),
            "extreme_so_far": _intensity_to_temperature(
                rules, F.max("intensity").over(cumulative_window)
            ),
        }
    ).withColumn("is_confirmed", is_wave(rules, col("day_no"), col("special_so_far")))


def build_wave_calendar(
    days: DataFrame, rules: Sequence[WaveRule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per date in each wave. ``is_peak`` marks the first date with the wave's extreme temperature."""
    window = _spell_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sort_key = struct("intensity", (-col("day_no")).alias("earliness"))
    return (
        compute_spell_progress(days, rules)
        .withColumns(
            {
                "in_wave": bool_or("is_confirmed").over(window),
                "is_peak": sort_key == F.max(sort_key).over(window),
            }
        )
        .filter("in_wave")
        .select(
            "station",
            "obs_date",
            "wave_type",
            date_sub("obs_date", col("day_no") - 1).alias("from_date"),
            "day_no",
            "is_special",
            "special_so_far",
            "is_peak",
        )
    )


def explode_run_dates() -> Column:
    """Explode the range from ``from_date`` to ``to_date`` into one row per ``obs_date``."""
    return explode(sequence("from_date", "to_date")).alias("obs_date")


def _spell_window() -> WindowSpec:
    return Window.partitionBy("station", "wave_type", "run_id").orderBy("obs_date")


def _intensity_to_temperature(rules: Sequence[WaveRule], intensity: Column) -> Column:
    return intensity * per_rule(rules, lambda rule: rule.sign)
