"""Detect and remove level shifts caused by station relocations.

Each station-year is compared with its *reference stations*: the neighbours with the most overlapping days. Change
point detection runs in one task per station, on differences bounded by the number of days; see ``change_points``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    lit,
    rint,
    row_number,
    shiftleft,
    sort_array,
    stack,
    struct,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from thermospell.models.change_points import MIN_REFERENCE_STATIONS, find_shifts
from thermospell.operators.daily import DAY_KEY, pack_daily_maxima
from thermospell.operators.packing import YEAR_DAYS
from thermospell.operators.sites import SiteMap
from thermospell.operators.waves import find_waves
from thermospell.sources.storage import checkpoint

# Few stations have long records, so reference stations use a larger radius than other neighbour searches.
REFERENCE_RADIUS_KM = 50.0
# Beyond about this many, extra reference stations add more local weather noise than they average out.
# More are selected wherever a day would otherwise have too few.
NUM_REFERENCE_STATIONS = 12

# Bitmask columns with one bit per day of a packed year.
_DAY_BITMASK_COLUMNS = [f"days_from_{offset}" for offset in range(0, YEAR_DAYS, 64)]

_SHIFT_SCHEMA = pa.schema(
    {
        "station": pa.string(),
        "shifted_on": pa.date32(),
        "shift": pa.float64(),
        "compared_days": pa.int32(),
        "assessed": pa.bool_(),
    }
)


def find_level_shifts(
    reports: DataFrame, sites: SiteMap, num_references: int = NUM_REFERENCE_STATIONS
) -> DataFrame:
    """Return one row per level shift: ``station``, ``shifted_on``, ``shift`` in degrees, and ``compared_days``.

    A station with daily maxima but no shift gets one row with null shift columns. ``assessed`` is true if it was
    found homogeneous, and false if it could not be compared with two reference stations for two months. A shift
    within a month of either end of the compared days, or of another shift, cannot be dated and is not reported.
    """
    station_years = checkpoint(pack_daily_maxima(reports))
    ref_years = station_years.withColumnRenamed("station", "witness").hint("merge")
    refs = _select_reference_stations(station_years, sites, num_references).join(
        ref_years, ["witness", "first_date"]
    )
    series = refs.unionByName(station_years, allowMissingColumns=True)
    return series.groupBy("station").applyInArrow(
        _find_station_shifts, from_arrow_schema(_SHIFT_SCHEMA)
    )


def remove_level_shifts(days: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add the ``adjustment`` that aligns each day with its station's latest level, and the adjusted extremes.

    Values for a station that was not ``assessed`` are left unchanged, but may still contain shifts.
    """
    shift_history = shifts.groupBy("station").agg(
        sort_array(collect_list(struct("shifted_on", "shift"))).alias("shifts"),
        bool_or("assessed").alias("was_assessed"),
    )
    later_shifts = F.filter(
        "shifts", lambda shift: shift["shifted_on"] > col("obs_date")
    )
    adjustment = aggregate(
        later_shifts, lit(0.0), lambda total, shift: total + shift["shift"]
    )
    return (
        days.join(shift_history.hint("shuffle_hash"), "station", "left")
        .withColumn("adjustment", zeroifnull(adjustment))
        .withColumns(
            {
                f"adjusted_{stat}": col(f"daily_{stat}") + col("adjustment")
                for stat in ("max", "min")
            }
        )
        .withColumn("assessed", col("was_assessed").eqNullSafe(True))
        .drop("shifts", "was_assessed")
    )


def compare_wave_counts(adjusted: DataFrame) -> DataFrame:
    """Count waves and wave days in the ``reported`` and ``adjusted`` series from ``remove_level_shifts``.

    Returns one row per station, wave type and year in which a wave starts in either series.
    """
    # Round so that floating-point error does not put a sum such as 32.3 - 2.3 just below the threshold it equals.
    extremes = [
        rint(col(name) * 1e6) / 1e6 for name in ("adjusted_max", "adjusted_min")
    ]
    stacked = stack(
        lit(2), lit("reported"), "daily_max", "daily_min", lit("adjusted"), *extremes
    )
    days = adjusted.select(
        *DAY_KEY, "assessed", stacked.alias("series", "daily_max", "daily_min")
    )
    totals = []
    for series in ("reported", "adjusted"):
        duration = when(col("series") == series, col("duration"))
        totals += [
            count(duration).alias(f"{series}_waves"),
            zeroifnull(F.sum(duration)).alias(f"{series}_days"),
        ]
    was_assessed = bool_or("assessed").alias("assessed")
    waves = find_waves(days, keys=["station", "series"], extras=[was_assessed])
    return waves.groupBy(
        "station", "wave_type", year("from_date").alias("obs_year")
    ).agg(*totals, was_assessed)


def _select_reference_stations(
    station_years: DataFrame, sites: SiteMap, num_references: int
) -> DataFrame:
    """Pair each ``station`` and packed year with reference stations (``witness``) covering every comparable day.

    Each site contributes only its top-ranked stations, plus one in case the target station is among them. This
    avoids an all-pairs join at sites with many stations.
    """
    masks = [
        _non_null_bitmask(F.slice("value", 64 * i + 1, 64)).alias(name)
        for i, name in enumerate(_DAY_BITMASK_COLUMNS)
    ]
    coverage = checkpoint(
        station_years.select("station", "first_date", *masks).join(
            sites.members, "station"
        )
    )
    candidates = coverage.withColumnsRenamed(
        {"station": "witness", "site": "near_site"}
    )
    candidates = _select_top_by_coverage(
        candidates, "near_site", num_references + 1, MIN_REFERENCE_STATIONS + 1
    ).join(sites.links, "near_site")

    targets = coverage.withColumnsRenamed(
        {name: f"own_{name}" for name in _DAY_BITMASK_COLUMNS}
    )
    pairs = targets.join(candidates.hint("merge"), ["site", "first_date"]).where(
        col("station") != col("witness")
    )
    overlap = pairs.withColumns(
        {
            name: col(name).bitwiseAND(col(f"own_{name}"))
            for name in _DAY_BITMASK_COLUMNS
        }
    )
    return _select_top_by_coverage(
        overlap, "station", num_references, MIN_REFERENCE_STATIONS, "distance_km"
    ).select("station", "first_date", "witness")


def _non_null_bitmask(values: Column) -> Column:
    empty_mask = lit(0).cast("bigint")
    return aggregate(
        values,
        empty_mask,
        lambda mask, value: shiftleft(mask, 1) + value.isNotNull().cast("bigint"),
    )


def _select_top_by_coverage(
    rows: DataFrame, partition_col: str, top_n: int, min_per_day: int, *tiebreakers: str
) -> DataFrame:
    """Keep the ``top_n`` references by day count, plus any with a day covered by under ``min_per_day`` ranked above."""
    day_count = sum(map(bit_count, _DAY_BITMASK_COLUMNS))
    rank_window = Window.partitionBy(partition_col, "first_date").orderBy(
        desc("n_days"), *tiebreakers, "witness"
    )
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("n_days", day_count).withColumn(
        "place", row_number().over(rank_window)
    )
    # After n iterations, these masks hold a reference's days that at least n higher-ranked references also cover.
    covered_masks = {f"met_{name}": col(name) for name in _DAY_BITMASK_COLUMNS}
    rows = rows.withColumns(covered_masks)
    for _ in range(min_per_day):
        preceding_masks = {
            name: zeroifnull(bit_or(name).over(preceding_window))
            for name in covered_masks
        }
        rows = rows.withColumns(
            {
                name: mask.bitwiseAND(preceding_masks[name])
                for name, mask in covered_masks.items()
            }
        )
    fills_gap = sum(map(bit_count, covered_masks)) < col("n_days")
    return rows.where((col("place") <= top_n) | fills_gap).drop(
        "place", "n_days", *covered_masks
    )


def _find_station_shifts(rows: pa.Table) -> pa.Table:
    """Align the packed years of a station (null ``witness``) with those of its references and detect level shifts."""
    year_starts, year_index = np.unique(
        rows["first_date"].cast(pa.int32()).to_numpy(), return_inverse=True
    )
    references = rows["witness"].combine_chunks().dictionary_encode()
    values = np.full(
        (len(references.dictionary) + 1, len(year_starts), YEAR_DAYS), np.nan
    )
    packed = rows["value"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    values[references.indices.fill_null(-1).to_numpy(), year_index] = packed.reshape(
        -1, YEAR_DAYS
    )
    days = np.add.outer(year_starts, np.arange(YEAR_DAYS)).ravel()

    shifts = find_shifts(days, (values[-1] - values[:-1]).reshape(-1, len(days)))
    records = [
        {"shifted_on": day, "shift": size, "compared_days": num_days}
        for day, size, num_days in shifts or ()
    ]
    station_fields = {
        "station": rows["station"][0].as_py(),
        "assessed": shifts is not None,
    }
    return pa.Table.from_pylist(
        [station_fields | shift for shift in records or [{}]], _SHIFT_SCHEMA
    )
