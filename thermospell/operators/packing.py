"""Pack daily series into arrays, where each row holds a ``station``'s values starting at ``first_date``.

A station sends about one report a day, so grouping by station and date barely reduces the row count. Grouping by
station and *block* of days, with one aggregate for each day of the block, gives the same values in a fraction
of the rows. Series stay packed until after the last shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from thermospell.operators.spreading import repartition_by_size, repartition_scan

BLOCK_DAYS = 16
# Packed years have a fixed length, so they drift from the calendar by one day every four years.
YEAR_DAYS = 365


def year_start(date: Column) -> Column:
    """Return the ``first_date`` of the packed year containing ``date``."""
    return date_sub(date, _day_in_year(date))


def block_start(date: Column) -> Column:
    """Return the ``first_date`` of the block containing ``date``."""
    return date_sub(date, _day_in_year(date) % BLOCK_DAYS)


def value_on(value_col: str, date: Column) -> Column:
    """Return a packed row's value for ``date``, or null if it is missing or out of range."""
    return get(value_col, datediff(date, "first_date"))


def dates_with(value_col: str) -> Column:
    """Return the dates on which a packed row has a non-null value."""
    dates = transform(
        value_col,
        lambda value, slot: when(value.isNotNull(), date_add("first_date", slot)),
    )
    return array_compact(dates)


def pack_blocks(df: DataFrame, **aggregates: str) -> DataFrame:
    """Pack rows into blocks by ``station`` and ``obs_date``, dropping rows with a null date.

    Each keyword maps a column to the SQL aggregate function applied per date. Aggregation runs only after a
    shuffle sized to the input, because a scan task would otherwise hold all blocks of its files in a hash table.
    """
    arrays = []
    for column, agg_func in aggregates.items():
        slot_exprs = ", ".join(
            f"{agg_func}({column}) FILTER (WHERE slot = {slot})"
            for slot in range(BLOCK_DAYS)
        )
        arrays.append(expr(f"array({slot_exprs})").alias(column))
    obs_date = col("obs_date")
    return (
        repartition_scan(
            df.filter(obs_date.isNotNull()), "station", block_start(obs_date)
        )
        .withColumns(
            {
                "first_date": block_start(obs_date),
                "slot": _day_in_year(obs_date) % BLOCK_DAYS,
            }
        )
        .groupBy("station", "first_date")
        .agg(*arrays)
    )


def pack_years(blocks: DataFrame, value_col: str) -> DataFrame:
    """Concatenate the ``value_col`` blocks into one array per station and packed year with at least one block."""
    first_date = col("first_date")
    blocks_by_offset = map_from_entries(
        collect_list(struct(_day_in_year(first_date), value_col))
    )
    null_block = array_repeat(lit(None).cast("double"), BLOCK_DAYS)
    offsets = sequence(lit(0), lit(YEAR_DAYS - 1), lit(BLOCK_DAYS))
    ordered_blocks = transform(
        offsets, lambda offset: coalesce(col("blocks")[offset], null_block)
    )
    return (
        blocks.repartition("station")
        .groupBy("station", year_start(first_date).alias("first_date"))
        .agg(blocks_by_offset.alias("blocks"))
        .select(
            "station",
            first_date,
            F.slice(flatten(ordered_blocks), 1, YEAR_DAYS).alias(value_col),
        )
    )


def unpack(packed: DataFrame, value_col: str, *extra_cols: str) -> DataFrame:
    """Explode to one row per ``obs_date`` with a non-null ``value_col``, plus the matching ``extra_cols`` elements."""
    passthrough_cols = [name for name in packed.columns if name != value_col]
    return (
        packed.select(
            *passthrough_cols, posexplode_outer(value_col).alias("slot", value_col)
        )
        .filter(col(value_col).isNotNull())
        .withColumns(
            {
                "obs_date": date_add("first_date", "slot"),
                **{name: get(name, "slot") for name in extra_cols},
            }
        )
        .drop("first_date", "slot")
    )


def partition_and_sort_by_station(packed: DataFrame) -> DataFrame:
    """Repartition and sort by station, so that windows over its days need no shuffle and little sorting.

    Unpacked data is many times larger than packed data, so the partition count scales with the input size.
    """
    return repartition_by_size(packed, "station").sortWithinPartitions(
        "station", "first_date"
    )


def _day_in_year(date: Column) -> Column:
    return pmod(unix_date(date), lit(YEAR_DAYS))
