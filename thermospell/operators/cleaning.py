"""Parse and clean landed text rows into typed readings.

Landed rows have the string columns ``station``, ``dtg``, ``tx_dryb_10`` and ``tn_dryb_10``, plus
``file_month``, which resolves the century of two-digit years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, trim, when

from thermospell.functions.stamps import to_long_format, parse_long_format, utc_date
from thermospell.functions.values import parse_decimal, is_blank, is_invalid_number
from thermospell.operators.spreading import repartition_by_size

DEFAULT_STATION = "260_T_a"

REQUIRED_COLUMNS = ("station", "dtg", "file_month")
MEASURE_COLUMNS = ("tx_dryb_10", "tn_dryb_10")
QUARANTINE_SCHEMA = (
    "station string, dtg string, tx_dryb_10 string, tn_dryb_10 string, file_month int, "
    "reason string, dropped boolean"
)


def with_observed_at(landed: DataFrame) -> DataFrame:
    """Add ``observed_at`` (null for unparseable timestamps) and a null column for each missing measure."""
    columns = {name.lower() for name in landed.columns}
    if missing := [name for name in REQUIRED_COLUMNS if name not in columns]:
        raise ValueError(
            f"landed rows lack the column {', '.join(missing)}; they have {landed.columns}"
        )
    null_measures = {
        name: lit(None).cast("string")
        for name in MEASURE_COLUMNS
        if name not in columns
    }
    normalized = landed.withColumns(
        {**null_measures, "observed_at": to_long_format(col("dtg"), col("file_month"))}
    )
    # Catalyst inlines a plain column's expression into every filter on it; explode ensures it is parsed only once.
    return normalized.withColumn(
        "observed_at", explode(array(parse_long_format(col("observed_at"))))
    )


def clean_readings(landed: DataFrame, station: str | None = None) -> DataFrame:
    """Return typed readings for one ``station`` or all: station, observed_at, obs_date, tx, tn, file_month.

    Rows without a station or a valid timestamp are dropped. Unparseable temperatures become null and their rows
    are kept, as are duplicates and implausible values. ``loaded_at`` and ``network`` pass through if present.
    """
    station_id = trim("station")
    observed_at = col("observed_at")
    return (
        with_observed_at(landed)
        .filter(
            (station_id != "" if station is None else _is_station(station))
            & observed_at.isNotNull()
        )
        .select(
            station_id.alias("station"),
            observed_at,
            utc_date(observed_at).alias("obs_date"),
            parse_decimal(col("tx_dryb_10")).alias("tx"),
            parse_decimal(col("tn_dryb_10")).alias("tn"),
            "file_month",
            *[name for name in ("loaded_at", "network") if name in landed.columns],
        )
    )


def _is_station(station: str) -> Column:
    """Match the trimmed station ID. Trim can't be pushed down, so prefix checks let Parquet skip row groups."""
    raw_station = col("station")
    return (raw_station.startswith(station) | raw_station.startswith(" ")) & (
        trim(raw_station) == station
    )


def find_invalid_readings(landed: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops (``dropped``) or nulls a value in, with the first ``reason``."""
    no_station = is_blank(col("station"))
    is_dropped = no_station | col("observed_at").isNull()
    invalid_tx, invalid_tn = (is_invalid_number(col(name)) for name in MEASURE_COLUMNS)
    reason = (
        when(no_station, "no_station")
        .when(is_dropped, "bad_stamp")
        .otherwise("bad_measure")
    )
    return (
        with_observed_at(landed)
        .filter(is_dropped | invalid_tx | invalid_tn)
        .select(
            "station",
            "dtg",
            *MEASURE_COLUMNS,
            "file_month",
            reason.alias("reason"),
            is_dropped.alias("dropped"),
        )
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per station and timestamp, breaking ties by highest tx, then tn.

    ``first_loaded_at`` is the minimum across all versions. The operation is idempotent and order-independent,
    so the result can be deduplicated again together with new rows.
    """
    # Duplicates are rare, so partial aggregation before the shuffle would sort entire scans for no benefit.
    return (
        repartition_by_size(readings, "station", "observed_at")
        .groupBy("station", "observed_at")
        .agg(
            F.max(struct("loaded_at", "tx", "tn")).alias("winner"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .select(
            "station",
            "observed_at",
            "winner.tx",
            "winner.tn",
            "winner.loaded_at",
            "first_loaded_at",
        )
    )
