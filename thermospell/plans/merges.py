"""Incremental merges into stored tables. Each merge is atomic and idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, struct, when

from thermospell.functions.stamps import utc_date
from thermospell.operators.cleaning import deduplicate_readings
from thermospell.operators.daily import (
    DAY_KEY,
    DAY_SCHEMA,
    combine_days,
    days_from_readings,
    days_from_reports,
)
from thermospell.operators.joins import prefilter_by_keys
from thermospell.operators.spreading import get_input_bytes, repartition_by_size
from thermospell.operators.waves import (
    WAVE_KEY,
    WAVE_SCHEMA,
    WAVE_VALUE_COLUMNS,
    find_waves,
)
from thermospell.sources.snapshot_table import (
    SnapshotTable,
    monthly_bucket_keys,
    yearly_bucket_keys,
)
from thermospell.sources.storage import checkpoint

LATEST_READINGS_SCHEMA = "station string, observed_at timestamp, tx double, tn double, loaded_at timestamp, first_loaded_at timestamp"


def latest_readings_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table holding the latest version of each reading, partitioned by observation month."""
    return SnapshotTable(
        spark,
        path,
        LATEST_READINGS_SCHEMA,
        *monthly_bucket_keys(utc_date(col("observed_at")), "station")
    )


def upsert_readings(table: SnapshotTable, readings: DataFrame) -> None:
    """Upsert readings, rewriting only the affected buckets.

    The incoming batch is read once and is the only side deduplicated, so each stored row is compared with at
    most one new version.
    """
    join_keys = ["station", "observed_at"]
    version = struct("loaded_at", "tx", "tn")

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        input_bytes = get_input_bytes(existing) + get_input_bytes(readings)
        existing, incoming = (
            repartition_by_size(df, *join_keys, size=input_bytes)
            for df in (existing, incoming)
        )
        incoming = incoming.select(
            *join_keys, version.alias("new"), col("first_loaded_at").alias("new_since")
        )
        joined = existing.withColumn("old", version).join(
            incoming.hint("shuffle_hash"), join_keys, "full"
        )
        first_loaded_at = least("first_loaded_at", "new_since").alias("first_loaded_at")
        return joined.withColumn("winner", greatest("old", "new")).select(
            *join_keys, "winner.*", first_loaded_at
        )

    table.merge(
        deduplicate_readings(readings.withColumn("first_loaded_at", col("loaded_at"))),
        merge_latest,
    )


def daily_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of daily extremes, partitioned by month."""
    return SnapshotTable(
        spark, path, DAY_SCHEMA, *monthly_bucket_keys(col("obs_date"), "station")
    )


def merge_into_days(table: SnapshotTable, readings: DataFrame) -> None:
    """Merge readings into the stored daily extremes.

    Extremes can be aggregated incrementally, so earlier loads are not reread. Buckets without new readings are
    not rewritten.
    """
    new_days = days_from_readings(readings).drop("readings")
    table.merge(
        new_days,
        lambda existing, incoming: combine_days(existing.unionByName(incoming)),
    )


def compare_days(old_days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Label each row of ``new_days`` with an ``outcome``: 'inserted', 'updated' or 'unchanged'."""
    extremes = struct("daily_max", "daily_min")
    old_extremes = col("was")
    outcome = (
        when(old_extremes.isNull(), "inserted")
        .when(old_extremes.eqNullSafe(extremes), "unchanged")
        .otherwise("updated")
    )
    before = old_days.select(*DAY_KEY, extremes.alias("was"))
    return (
        new_days.join(before.hint("merge"), DAY_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("was")
    )


def wave_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of waves, partitioned by start year."""
    return SnapshotTable(
        spark, path, WAVE_SCHEMA, *yearly_bucket_keys(col("from_date"), "station")
    )


def update_waves(
    table: SnapshotTable, reports: DataFrame, new_reports: DataFrame
) -> DataFrame:
    """Update the stored waves from ``reports`` and return the changes.

    Only stations present in ``new_reports`` are recomputed.
    """
    affected_stations = checkpoint(new_reports.select("station").distinct())
    # If there are too many stations to broadcast, the semi join is deferred until the reports are aggregated.
    new_waves = find_waves(
        days_from_reports(prefilter_by_keys(reports, affected_stations)).join(
            affected_stations, "station", "semi"
        )
    )
    changes = checkpoint(
        find_wave_changes(
            table.read().join(affected_stations, "station", "semi"), new_waves
        )
    )
    apply_wave_changes(table, changes)
    return changes


def compare_waves(
    old_waves: DataFrame,
    new_waves: DataFrame,
    outcomes: Sequence[str] = ("inserted", "deleted", "updated", "unchanged"),
) -> DataFrame:
    """Return every wave in either table with its latest values and its change type in ``outcome``."""
    old_values = col("was")
    new_values = col("now")
    before = old_waves.select(*WAVE_KEY, struct(*WAVE_VALUE_COLUMNS).alias("was"))
    after = new_waves.select(*WAVE_KEY, struct(*WAVE_VALUE_COLUMNS).alias("now"))
    inserted, deleted, updated, unchanged = outcomes
    outcome = (
        when(old_values.isNull(), inserted)
        .when(new_values.isNull(), deleted)
        .when(old_values != new_values, updated)
        .otherwise(unchanged)
    )
    return (
        before.join(after, WAVE_KEY, "full")
        .withColumns({"values": coalesce(new_values, old_values), "outcome": outcome})
        .select(*WAVE_KEY, "values.*", "outcome")
    )


def find_wave_changes(old_waves: DataFrame, new_waves: DataFrame) -> DataFrame:
    """Return waves whose ``outcome`` is 'inserted', 'updated' or 'deleted'. Deleted waves keep their old values."""
    return compare_waves(old_waves, new_waves).filter(col("outcome") != "unchanged")


def apply_wave_changes(table: SnapshotTable, changes: DataFrame) -> None:
    """Apply the changes from ``find_wave_changes`` to the stored waves."""

    def merge_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        upserts = incoming.filter(col("outcome") != "deleted").drop("outcome")
        return existing.join(
            incoming.hint("shuffle_hash"), WAVE_KEY, "anti"
        ).unionByName(upserts)

    table.merge(changes, merge_changes)
