"""Streaming jobs that process incoming readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, unix_micros

from thermospell.functions.months import month_code_to_year
from thermospell.functions.stamps import DAY, seconds_between, utc_date
from thermospell.operators.cleaning import (
    QUARANTINE_SCHEMA,
    clean_readings,
    find_invalid_readings,
)
from thermospell.operators.daily import (
    DAY_KEY,
    DAY_SCHEMA,
    combine_days,
    days_from_readings,
)
from thermospell.operators.districts import combine_heat_windows, aggregate_heat_windows
from thermospell.operators.joins import prefilter_by_keys
from thermospell.operators.rules import HEATWAVE
from thermospell.sources.snapshot_table import (
    SnapshotTable,
    monthly_bucket_keys,
    yearly_bucket_keys,
)
from thermospell.sources.storage import checkpoint
from thermospell.streaming.job import StreamJob

LATENESS_THRESHOLD = DAY


class DistinctReadings(StreamJob):
    """Deduplicates and appends cleaned readings, however late a duplicate arrives, and quarantines unusable rows."""

    _SCHEMA = "station string, observed_at timestamp, tx double, tn double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        bucket_keys = monthly_bucket_keys(utc_date(col("observed_at")), "station")
        self.accepted = SnapshotTable(
            spark, f"{folder}/accepted", self._SCHEMA, *bucket_keys
        )
        year = month_code_to_year(col("file_month"))
        self.quarantine = SnapshotTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, year
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            find_invalid_readings(batch_df).filter("dropped"), batch_id
        )
        incoming = clean_readings(batch_df)
        # Duplicates always share a station and date, so read only the buckets for those keys.
        days = checkpoint(
            incoming.groupBy(*DAY_KEY).agg(F.min("observed_at").alias("observed_at"))
        )
        stored = self.accepted.read_around(days)
        candidates = prefilter_by_keys(
            stored.withColumn("obs_date", utc_date(col("observed_at"))),
            days.select(*DAY_KEY),
        )
        combined = incoming.withColumn("is_new", lit(True)).unionByName(
            candidates.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
        deduplicated = combined.groupBy(*stored.columns).agg(
            bool_and("is_new").alias("is_new")
        )
        self.accepted.append(deduplicated.filter("is_new").drop("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self.accepted.read()


class DailyExtremes(StreamJob):
    """Incrementally updates the daily table; a micro-batch rewrites only the buckets that its readings map to."""

    _SCHEMA = f"{DAY_SCHEMA}, readings bigint, last_loaded_at timestamp"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.days = SnapshotTable(
            spark,
            f"{folder}/days",
            self._SCHEMA,
            *monthly_bucket_keys(col("obs_date"), "station"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = days_from_readings(
            clean_readings(batch_df), F.max("loaded_at").alias("last_loaded_at")
        )
        agg_exprs = [
            F.sum("readings").alias("readings"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        ]
        self.days.merge(
            updates,
            lambda stored, new: combine_days(stored.unionByName(new), *agg_exprs),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.days.read()


class DistrictHeat(StreamJob):
    """Maintains sliding 24-hour aggregates per district.

    Windows below the tropical threshold are stored too, because a late reading may raise their peak.
    """

    _SCHEMA = "district string, window_start timestamp, peak_tx double, readings bigint, tropical_readings bigint"

    def __init__(self, stations: DataFrame, folder: str):
        super().__init__(folder)
        self._stations = stations
        bucket_keys = yearly_bucket_keys(utc_date(col("window_start")), "district")
        self.windows = SnapshotTable(
            stations.sparkSession, f"{folder}/windows", self._SCHEMA, *bucket_keys
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = aggregate_heat_windows(clean_readings(batch_df), self._stations)
        self.windows.merge(
            updates,
            lambda stored, new: combine_heat_windows(stored.unionByName(new)),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the windows whose peak temperature reached the tropical threshold."""
        return self.windows.read().filter(col("peak_tx") >= HEATWAVE.special.limit)


class LateReadings(StreamJob):
    """Records the days that receive readings more than 24 hours behind their station's *high-water mark*.

    The high-water mark is the latest event time in the station's earlier loads. Loads must arrive complete and in order.
    """

    needs_arrival_order = True
    _SCHEMA = "station string, loaded_at timestamp, obs_date date, late_rows bigint, seconds_behind bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.marks = SnapshotTable(
            spark, f"{folder}/marks", "station string, newest timestamp"
        )
        year = F.year(utc_date(col("loaded_at")))
        self.late_days = SnapshotTable(spark, f"{folder}/late_days", self._SCHEMA, year)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = clean_readings(batch_df)
        keys = ["station", "loaded_at", "obs_date"]
        days = readings.groupBy(*keys).agg(
            F.min("observed_at").alias("oldest"), F.max("observed_at").alias("newest")
        )
        # A stored high-water mark has a null loaded_at, so it sorts before the batch's loads.
        history = days.unionByName(self.marks.read(), allowMissingColumns=True)
        by_load = Window.partitionBy("station").orderBy(unix_micros("loaded_at"))
        high_water_mark = F.max("newest").over(
            by_load.rangeBetween(Window.unboundedPreceding, -1)
        )
        history = checkpoint(history.withColumn("mark", high_water_mark))

        # Count late readings only for the days whose oldest reading is late.
        candidates = history.filter(
            seconds_between(col("oldest"), col("mark")) > LATENESS_THRESHOLD
        )
        coarse_keys = candidates.select("loaded_at", "obs_date").distinct()
        counts = (
            prefilter_by_keys(readings, candidates.select(*keys), coarse_keys)
            .groupBy(*keys, "observed_at")
            .count()
        )
        lateness = seconds_between(col("observed_at"), col("mark"))
        late_days = (
            counts.join(candidates.hint("merge"), keys)
            .filter(lateness > LATENESS_THRESHOLD)
            .groupBy(*keys)
            .agg(
                F.sum("count").alias("late_rows"),
                F.max(lateness).alias("seconds_behind"),
            )
        )
        # Update the high-water marks last, so a replayed batch is evaluated against the same marks.
        self.late_days.append(late_days, batch_id)
        self.marks.replace(
            history.groupBy("station").agg(F.max("newest").alias("newest")),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.late_days.read()
