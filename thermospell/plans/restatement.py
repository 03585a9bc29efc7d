"""Raw, clean, daily and wave tables that are restated when a redelivery replaces a previously loaded file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    explode,
    last_day,
    sequence,
    trunc,
)

from thermospell.functions.months import MonthRange
from thermospell.operators.cleaning import clean_readings
from thermospell.operators.daily import DAY_KEY, DAY_SCHEMA, days_from_readings
from thermospell.operators.deliveries import filter_lines_by_files
from thermospell.operators.fixed_width import Archive
from thermospell.operators.joins import lookup_join
from thermospell.operators.rules import STANDARD_RULES
from thermospell.operators.waves import find_spells, find_waves, is_wave
from thermospell.plans.merges import apply_wave_changes, find_wave_changes, wave_table
from thermospell.sources.raw_store import MONTH_KEY, RawStore
from thermospell.sources.snapshot_table import SnapshotTable, monthly_bucket_keys
from thermospell.sources.storage import checkpoint, temporary_folder

CLEAN_SCHEMA = "network string, file_month int, station string, observed_at timestamp, obs_date date, tx double, tn double"


class RestatedLayers:
    """The four layers in ``folder``, updated incrementally to match a full refresh from the active files.

    A minimum or maximum cannot be retracted, so each day that loses or gains a reading is recomputed from the
    clean readings, and the surrounding waves from the daily table. The affected days are recorded in ``pending``
    first and the raw table is updated last, so retrying an interrupted call completes the restatement.
    """

    def __init__(self, spark: SparkSession, folder: str):
        bucket_keys = monthly_bucket_keys(col("obs_date"), "station")
        self.raw = RawStore(spark, f"{folder}/raw")
        self.clean = SnapshotTable(spark, f"{folder}/clean", CLEAN_SCHEMA, *bucket_keys)
        self.daily = SnapshotTable(
            spark, f"{folder}/daily", f"{DAY_SCHEMA}, readings bigint", *bucket_keys
        )
        self.waves = wave_table(spark, f"{folder}/waves")
        self._pending = SnapshotTable(
            spark, f"{folder}/pending", "station string, obs_date date"
        )

    def apply(
        self, lines: DataFrame, candidate_files: DataFrame, stored_by: str
    ) -> None:
        """Replace each network's month with its candidate file from ``lines``, if newer than the stored file."""
        with temporary_folder(self.raw.spark, "restatement"):
            files = checkpoint(self.raw.newer(candidate_files))
            if files.isEmpty():
                return
            archive = Archive(filter_lines_by_files(lines, files))
            new_readings = checkpoint(clean_readings(archive.rows(files)))
            self._pending.append(
                new_readings.select(*DAY_KEY)
                .unionByName(self._replaced_days(files))
                .distinct()
            )
            days = self._pending.read()

            def replace_readings(stored: DataFrame, _: DataFrame) -> DataFrame:
                unaffected = lookup_join(
                    stored, files.select(*MONTH_KEY), MONTH_KEY, ["observed_at"], "anti"
                )
                return unaffected.unionByName(new_readings)

            def recompute_days(stored: DataFrame, _: DataFrame) -> DataFrame:
                recomputed = days_from_readings(self.clean.read_around(days)).join(
                    days, DAY_KEY, "semi"
                )
                return stored.join(days, DAY_KEY, "anti").unionByName(recomputed)

            self.clean.merge(days, replace_readings)
            self.daily.merge(days, recompute_days)
            self._restate_waves(days)
            self.raw.load(archive, archive.files(), stored_by)
            self._pending.replace(days.limit(0))

    def _replaced_days(self, files: DataFrame) -> DataFrame:
        months = [month for (month,) in files.select("file_month").distinct().collect()]
        stored = self.raw.readings(MonthRange(min(months), max(months))).filter(
            col("file_month").isin(months)
        )
        replaced = lookup_join(
            stored, files.select(*MONTH_KEY), MONTH_KEY, ["line_no"], "semi"
        )
        return clean_readings(replaced).select(*DAY_KEY)

    def _restate_waves(self, days: DataFrame) -> None:
        """Recompute waves from the spells that include or are adjacent to ``days``; no others can have changed.

        The search starts in the surrounding months and doubles its padding whenever a spell reaches the boundary.
        On the initial load there are no results to reuse, so all waves are computed in one pass over the daily table.
        """
        if self.raw.files().isEmpty():
            self.waves.replace(find_waves(self.daily.read()))
            return
        padding_months = 1
        covered = checkpoint(_months_around(days, padding_months))
        while True:
            stored = self.daily.read_around(covered).join(covered, DAY_KEY, "semi")
            spells = checkpoint(_filter_affected_runs(find_spells(stored), days))
            uncovered = _explode_padded_dates(spells).join(covered, DAY_KEY, "anti")
            if uncovered.isEmpty():
                break
            padding_months *= 2
            covered = checkpoint(
                covered.union(_months_around(uncovered, padding_months)).distinct()
            )
        old = _filter_affected_runs(
            self.waves.read_around(covered.withColumnRenamed("obs_date", "from_date")),
            days,
        )
        new = spells.filter(
            is_wave(STANDARD_RULES, col("duration"), col("special_days"))
        )
        apply_wave_changes(self.waves, find_wave_changes(old, new))


def _months_around(days: DataFrame, padding_months: int) -> DataFrame:
    """Return every date in the months of each station's ``days``, extended by ``padding_months`` on both sides."""
    months = days.select(
        "station", trunc("obs_date", "month").alias("month")
    ).distinct()
    dates = sequence(
        add_months("month", -padding_months),
        last_day(add_months("month", padding_months)),
    )
    return months.select("station", explode(dates).alias("obs_date")).distinct()


def _explode_padded_dates(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per ``obs_date``, padded by one day on both sides."""
    return runs.withColumn(
        "obs_date", explode(sequence(date_sub("from_date", 1), date_add("to_date", 1)))
    )


def _filter_affected_runs(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Return the runs that include or are adjacent to one of their station's ``days``."""
    return (
        _explode_padded_dates(runs)
        .join(days, DAY_KEY, "semi")
        .drop("obs_date")
        .distinct()
    )
