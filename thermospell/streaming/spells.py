"""Streaming jobs over daily reports: wave alerts and live station status, both derived from a spells table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    when,
    year,
    zeroifnull,
)

from thermospell.functions.values import finite_or_null
from thermospell.operators.daily import (
    BLOCK_SCHEMA,
    blocks_from_reports,
    days_from_blocks,
    days_from_reports,
)
from thermospell.operators.packing import BLOCK_DAYS, block_start
from thermospell.operators.rules import COLDWAVE, HEATWAVE, STANDARD_RULES
from thermospell.operators.runs import label_runs, summarize_runs
from thermospell.operators.waves import WAVE_KEY, per_rule, compute_spell_progress
from thermospell.sources.snapshot_table import (
    SnapshotTable,
    yearly_bucket_keys,
    hash_fraction,
)
from thermospell.sources.storage import checkpoint
from thermospell.streaming.job import StreamJob

SPELL_SCHEMA = (
    "station string, wave_type string, from_date date, to_date date, duration bigint, special_days bigint, "
    "alert struct<confirmed_on: date, special_days: bigint, extreme_so_far: double>"
)
STATION_STATUS_SCHEMA = "station string, latest_date date, spell string, duration bigint, special_days bigint, days_to_wave int"


def find_spells_with_alerts(days: DataFrame) -> DataFrame:
    """Return all spells. Those that qualify as waves have an ``alert`` with their state on the confirmation date."""
    alert_state = struct(
        col("obs_date").alias("confirmed_on"),
        col("special_so_far").alias("special_days"),
        "extreme_so_far",
    )
    return summarize_runs(
        compute_spell_progress(days),
        ["station", "wave_type"],
        F.max("special_so_far").alias("special_days"),
        F.min(when(col("is_confirmed"), alert_state)).alias("alert"),
    )


class SpellTracker:
    """Incrementally maintains all hot and cold spells from reports that may arrive out of order.

    A report can only affect a spell that contains or is adjacent to its date. Each batch therefore recomputes one
    date range per cluster of a station's new dates, extended to cover overlapping or adjacent stored spells, and
    touches only the buckets that intersect these ranges. A spell is stored once for each year it spans, so it can
    be looked up by any of its dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        bucket_keys = yearly_bucket_keys(col("first_date"), "station")
        self.reported = SnapshotTable(
            spark, f"{folder}/reported", BLOCK_SCHEMA, *bucket_keys
        )
        schema = f"{SPELL_SCHEMA}, year int"
        self.spells = SnapshotTable(
            spark, f"{folder}/spells", schema, col("year"), hash_fraction("station")
        )

    def update(self, reports: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of reports and recompute the affected spells."""
        if self.spells.has_batch(batch_id):
            return
        blocks = checkpoint(blocks_from_reports(reports))
        self.reported.append(blocks, batch_id)
        new_spans = blocks.select(
            "station", "first_date", date_add("first_date", BLOCK_DAYS - 1)
        )
        new_spans = new_spans.toDF("station", "from_date", "to_date")
        candidate_spells = self.spells.read_around(
            _explode_by_year(new_spans, margin=1)
        )
        self.spells.merge(
            _explode_by_year(_merge_spans(new_spans, candidate_spells)),
            self._recomputed,
            batch_id,
        )

    def _recomputed(self, spells: DataFrame, affected_spans: DataFrame) -> DataFrame:
        affected_spans = affected_spans.withColumnsRenamed(
            {"from_date": "first", "to_date": "last"}
        )
        start = col("first")
        end = col("last")
        day = col("day")
        block_keys = (
            affected_spans.filter(col("year") == year(start))
            .withColumn("day", explode(sequence(block_start(start), end)))
            .filter(day == block_start(day))
            .select("station", day.alias("first_date"), start, end)
        )
        # Multiple batches may have stored a block for the same days, so aggregate them the same way as reports.
        stored_blocks = self.reported.read_around(block_keys).join(
            block_keys, ["station", "first_date"]
        )
        days = days_from_reports(
            days_from_blocks(stored_blocks).filter(col("obs_date").between(start, end))
        )
        recomputed_spans = affected_spans.withColumnsRenamed(
            {"station": "redone", "year": "redone_year"}
        )
        is_stale = expr("station = redone AND year = redone_year") & col(
            "from_date"
        ).between(start, end)
        return spells.join(recomputed_spans, is_stale, "anti").unionByName(
            _explode_by_year(find_spells_with_alerts(days))
        )


def _explode_by_year(spans: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each span into one row per ``year`` that it overlaps, allowing ``margin`` extra days on either side."""
    years = sequence(
        year(date_sub("from_date", margin)), year(date_add("to_date", margin))
    )
    return spans.withColumn("year", explode(years))


def _merge_spans(new_spans: DataFrame, spells: DataFrame) -> DataFrame:
    """Merge each station's ``new_spans`` with any overlapping or adjacent spans and spells."""
    spans = new_spans.withColumn("is_new", lit(True)).unionByName(
        spells.select(new_spans.columns), True
    )
    station_window = Window.partitionBy("station").orderBy("from_date", "to_date")
    prev_max_end = F.max("to_date").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        label_runs(spans, station_window, datediff("from_date", prev_max_end) <= 1)
        .groupBy("station", "run_id")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(new_spans.columns)
    )


class WaveAlerts(StreamJob):
    """Stores an alert in the batch where a spell qualifies as a wave. Late reports may update or retract it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.tracker = SpellTracker(spark, folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.tracker.update(batch, batch_id)

    def result(self) -> DataFrame:
        """Return all alerts that have not been retracted."""
        spells = self.tracker.spells.read().filter(col("year") == year("from_date"))
        return spells.filter(col("alert").isNotNull()).select(*WAVE_KEY, "alert.*")


class OpenSpells(StreamJob):
    """Maintains a status table of each station's latest date, current spell, and days needed to qualify as a wave."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.tracker = SpellTracker(spark, folder)
        self.board = SnapshotTable(
            spark,
            f"{folder}/board",
            STATION_STATUS_SCHEMA,
            place=hash_fraction("station"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.tracker.update(batch, batch_id)
        valid_obs_date = when(
            finite_or_null(col("daily_max")).isNotNull(), col("obs_date")
        )
        self.board.merge(
            batch.groupBy("station").agg(F.max(valid_obs_date).alias("newest")),
            self._updated,
            batch_id,
        )

    def _updated(
        self, current_status: DataFrame, batch_stations: DataFrame
    ) -> DataFrame:
        latest_date = greatest("latest_date", "newest").alias("latest_date")
        latest_dates = (
            batch_stations.join(current_status, "station", "left")
            .select("station", latest_date)
            .dropna()
        )
        latest_dates = latest_dates.withColumn("year", year("latest_date"))
        updated_status = _build_station_status(
            latest_dates, self.tracker.spells.read_around(latest_dates)
        )
        return current_status.join(batch_stations, "station", "anti").unionByName(
            updated_status
        )

    def result(self) -> DataFrame:
        return self.board.read()


def _build_station_status(latest_dates: DataFrame, spells: DataFrame) -> DataFrame:
    wave_type = col("wave_type")
    spell_type = (
        when(wave_type == HEATWAVE.name, "hot")
        .when(wave_type == COLDWAVE.name, "cold")
        .otherwise("none")
    )
    days_needed = per_rule(STANDARD_RULES, lambda rule: rule.min_days) - col("duration")
    special_days_needed = per_rule(STANDARD_RULES, lambda rule: rule.min_special) - col(
        "special_days"
    )
    days_to_wave = when(
        wave_type.isNotNull(), greatest(lit(0), days_needed, special_days_needed)
    )
    spells_by_end_date = spells.withColumnRenamed("to_date", "latest_date")
    return (
        latest_dates.hint("shuffle_hash")
        .join(spells_by_end_date, ["station", "latest_date", "year"], "left")
        .select(
            "station",
            "latest_date",
            spell_type.alias("spell"),
            zeroifnull("duration").alias("duration"),
            zeroifnull("special_days").alias("special_days"),
            days_to_wave.cast("int").alias("days_to_wave"),
        )
    )
