"""Resumable full refresh of the raw, clean, daily and wave tables from the archive."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thermospell.functions.months import to_month_code
from thermospell.operators.archive_audit import validate_files
from thermospell.operators.cleaning import (
    QUARANTINE_SCHEMA,
    clean_readings,
    find_invalid_readings,
)
from thermospell.operators.daily import DAY_SCHEMA, days_from_readings
from thermospell.operators.fixed_width import Archive
from thermospell.operators.waves import WAVE_SCHEMA, find_waves
from thermospell.sources.month_tables import create_monthly_writer
from thermospell.sources.storage import (
    is_complete,
    with_static_overwrite,
    temporary_folder,
)

# Schema of each layer, in build order.
LAYERS = {
    "raw": (
        "network string, file_month int, file_name string, line_no bigint, "
        "dtg string, station string, tx_dryb_10 string, tn_dryb_10 string"
    ),
    "unusable_files": "file_name string, verdict string",
    "clean": "station string, observed_at timestamp, obs_date date, tx double, tn double, file_month int",
    "quarantine": QUARANTINE_SCHEMA,
    "daily": f"{DAY_SCHEMA}, readings bigint",
    "waves": WAVE_SCHEMA,
}

_log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised when the clean and quarantined row counts do not add up to the raw row count."""


class MedallionRefresh:
    """Builds the ``LAYERS`` for one snapshot of the archive in a dedicated folder.

    A layer is complete once Spark has committed its folder. ``run`` rebuilds from the first incomplete layer
    onwards and skips those before it, so it can be rerun after any interruption. Use a new folder for a new refresh.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_lines: Callable[[], DataFrame]
    ):
        """``read_lines`` returns the archive's numbered lines. It is not called if the raw layers are complete."""
        self._spark = spark
        self._folder = folder
        self._read_lines = read_lines

    def run(self) -> DataFrame:
        """Rebuild from the first incomplete layer onwards and return the stored wave table."""
        rebuilding = False
        get_archive = cache(lambda: Archive(self._read_lines()))
        month_cols = {
            "raw": col("file_month"),
            "clean": col("file_month"),
            "daily": to_month_code(col("obs_date")),
        }
        with temporary_folder(self._spark, "refresh"):
            for layer in LAYERS:
                rebuilding = rebuilding or not is_complete(
                    self._spark, f"{self._folder}/{layer}"
                )
                _log.info("%s layer %s", "building" if rebuilding else "keeping", layer)
                if rebuilding:
                    df = self._build(layer, get_archive)
                    writer = (
                        create_monthly_writer(df, code=month_cols[layer])
                        if layer in month_cols
                        else df.write
                    )
                    with_static_overwrite(writer).parquet(f"{self._folder}/{layer}")
        return self.read("waves")

    def read(self, layer: str) -> DataFrame:
        """Read a stored layer."""
        return (
            self._spark.read.schema(LAYERS[layer])
            .parquet(f"{self._folder}/{layer}")
            .drop("year", "month")
        )

    def _build(self, layer: str, archive: Callable[[], Archive]) -> DataFrame:
        match layer:
            case "raw":
                return archive().rows(archive().current_files())
            case "unusable_files":
                is_unusable = col("is_current") & col("verdict").isin(
                    "no_header", "no_location"
                )
                return (
                    validate_files(archive())
                    .filter(is_unusable)
                    .select("file_name", "verdict")
                )
            case "clean":
                return clean_readings(self.read("raw"))
            case "quarantine":
                return find_invalid_readings(self.read("raw")).filter("dropped")
            case "daily":
                self._reconcile()
                return days_from_readings(self.read("clean"))
            case _:
                return find_waves(self.read("daily"))

    def _reconcile(self) -> None:
        raw_count, clean_count, quarantine_count = (
            self.read(layer).count() for layer in ("raw", "clean", "quarantine")
        )
        if raw_count != clean_count + quarantine_count:
            raise RowCountMismatchError(
                f"{raw_count} raw rows, but {clean_count} clean and {quarantine_count} quarantined"
            )
