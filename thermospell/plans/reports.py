"""Wave reports for one station and month range, built from raw files or a month-partitioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from thermospell.functions.months import DECEMBER, JANUARY, MonthRange
from thermospell.operators.cleaning import DEFAULT_STATION, clean_readings
from thermospell.operators.daily import days_from_readings
from thermospell.operators.display import (
    format_for_display,
    build_report_table,
    with_labels,
)
from thermospell.operators.rules import STANDARD_RULES, WaveRule
from thermospell.operators.waves import find_waves
from thermospell.plans.bundles import store_bundle_waves
from thermospell.plans.ingest import ingest_folder
from thermospell.sources.month_tables import create_monthly_writer, read_months
from thermospell.sources.raw_store import RawStore
from thermospell.sources.storage import checkpoint, with_static_overwrite
from thermospell.sources.tables import SCHEMAS


def find_station_waves(
    raw_readings: DataFrame, station: str, rules: Sequence[WaveRule] = STANDARD_RULES
) -> DataFrame:
    """Clean the raw readings and detect waves for one station."""
    return find_waves(days_from_readings(clean_readings(raw_readings, station)), rules)


def build_archive_report(
    spark: SparkSession,
    rule: WaveRule,
    archive_folder: str,
    store_path: str,
    start_year: int,
    end_year: int,
    start_month: int = JANUARY,
    end_month: int = DECEMBER,
    station: str = DEFAULT_STATION,
) -> DataFrame:
    """Build the ``HEATWAVE`` or ``COLDWAVE`` report from a folder of monthly fixed-width files.

    Current files for the requested months are ingested into the raw table at ``store_path`` unless already
    loaded; no other files are opened. Only those months are read, so waves are truncated at the range boundaries.
    The result is empty if there are no files or no waves.
    """
    months = MonthRange.of(start_year, end_year, start_month, end_month)
    store = RawStore(spark, store_path)
    ingest_folder(store, archive_folder, "report", redeliveries=True, months=months)
    return build_report_table(
        checkpoint(find_station_waves(store.readings(months), station, [rule])),
        rule.name,
    )


def build_bundle_report(
    bundles: DataFrame,
    rule: WaveRule,
    months: MonthRange,
    output: str,
    station: str = DEFAULT_STATION,
) -> DataFrame:
    """Build the ``build_archive_report`` table directly from bundles; see ``plans.bundles`` for ``output``."""
    waves = store_bundle_waves(bundles, output, months, station)
    return build_report_table(waves.filter(waves["wave_type"] == rule.name), rule.name)


def show_report(report: DataFrame, rule: WaveRule) -> None:
    """Print the wave count, followed by a labelled table of all waves."""
    count = report.count()
    print(f"{rule.name.capitalize()}s found: {count}")
    if count:
        with_labels(report).show(count, truncate=False)


def store_readings_by_month(raw_readings: DataFrame, lake_path: str) -> None:
    """Overwrite ``lake_path/readings`` with the raw readings, partitioned by year and month."""
    with_static_overwrite(create_monthly_writer(raw_readings)).parquet(
        f"{lake_path}/readings"
    )


def build_lake_report(
    spark: SparkSession,
    lake_path: str,
    months: MonthRange,
    station: str = DEFAULT_STATION,
) -> DataFrame:
    """Return both wave types formatted for display, oldest first, reading only the partitions for ``months``."""
    raw_readings = read_months(
        spark, f"{lake_path}/readings", SCHEMAS["readings"], months
    )
    return format_for_display(
        find_station_waves(raw_readings, station).orderBy("from_date")
    ).drop("station")
