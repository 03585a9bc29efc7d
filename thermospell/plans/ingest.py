"""Incremental ingestion into the raw table. Files are selected by name and the table's ledger before being read.

The cost of a run therefore scales with new data, not archive size. Every job cleans up its intermediate data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, isnotnull, regexp_replace

from thermospell.functions.file_names import month_file_glob, extract_file_month
from thermospell.functions.months import MonthRange
from thermospell.operators.deliveries import classify_files, filter_lines_by_files
from thermospell.operators.fixed_width import Archive
from thermospell.plans.bundles import unpack_lines
from thermospell.sources.bundles import extract_bundle_name
from thermospell.sources.csv_files import load_csv_folder
from thermospell.sources.listings import list_files
from thermospell.sources.month_tables import create_monthly_writer, read_months
from thermospell.sources.raw_store import FIELDS_SCHEMA, STANDARD_FIELDS, RawStore
from thermospell.sources.storage import (
    checkpoint,
    with_static_overwrite,
    temporary_folder,
    write_table,
)
from thermospell.sources.text_files import list_text_files, read_listed_lines


def ingest_folder(
    store: RawStore,
    folder: str,
    stored_by: str,
    redeliveries: bool = False,
    months: MonthRange | None = None,
) -> None:
    """Ingest the current files for ``months`` (default: all) that are missing from the table.

    With ``redeliveries``, also replace previously loaded files with newer deliveries.
    """
    candidate_files = classify_files(
        list_text_files(store.spark, folder, month_file_glob(months))
    ).filter("is_current")
    if months:
        candidate_files = candidate_files.filter(months.contains(col("file_month")))
    with temporary_folder(store.spark, "ingest"):
        files_to_load = (
            store.newer(candidate_files)
            if redeliveries
            else store.missing(candidate_files)
        )
        archive = Archive(read_listed_lines(files_to_load, folder))
        store.load(archive, archive.files(), stored_by)


def ingest_lines(
    store: RawStore,
    lines: DataFrame,
    candidate_files: DataFrame,
    stored_by: str,
    redeliveries: bool = False,
) -> None:
    """Ingest ``candidate_files`` (at most one per network and month) from a table of lines; see ``ingest_folder``."""
    with temporary_folder(store.spark, "ingest"):
        files_to_load = (
            store.newer(candidate_files)
            if redeliveries
            else store.missing(candidate_files)
        )
        archive = Archive(filter_lines_by_files(lines, checkpoint(files_to_load)))
        store.load(archive, archive.files(), stored_by)


def ingest_bundles(
    store: RawStore,
    bundles: DataFrame,
    output: str,
    stored_by: str,
    months: MonthRange | None = None,
) -> None:
    """Ingest each bundle's ``months`` (default: all) that have no rows yet; record unreadable bundles in ``output``.

    A bundle must be fully scanned to discover its months, but months already stored are not unpacked again.
    """
    files_by_bundle = (
        store.files()
        .filter("has_rows")
        .groupBy(extract_bundle_name("network").alias("bundle"))
    )
    loaded_months = files_by_bundle.agg(
        collect_list("file_month").alias("skipped_months")
    )
    with temporary_folder(store.spark, "ingest"):
        archive = Archive(
            unpack_lines(bundles.join(loaded_months, "bundle", "left"), months, output)
        )
        store.add_missing(archive, archive.files(), stored_by)


def migrate_csv_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Migrate all monthly CSV files to Parquet in ``output/rows``, partitioned by year and month, and return the table.

    Keeps every column and overwrites any existing table. Files with no month in their name are recorded in
    ``output/without_month``.
    """
    month = extract_file_month(regexp_replace("file_name", r"\.csv\z", ""))
    write_table(
        list_files(spark, folder).filter(month.isNull()).select("file_name"),
        output,
        "without_month",
    )
    with temporary_folder(spark, "migration"):
        df = load_csv_folder(
            spark, folder, STANDARD_FIELDS, keep_other_fields=True
        ).withColumn("file_month", month)
        with_static_overwrite(
            create_monthly_writer(df.filter(isnotnull("file_month")))
        ).parquet(f"{output}/rows")
    return read_months(
        spark, f"{output}/rows", f"file_name string, file_month int, {FIELDS_SCHEMA}"
    )
