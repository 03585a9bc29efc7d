"""Jobs over bundle tables. Each records unreadable bundles in ``output/unreadable`` and cleans up unpacked text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from thermospell.functions.months import MonthRange
from thermospell.operators.cleaning import clean_readings
from thermospell.operators.daily import days_from_readings
from thermospell.operators.fixed_width import Archive
from thermospell.operators.waves import find_waves
from thermospell.sources.bundles import extract_bundle_name, unpack_bundles
from thermospell.sources.csv_files import write_monthly_csv
from thermospell.sources.storage import temporary_folder, write_table

EXTRACT_FIELDS = {
    "DTG": "dtg",
    "LOCATION": "station",
    "SITE_NAME": "site_name",
    "TX_DRYB_10": "tx_dryb_10",
    "TN_DRYB_10": "tn_dryb_10",
}


def extract_months(
    bundles: DataFrame, months: MonthRange, output: str, keep_other_fields: bool = True
) -> DataFrame:
    """Write the data lines for ``months`` as CSV under ``output/months`` and return the full table.

    Values are preserved as written. Fields not in ``EXTRACT_FIELDS`` are kept as a JSON object in
    ``other_fields``. A rerun overwrites every requested month, even one with no data, and preserves other months.
    """
    with temporary_folder(bundles.sparkSession, "extract"):
        archive = Archive(unpack_lines(bundles, months, output))
        bundle = (
            extract_bundle_name("network")
            .cast(bundles.schema["bundle"].dataType)
            .alias("bundle")
        )
        extra_columns = (
            [to_json("other_fields").alias("other_fields")] if keep_other_fields else []
        )
        parsed_rows = archive.rows(archive.files(), EXTRACT_FIELDS, keep_other_fields)
        output_rows = parsed_rows.select(
            bundle, "file_month", "line_no", *EXTRACT_FIELDS.values(), *extra_columns
        )
        return write_monthly_csv(output_rows, f"{output}/months", months)


def store_bundle_waves(
    bundles: DataFrame,
    output: str,
    months: MonthRange | None = None,
    station: str | None = None,
) -> DataFrame:
    """Detect waves across all bundles and write them to ``output/waves``. Defaults to all months and stations."""
    with temporary_folder(bundles.sparkSession, "bundle-waves"):
        archive = Archive(unpack_lines(bundles, months, output))
        readings = clean_readings(archive.rows(archive.files()), station)
        return write_table(find_waves(days_from_readings(readings)), output, "waves")


def unpack_lines(
    bundles: DataFrame, months: MonthRange | None, output: str
) -> DataFrame:
    """Unpack bundles and return the numbered lines for ``months`` (all months if None).

    The result depends on intermediate data, so call this inside a ``temporary_folder`` context.
    """
    unpacked = unpack_bundles(bundles, months)
    write_table(unpacked.unreadable, output, "unreadable")
    return unpacked.lines
