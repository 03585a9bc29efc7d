"""Prepared inputs shared by the queries. All are computed on the fly."""

from pyspark.sql import DataFrame, SparkSession

from thermospell.operators.cleaning import clean_readings
from thermospell.operators.daily import compute_daily_maxima, days_from_reports
from thermospell.operators.fixed_width import Archive
from thermospell.operators.sites import NEIGHBOUR_RADIUS_KM, SiteMap, build_site_map
from thermospell.sources.tables import read_table


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read the files in ``archive_lines`` as an ``Archive``."""
    return Archive(read_table(spark, data_dir, "archive_lines"))


def read_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``archive_bundles`` with the columns ``bundle`` (the bundle ID) and ``payload``."""
    return (
        read_table(spark, data_dir, "archive_bundles")
        .select("bundle_id", "payload")
        .toDF("bundle", "payload")
    )


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ``readings`` table."""
    return clean_readings(read_table(spark, data_dir, "readings"))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``daily_reports`` table."""
    return read_table(spark, data_dir, "daily_reports")


def read_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``daily_reports`` as one row per station and date."""
    return days_from_reports(read_reports(spark, data_dir))


def read_maxima(
    spark: SparkSession, data_dir: str, min_temp: float | None = None
) -> DataFrame:
    """Return the non-null daily maxima of ``read_days``."""
    return compute_daily_maxima(read_reports(spark, data_dir), min_temp)


def read_sites(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> SiteMap:
    """Read the site locations from ``stations`` and find the neighbouring sites within ``radius_km``."""
    return build_site_map(read_table(spark, data_dir, "stations"), radius_km)
