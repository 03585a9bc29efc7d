"""The input tables: one Parquet file or directory each, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Timestamps are stored without a time zone and represent UTC; declaring them ``timestamp`` reads them as such.
SCHEMAS = {
    "readings": (
        "station string, dtg string, tx_dryb_10 string, tn_dryb_10 string, rh_10 string, remark string, "
        "file_month int, loaded_at timestamp"
    ),
    "archive_lines": "file_name string, line_no bigint, line string",
    "archive_bundles": "bundle_id bigint, bundle_name string, payload binary",
    "landing_files": "file_name string, csv_text string",
    "daily_reports": (
        "station string, obs_date date, daily_max double, daily_min double, received_at timestamp"
    ),
    "stations": (
        "station string, station_name string, station_kind string, district string, "
        "latitude double, longitude double, altitude double"
    ),
    "wave_requests": (
        "request_id bigint, wave_type string, station string, "
        "start_year int, start_month int, end_year int, end_month int"
    ),
    "wave_rules": (
        "rule_name string, qualify_measure string, qualify_op string, qualify_limit double, min_days int, "
        "special_measure string, special_op string, special_limit double, min_special int, "
        "extreme_measure string, extreme_kind string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of the tables in ``SCHEMAS``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
