"""Tables partitioned by ``year`` and ``month``, based on the month of each row's source file."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod

from thermospell.functions.months import MonthRange, month_code_to_year
from thermospell.sources.listings import limit_listing_parallelism
from thermospell.sources.storage import Location, empty_table


def create_monthly_writer(
    df: DataFrame, *extra_partition_cols: str, code: Column | None = None
) -> DataFrameWriter:
    """Create a writer partitioned by the year and month of ``code`` (default: ``file_month``).

    The rebalance hint coalesces a small partition into one file and splits a large one across many tasks.
    """
    code = col("file_month") if code is None else code
    partition_cols = ("year", "month", *extra_partition_cols)
    partitioned_df = df.withColumns(
        {"year": month_code_to_year(code), "month": pmod(code, lit(100))}
    )
    return partitioned_df.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    )


def month_partition_path(path: str, code: int) -> str:
    """Return the partition path that ``create_monthly_writer`` uses for the month YYYYMM."""
    return f"{path}/year={code // 100}/month={code % 100}"


def list_stored_months(spark: SparkSession, path: str) -> list[int]:
    """List the months, as YYYYMM, that have a partition directory."""
    years = _list_numeric_partitions(spark, path)
    return [
        year * 100 + month
        for year, folder in years.items()
        for month in _list_numeric_partitions(spark, folder)
    ]


def read_months(
    spark: SparkSession, path: str, schema: str, months: MonthRange | None = None
) -> DataFrame:
    """Read a Parquet table written by ``create_monthly_writer``, without listing files outside ``months``."""
    paths = list(_folders_of(spark, path, months)) if months else [path]
    if not paths:
        return empty_table(spark, schema)
    limit_listing_parallelism(spark)
    reader = spark.read.schema(f"{schema}, year int, month int").option(
        "basePath", path
    )
    return reader.parquet(*paths).drop("year", "month")


def _folders_of(spark: SparkSession, path: str, months: MonthRange) -> Iterator[str]:
    """Yield the existing partition paths for ``months``, using a year's path if all its stored months match."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no table at {path}")
    for year, year_path in _list_numeric_partitions(spark, path).items():
        month_paths = _list_numeric_partitions(spark, year_path)
        selected_paths = [
            month_path
            for month, month_path in month_paths.items()
            if year * 100 + month in months
        ]
        yield from (
            [year_path] if len(selected_paths) == len(month_paths) else selected_paths
        )


def _list_numeric_partitions(spark: SparkSession, path: str) -> dict[int, str]:
    matches = (
        re.fullmatch(r"\w+=(-?\d+)", name) for name in Location(spark, path).names()
    )
    return {int(match[1]): f"{path}/{match[0]}" for match in matches if match}
