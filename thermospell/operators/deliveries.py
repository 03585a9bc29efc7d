"""Identify monthly files and the current delivery for each month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from thermospell.functions.file_names import extract_file_month, extract_network
from thermospell.operators.joins import lookup_join

# Up to this many file names are pushed down to the scan as a filter, which enables data skipping.
_MAX_PUSHDOWN_FILE_NAMES = 256


def list_delivered_files(lines: DataFrame) -> DataFrame:
    """Apply ``classify_files`` to the distinct files in ``lines``, reading only ``file_name``."""
    return classify_files(lines.select("file_name").distinct())


def filter_lines_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines that belong to ``files``, which should be checkpointed."""
    file_names = [
        name for (name,) in files.select("file_name").take(_MAX_PUSHDOWN_FILE_NAMES + 1)
    ]
    if len(file_names) <= _MAX_PUSHDOWN_FILE_NAMES:
        return lines.filter(col("file_name").isin(file_names))
    return lookup_join(
        lines,
        files.select("file_name"),
        ["file_name"],
        spread_by=["line_no"],
        how="semi",
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``network``, ``file_month``, ``is_first`` and ``is_current``, given one row per ``file_name``.

    Deliveries for a network and month are ordered by file name, and the last one is current.
    Unrecognized files have no month and are neither first nor current.
    """
    name = col("file_name")
    is_month_file = col("file_month").isNotNull()
    # Give each unrecognized file its own window partition to avoid skew on a network's null month.
    delivery_window = Window.partitionBy(
        "network", "file_month", when(~is_month_file, name)
    )
    return files.withColumns(
        {"network": extract_network(name), "file_month": extract_file_month(name)}
    ).withColumns(
        {
            "is_first": is_month_file & (name == F.min(name).over(delivery_window)),
            "is_current": is_month_file & (name == F.max(name).over(delivery_window)),
        }
    )
