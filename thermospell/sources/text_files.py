"""Read directories of text files as numbered lines: ``file_name``, ``line_no``, ``line``.

``file_name`` is the path relative to the directory. It is percent-decoded, so a flat landing directory can
represent ``net/20020801/name`` as ``net%2F20020801%2Fname``. The only line separator is LF, invalid UTF-8
bytes are replaced with U+FFFD, and zero-byte files are treated as not yet delivered.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from thermospell.operators.joins import lookup_join
from thermospell.sources.storage import Location, empty_table, materialize
from thermospell.sources.tables import SCHEMAS


def read_lines(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Read the files under ``folder`` as numbered lines. Files that do not match ``name_glob`` are not opened."""
    return number_lines(scan_text(spark.read, folder, name_glob), folder)


def list_text_files(
    spark: SparkSession, folder: str, name_glob: str = "*"
) -> DataFrame:
    """List the ``path`` and ``file_name`` of the files that ``read_lines`` would read, without opening them."""
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    return files.select(
        "path",
        _relative_path(Location(spark, folder), col("_metadata.file_path")).alias(
            "file_name"
        ),
    )


def read_listed_lines(files: DataFrame, folder: str) -> DataFrame:
    """Read numbered lines from a subset of the files that ``list_text_files`` found in ``folder``."""
    # The driver needs the file list to plan the scan anyway. Escape the paths so they are not treated as globs.
    paths = [
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)
        for (path,) in files.select("path").collect()
    ]
    if not paths:
        return empty_table(files.sparkSession, SCHEMAS["archive_lines"])
    return number_lines(scan_text(files.sparkSession.read, paths), folder)


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    name_glob: str = "*",
) -> DataFrame:
    """Read lines with their source file URI and split offset, in batch or streaming mode."""
    text = reader.text(
        paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    return text.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        make_valid_utf8("value").alias("line"),
    )


def first_lines(scan: DataFrame, folder: str) -> DataFrame:
    """Return the ``uri``, ``file_name`` and first ``line`` of each file in a ``scan_text`` result."""
    return (
        scan.filter(col("split") == 0)
        .withColumn("ordinal", monotonically_increasing_id())
        .groupBy("uri")
        .agg(min_by("line", "ordinal").alias("line"))
        .withColumn(
            "file_name", _relative_path(Location(scan.sparkSession, folder), col("uri"))
        )
    )


def number_lines(scan: DataFrame, folder: str) -> DataFrame:
    """Assign per-file line numbers to a ``scan_text`` result, without shuffling a whole file to one task.

    Lines are numbered within each split, then offset by the line count of the preceding splits.
    The scan is materialized first, so use a ``temporary_folder``. This is needed because Spark may split files
    differently when the number of executors changes, which would invalidate the offsets on a second scan.
    """
    indexed_lines = materialize(
        scan.withColumn("ordinal", monotonically_increasing_id()), "lines"
    )
    preceding_splits = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        indexed_lines.groupBy("uri", "split")
        .agg(F.min("ordinal").alias("first_ordinal"), count("*").alias("lines"))
        .select(
            "uri",
            "split",
            _relative_path(Location(scan.sparkSession, folder), col("uri")).alias(
                "file_name"
            ),
            (
                zeroifnull(F.sum("lines").over(preceding_splits))
                + 1
                - col("first_ordinal")
            ).alias("shift"),
        )
    )
    return lookup_join(
        indexed_lines, split_offsets, ["uri", "split"], spread_by=["ordinal"]
    ).select("file_name", (col("ordinal") + col("shift")).alias("line_no"), "line")


def _relative_path(folder: Location, uri: Column) -> Column:
    path = _percent_decode(regexp_replace(uri, r"\A[^/]*(//[^/]*)?", ""))
    return _percent_decode(
        substr(path, lit(len(folder.absolute_path().rstrip("/")) + 2))
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
