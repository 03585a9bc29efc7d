"""List file names and sizes for jobs that need to detect empty files or open files on the executors.

Spark's file scans skip zero-byte files and can only load a binary file whole. This module uses PyArrow
instead, which supports shared mounts, HDFS and the common object stores.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from thermospell.sources.storage import Location

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "folder": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
    }
)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism at a few tasks per core, unless it is already configured.

    By default Spark launches one task per path, and each sends the driver far more data than the listing itself.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, str(4 * spark.sparkContext.defaultParallelism)
        )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Recursively list the non-hidden files at ``input_path``, which may be a directory or a single file.

    ``file_name`` follows the convention in ``text_files``. Tasks open ``path`` on the file system that
    ``resolve_file_system`` returns for the ``folder`` column.
    """
    uri = Location(spark, input_path).uri()
    file_system, root = resolve_file_system(uri)
    if (root_info := file_system.get_file_info(root)).is_file:
        files_by_name = {root_info.base_name: root_info}
    else:
        entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
        files_by_name = {
            file.path.removeprefix(root).lstrip("/"): file
            for file in entries
            if file.is_file
        }
    rows = [
        {
            "file_name": unquote(name),
            "folder": uri,
            "path": file.path,
            "size": file.size,
        }
        for name, file in files_by_name.items()
        if not re.search(r"(^|/)[._]", name)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _LISTING_SCHEMA))
