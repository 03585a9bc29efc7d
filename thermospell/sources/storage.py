"""Shared storage for intermediate results, and file system helpers.

Lineage is only truncated by writing to the ``spark.checkpoint.dir`` directory, which every executor can
access, so data lost with an executor can always be reread or recomputed.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_DISK_SAVING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_active_temporary_folder: ContextVar[str | None] = ContextVar(
    "temporary_folder", default=None
)


class Location:
    """A path on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_count(self) -> int:
        """Count the files under this directory recursively; return 1 for a file."""
        return self._files.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        if not self._files.rename(self._path, self._new_path(target)):
            raise OSError(f"could not move {self._path} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was written by another job")

    def _remove(self) -> None:
        self._files.delete(self._path, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="thermospell-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    parent = (
        _active_temporary_folder.get() or f"{get_checkpoint_dir(spark)}/thermospell"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a directory at a ``new_scratch_path`` and delete it on exit, even after a failure.

    It holds all scratch paths and checkpoints created within the block, so results must be written elsewhere.
    """
    temp_dir = new_scratch_path(spark, label)
    location = Location(spark, temp_dir)
    location.make_folder()
    token = _active_temporary_folder.set(temp_dir)
    try:
        yield temp_dir
    finally:
        _active_temporary_folder.reset(token)
        location._remove()


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage within the block: delete shuffle files after each job and compress Parquet with zstd.

    Otherwise shuffle files from successive steps accumulate until the driver runs garbage collection.
    """
    original_conf = {key: spark.conf.get(key) for key in _DISK_SAVING_SETTINGS}
    try:
        for key, value in _DISK_SAVING_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Save ``df`` to a reliable checkpoint to avoid recomputation. Best for small results."""
    if _active_temporary_folder.get():
        return materialize(df, "checkpoint")
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet. Best for large results, as later scans benefit from column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, label), "rows")


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write the Parquet table ``name`` under ``base_dir``, overwriting any existing one, and read it back."""
    with_static_overwrite(df.write).parquet(f"{base_dir}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{base_dir}/{name}")


def with_static_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to overwrite its whole directory and write ``_SUCCESS``, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return writer.mode("overwrite").options(**options)


def with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a partitioned writer to overwrite only the partitions that it has rows for."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker left by a ``with_static_overwrite`` writer."""
    return Location(spark, f"{path}/_SUCCESS").exists()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .filter("false")
    )
