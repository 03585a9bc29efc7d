"""Read corpus tables with enough partitions for text processing to use all cores."""

from pyspark.sql import DataFrame, SparkSession

from thermospell.sources.storage import Location
from thermospell.sources.tables import table_path

# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Minimum amount of compressed text that justifies a separate task.
MIN_TASK_BYTES = 2 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for compute-heavy processing that has no upstream shuffle.

    A table with too few row groups to keep the cores busy is repartitioned first. Larger tables are never shuffled.
    """
    df = read_corpus_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    num_files = max(len(df.inputFiles()), 1)
    if 2 * num_files > num_cores:
        return df
    size_bytes = Location(spark, table_path(data_dir, name)).size()
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * max(num_files, size_bytes // ROW_GROUP_BYTES)
        else df
    )
