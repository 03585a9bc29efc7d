"""Size-based repartitioning that keeps task size stable as the input grows.

Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes and never exceeds the session's shuffle
partition count. Rows that are unpacked, exploded or sorted after a shuffle take up many times that size.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

TASK_INPUT_SETTING = "spark.thermospell.taskInputBytes"
DEFAULT_TASK_INPUT = 2 * 1024 * 1024
BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"


def repartition_by_size(
    df: DataFrame, *keys: Column | str, size: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from ``size`` in bytes (default: ``get_input_bytes``).

    If that count does not exceed the default parallelism, AQE chooses the count instead.
    """
    spark = df.sparkSession
    num_partitions = ceil(
        (get_input_bytes(df) if size is None else size) / _get_task_input_bytes(spark)
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > spark.sparkContext.defaultParallelism
        else df.repartition(*keys)
    )


def repartition_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Apply ``repartition_by_size`` to a scan, capping the size-based partition count at the bypass merge threshold.

    Scan tasks are sized by their input files and must not buffer rows. Up to this threshold, Spark writes shuffle
    output without first sorting it in memory.
    """
    spark = df.sparkSession
    max_partitions = int(
        spark.sparkContext.getConf().get(BYPASS_MERGE_THRESHOLD_SETTING, "200")
    )
    return repartition_by_size(
        df,
        *keys,
        size=min(get_input_bytes(df), max_partitions * _get_task_input_bytes(spark))
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source files without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    return sum(node.relation().sizeInBytes() for node in nodes if _is_file_source(node))


def _get_task_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT)))


def _is_file_source(node) -> bool:
    return (
        node.nodeName() == "LogicalRelation"
        and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
