"""Replay historical data through a streaming job to backfill its tables before it goes live."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from thermospell.sources.storage import Location
from thermospell.sources.tables import SCHEMAS, read_table, table_path
from thermospell.streaming.job import (
    StreamJob,
    create_file_stream_reader,
    read_inbox_stream,
)

ARRIVAL_COLUMNS = {"readings": "loaded_at", "daily_reports": "received_at"}
DEFAULT_NUM_BATCHES = 3

# No streaming job reads these columns, so they are not copied.
_UNUSED_COLUMNS = ("rh_10", "remark")


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamJob,
    folder: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool | None = None,
) -> DataFrame:
    """Stream every row of a table through a job in micro-batches and return the job's result.

    With ``in_place``, the table's files are read directly, and the job can keep monitoring that path. Otherwise the
    rows are copied to ``folder/inbox`` in batches, in arrival order. Both modes give the same result. The default
    is in place when there are more files than ``num_batches`` and the job does not require arrival order.
    """
    path = table_path(data_dir, table)
    num_files = Location(spark, path).file_count()
    if in_place is None:
        in_place = num_files > num_batches and not job.needs_arrival_order
    if in_place and job.needs_arrival_order:
        raise ValueError("this job needs its rows in their order of arrival")
    if in_place:
        job.catch_up(
            create_file_stream_reader(spark, math.ceil(num_files / num_batches))
            .schema(SCHEMAS[table])
            .parquet(path)
        )
    else:
        _replay_in_arrival_order(
            read_table(spark, data_dir, table).drop(*_UNUSED_COLUMNS),
            table,
            job,
            folder,
            num_batches,
        )
    return job.result()


def _replay_in_arrival_order(
    df: DataFrame, table: str, job: StreamJob, folder: str, num_batches: int
) -> None:
    """Replay rows in batches of roughly equal size, keeping rows with the same arrival time in the same batch."""
    spark = df.sparkSession
    arrival_micros = unix_micros(ARRIVAL_COLUMNS[table])
    percentiles = [(index + 1) / num_batches for index in range(num_batches)]
    boundaries = (
        df.agg(percentile_approx(arrival_micros, percentiles, 100)).first()[0] or []
    )
    batch_index = sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries[:-1]),
        lit(0),
    )
    staging_dir = f"{folder}/pending"
    inbox_dir = f"{folder}/inbox"
    if Location(spark, staging_dir).exists():
        raise FileExistsError(f"history has been delivered to {folder} before")

    Location(spark, inbox_dir).make_folder()
    stream = read_inbox_stream(spark, inbox_dir, table)
    for index in range(num_batches):
        # Scan the source once per batch, since a single partitioned write would sort each task's entire input.
        batch = df.filter(batch_index == index)
        if not batch.isEmpty():
            batch.write.parquet(f"{staging_dir}/delivery={index}")
            Location(spark, f"{staging_dir}/delivery={index}").move_to(
                f"{inbox_dir}/history-{index}"
            )
            job.catch_up(stream)
