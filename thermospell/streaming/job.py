"""Base class and source helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from thermospell.sources.listings import limit_listing_parallelism
from thermospell.sources.tables import SCHEMAS


class StreamJob(ABC):
    """Applies micro-batches to tables under ``folder``, which also holds the streaming checkpoint.

    On restart, Spark replays the unfinished batch with the same ID. ``process`` must be idempotent,
    completing the batch without applying any change twice.
    """

    needs_arrival_order = False

    def __init__(self, folder: str):
        self._progress = f"{folder}/progress"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` (e.g. '1 minute') or by default until caught up."""
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self._progress
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint."""
        self.start(stream).awaitTermination()


def read_inbox_stream(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files that land under ``inbox_dir``, using the declared schema of ``table``."""
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[table])
        .parquet(inbox_dir, recursiveFileLookup=True)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, by default in a single micro-batch."""
    limit_listing_parallelism(spark)
    # By default Spark ignores files over a week older than the newest, such as copies with preserved timestamps.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
