"""Streaming ingestion of monthly archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from thermospell.functions.file_names import month_file_glob
from thermospell.operators.fixed_width import Archive
from thermospell.sources.raw_store import MONTH_KEY, RawStore
from thermospell.sources.storage import temporary_folder
from thermospell.sources.text_files import number_lines, scan_text
from thermospell.streaming.job import StreamJob, create_file_stream_reader


class ArchiveIngest(StreamJob):
    """Ingests monthly files into the raw table as they land under ``archive_folder``, in any order.

    A file must appear atomically, for example by a rename. It overwrites its network and month unless the same or
    a later delivery is already stored, which also makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, archive_folder: str, folder: str):
        super().__init__(folder)
        self._spark = spark
        self._archive_folder = archive_folder
        self.store = RawStore(spark, f"{folder}/raw")

    def watch(self, files_per_batch: int = 1000) -> DataFrame:
        """Return the source stream to pass to ``start`` or ``catch_up``."""
        return scan_text(
            create_file_stream_reader(self._spark, files_per_batch),
            self._archive_folder,
            month_file_glob(),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(self._spark, "batch"):
            archive = Archive(number_lines(batch_df, self._archive_folder))
            self.store.add_newer(archive, archive.current_files(), "stream")

    def result(self) -> DataFrame:
        """Count rows, distinct stations and non-null maximum temperatures per stored network and month."""
        return (
            self.store.readings()
            .groupBy(*MONTH_KEY, "file_name")
            .agg(
                count("*").alias("row_count"),
                count_distinct("station").alias("station_count"),
                count("tx_dryb_10").alias("tx_count"),
            )
        )
