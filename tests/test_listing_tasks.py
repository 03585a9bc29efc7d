"""Tests that parallel file listing does not launch one task per path."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import helpers
from thermospell.sources.listings import LISTING_PARALLELISM_KEY
from thermospell.sources.month_tables import read_months
from thermospell.streaming.job import create_file_stream_reader


@pytest.fixture
def many(spark, setting):
    """Unset the listing parallelism and return a path count above the expected default task limit."""
    setting(LISTING_PARALLELISM_KEY, "1")
    spark.conf.unset(LISTING_PARALLELISM_KEY)
    return 4 * spark.sparkContext.defaultParallelism + 40


def test_partition_discovery_uses_fewer_tasks_than_directories(spark, tmp_path, many):
    table = pa.table(
        {
            "year": [2003] * many,
            "month": [1] * many,
            "part": range(many),
            "id": range(many),
        }
    )
    pq.write_to_dataset(table, tmp_path, ["year", "month", "part"])
    assert (
        helpers.get_max_stage_tasks(
            spark, lambda: read_months(spark, str(tmp_path), "id bigint")
        )
        < many
    )
    assert read_months(spark, str(tmp_path), "id bigint").count() == many


def test_file_stream_uses_fewer_tasks_than_new_files(spark, tmp_path, many):
    input_dir = helpers.write_files(
        tmp_path / "inbox", {f"file{n}": ["line"] for n in range(many)}
    )
    batch_counts = []
    writer = (
        create_file_stream_reader(spark)
        .text(input_dir)
        .writeStream.foreachBatch(
            lambda batch_df, _: batch_counts.append(batch_df.count())
        )
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert batch_counts == [many]
    assert helpers.get_max_stage_tasks_for_group(spark, str(query.runId)) < many
