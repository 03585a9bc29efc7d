"""Tests that task size stays constant and task count scales with data volume, not directory count."""

import re
from math import ceil
from pathlib import Path

import pytest

from tests import helpers
from thermospell.operators.spreading import TASK_INPUT_SETTING
from thermospell.queries.catalog import all_queries


def configure_small_tasks(spark, setting, data_dir, table):
    """Lower the input size per task so the table is treated as large, and return the expected task count."""
    table_bytes = Path(data_dir, f"{table}.parquet").stat().st_size
    bytes_per_task = table_bytes // (spark.sparkContext.defaultParallelism + 9)
    setting(TASK_INPUT_SETTING, str(bytes_per_task))
    return ceil(table_bytes / bytes_per_task)


def get_shuffle_partition_counts(df):
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", helpers.get_physical_plan(df)
        )
    ]


def test_rule_driven_waves_partition_count_scales_with_input_size(
    spark, setting, sample_dir
):
    query = all_queries()["rule_driven_waves"]
    expected = helpers.rows_of(query(spark, sample_dir))
    num_tasks = configure_small_tasks(spark, setting, sample_dir, "daily_reports")
    assert get_shuffle_partition_counts(query(spark, sample_dir))[0] == num_tasks
    helpers.assert_rows(query(spark, sample_dir), expected)


def test_record_days_partition_count_scales_with_input_size(spark, setting, sample_dir):
    num_tasks = configure_small_tasks(spark, setting, sample_dir, "daily_reports")
    assert (
        get_shuffle_partition_counts(all_queries()["record_days"](spark, sample_dir))[0]
        == num_tasks
    )


@pytest.mark.parametrize("name", ["record_days", "daily_anomalies"])
def test_reports_are_packed_after_a_shuffle_without_map_side_aggregation(
    spark, setting, sample_dir, name
):
    num_tasks = configure_small_tasks(spark, setting, sample_dir, "daily_reports")
    result = all_queries()[name](spark, sample_dir)
    assert get_shuffle_partition_counts(result) == [num_tasks, num_tasks]
    assert (
        "Aggregate" not in helpers.get_physical_plan(result).rpartition("Exchange")[2]
    )


def test_first_shuffle_of_large_input_stays_within_sort_bypass_threshold(
    spark, setting, sample_dir
):
    setting(TASK_INPUT_SETTING, "100")
    station_partitions, block_partitions = get_shuffle_partition_counts(
        all_queries()["record_days"](spark, sample_dir)
    )
    assert station_partitions > block_partitions == 200


def test_history_replay_avoids_the_sort_of_a_partitioned_write(
    spark, sample_dir, monkeypatch
):
    writer_class = type(spark.range(0).write)
    partitioned_dfs = []
    partition_by = writer_class.partitionBy
    monkeypatch.setattr(
        writer_class,
        "partitionBy",
        lambda self, *cols: partitioned_dfs.append(self._df)
        or partition_by(self, *cols),
    )
    assert not all_queries()["stream_late_readings"](spark, sample_dir).isEmpty()
    assert not [df for df in partitioned_dfs if "dtg" in df.columns]


def test_readings_are_flagged_after_one_shuffle_without_map_side_aggregation(
    spark, setting, sample_dir
):
    num_tasks = configure_small_tasks(spark, setting, sample_dir, "readings")
    flags = all_queries()["reading_quality_flags"](spark, sample_dir)
    assert get_shuffle_partition_counts(flags) == [num_tasks]
    assert "Aggregate" not in helpers.get_physical_plan(flags).rpartition("Exchange")[2]


def test_upsert_partition_count_scales_with_input_size(
    spark, setting, sample_dir, monkeypatch
):
    num_tasks = configure_small_tasks(spark, setting, sample_dir, "readings")
    written_dfs = []
    write = type(spark.range(0)).write.fget
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: written_dfs.append(df) or write(df)),
    )
    all_queries()["readings_upsert"](spark, sample_dir)
    initial_load, merged = written_dfs
    assert get_shuffle_partition_counts(initial_load)[1:] == [num_tasks]
    assert (
        "Sort" not in helpers.get_physical_plan(initial_load).rpartition("Exchange")[2]
    )
    _, stored_partitions, new_partitions = get_shuffle_partition_counts(merged)
    assert stored_partitions == new_partitions > num_tasks
