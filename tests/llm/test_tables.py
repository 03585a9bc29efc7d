import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import spark_partition_id

from tests.helpers import make_arrow_table, assert_rows
from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_DOCS
from thermospell.llm import tables


@pytest.mark.parametrize(
    ("min_task_bytes", "row_group_bytes", "tasks"),
    [(1000, 10**9, 4), (10**9, 10**9, 1), (1000, 1000, 1)],
    ids=["few row groups", "tiny", "large"],
)
def test_repartitions_only_when_scan_underutilizes_cores(
    spark, tmp_path, monkeypatch, min_task_bytes, row_group_bytes, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", min_task_bytes)
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", row_group_bytes)
    pq.write_table(
        make_arrow_table(EDGE_CASE_DOCS, DOC_SCHEMA), tmp_path / "documents.parquet"
    )
    docs_df = tables.read_repartitioned(spark, str(tmp_path), "documents")
    assert docs_df.select(spark_partition_id()).distinct().count() == tasks
    assert_rows(docs_df, EDGE_CASE_DOCS)
