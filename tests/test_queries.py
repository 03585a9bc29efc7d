"""Tests that compare the built-in queries with their reference SQL."""

import sys

import pytest

from tests.helpers import assert_matches_sql, get_physical_plan, rows_of
from thermospell.operators.joins import BROADCAST_LIMIT_SETTING
from thermospell.queries.catalog import all_queries

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture
def earlier_plans(spark, monkeypatch):
    """Capture the physical plans of intermediate writes and checkpoints, which the final plan omits."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_sample_tables(spark, sample_dir, earlier_plans, name):
    result = QUERIES[name](spark, sample_dir)
    assert assert_matches_sql(result, SQL_BY_QUERY[name], sample_dir) > 0
    for plan_node in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert not [
            plan
            for plan in (*earlier_plans, get_physical_plan(result))
            if plan_node in plan
        ]


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_edge_case_tables_in_another_time_zone_without_broadcast_joins(
    spark, setting, awkward_dir, name
):
    setting("spark.sql.session.timeZone", "America/St_Johns")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_LIMIT_SETTING, "-1")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), SQL_BY_QUERY[name], awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL_BY_QUERY:
        assert_matches_sql(result, SQL_BY_QUERY[name], empty_dir)
    else:
        assert rows_of(result) == (
            [("all", 0, 0, 0)] if name == "distinct_reading_counts" else []
        )
