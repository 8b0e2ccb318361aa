"""Sliding windows and bitmaps with many keys, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import windows
from tidemark.operators.distinct import window_distinct_bitmap
from tidemark.plans import access, behavior

NOON = dt.datetime(2025, 6, 2, 12)


@pytest.fixture
def views(spark, scratch_dir, monkeypatch):
    """A folder with 300 views of as many items, and tasks that make 1,000 windows each."""
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 1000)
    rows = [(n, n, 1, "pv", NOON + dt.timedelta(seconds=n)) for n in range(300)]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts timestamp").write.parquet(f"{scratch_dir}/user_behavior.parquet")
    return scratch_dir


def _tasks(rows) -> int:
    return rows.select(F.spark_partition_id()).distinct().count()


def test_item_counts_are_dealt_over_more_tasks_as_rows_grow(spark, views):
    counts = behavior.item_view_counts(spark, views)
    assert _tasks(counts) == 4
    assert counts.count() == 300 * 12


def test_mean_times_are_dealt_over_more_tasks_and_exact(spark, views):
    means = behavior.item_avg_event_time(spark, views)
    assert _tasks(means) == 4
    second = F.unix_seconds(F.lit(NOON)) + F.col("item_id")
    assert means.where(F.col("avg_ts") == second).count() == 300 * 12


@pytest.mark.parametrize("job", [behavior.hot_items, behavior.hot_items_report])
def test_rankings_sort_windows_in_many_tasks(spark, views, job, capsys):
    job(spark, views).explain()
    assert ", 4), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_client_rankings_sort_windows_in_many_tasks(spark, scratch_dir, monkeypatch, capsys):
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 1000)
    spark.range(100).selectExpr("id AS line_no", "'made up' AS line").write.parquet(f"{scratch_dir}/access_log.parquet")
    access.hot_client_ips(spark, scratch_dir).explain()
    assert ", 13), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_bitmaps_are_built_in_hashed_words(spark, capsys):
    rows = spark.range(500).select("id", F.lit(NOON).alias("ts"))
    found = window_distinct_bitmap(rows, "ts", "1 hour", "id")
    found.explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert found.first().uv == 500
