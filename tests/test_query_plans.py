"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from ordermill.loading.steps import append_orders
from ordermill.operators.joins import MAX_BROADCAST_KEYS, prune_by_key_ranges
from ordermill.plans import users
from ordermill.sources.dataset import Dataset
from ordermill.sources.files import read_folder
from ordermill.storage import views


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_user_stats_partially_aggregates_before_both_shuffles(spark, shop_dir, plan_of):
    plan = plan_of(users.user_stats(spark, shop_dir))
    assert _steps(plan, "Exchange") == 2
    assert "row_number(), 1, Partial" in plan and "partial_min_by" in plan
    assert "Python" not in plan and "Arrow" not in plan

    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "line_items:array<struct<id:bigint>>" in read_schema
    assert "note" not in read_schema and "extra" not in read_schema


def test_monthly_view_uses_partition_pruning(spark, store, shop_dir, plan_of):
    loaded = append_orders(store, Dataset(spark, shop_dir).kept_feed_orders())
    plan = plan_of(
        views.run_query(loaded, "SELECT count(DISTINCT user_id) FROM orders__2024_03")
    )
    assert re.search("PartitionFilters: .*2024_03", plan)
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_delivery_keys_are_broadcast_only_up_to_threshold(spark, plan_of):
    stored = spark.range(10**12)
    at_threshold, above_threshold = (
        spark.range(MAX_BROADCAST_KEYS + offset) for offset in (0, 1)
    )
    assert "Broadcast" in plan_of(prune_by_key_ranges(stored, at_threshold, "id"))
    assert "Broadcast" not in plan_of(
        prune_by_key_ranges(stored, above_threshold, "id")
    )
