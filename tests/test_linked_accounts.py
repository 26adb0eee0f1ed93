"""Tests for the connected components used to group linked accounts."""

from __future__ import annotations

import random
import re

import pytest

from ordermill.operators import components
from ordermill.session import default_settings
from tests.support.by_hand import total
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that a small graph needs several iterations, like a large one."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("edges_per_task", [1_500, 1_000_000])
def test_finds_components_in_chain_and_star_graphs(
    spark, many_partitions, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    shuffled_nodes = random.Random(1).sample(range(3_000), 3_000)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(10_000, 12_000)),
        *((node, 29_999) for node in range(20_000, 25_000)),
    ]
    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "node long, parent long"
    )
    non_root_nodes = sorted(
        {node for edge in edges for node in edge} - {0, 10_000, 20_000}
    )
    actual = components.connected_components(edges_df)
    assert collect_sorted_tuples(actual) == [
        (n, n // 10_000 * 10_000) for n in non_root_nodes
    ]
