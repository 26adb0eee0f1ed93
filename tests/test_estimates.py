"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ordermill.analytics import estimates
from tests.support.compare import collect_sorted_tuples


def test_distinct_buyer_estimates_within_tolerance_at_high_cardinality(spark):
    orders = spark.range(900_000).selectExpr(
        "CAST(id div 200000 AS int) AS batch_no",
        "IF(id < 300000, '2024_01', '2024_02') AS order_month",
        "id div 2 AS user_id",
    )
    guest_orders = spark.sql("SELECT 1, '2023_12', CAST(NULL AS bigint)")
    sketches = estimates.build_buyer_sketches(orders.union(guest_orders))
    assert sketches.agg(F.max(length("buyers"))).first()[0] < 40_000
    assert collect_sorted_tuples(
        estimates.estimate_distinct_buyers(sketches), "buyers", "buyers_to_date"
    ) == [
        pytest.approx(counts, rel=0.03)
        for counts in ((0, 0), (150_000,) * 2, (300_000, 450_000))
    ]


def test_percentiles_within_tolerance_when_input_exceeds_sketch_size(spark):
    orders = spark.range(1_000_000).selectExpr(
        "'2024_01' AS order_month", "CAST(id AS decimal(18,2)) AS total_price"
    )
    for row in estimates.order_value_percentiles(orders).collect():
        assert abs(row.order_value - row.percentile * 10_000) <= 2_000


def test_finds_heavy_hitters_among_many_infrequent_keys(spark):
    feed = spark.range(400_000).selectExpr(
        "1 AS batch_no",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS user_id",
        "array(named_struct('variant_id', id)) AS line_items",
    )
    assert collect_sorted_tuples(estimates.find_heavy_hitters(feed)) == [
        (1, "user", -1, pytest.approx(4_000, abs=400))
    ]
