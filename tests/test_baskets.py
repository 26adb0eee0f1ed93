"""Tests for variant co-occurrence counts across baskets."""

from __future__ import annotations

import random

import pytest

from ordermill.operators.cooccurrence import count_cooccurring_pairs
from tests.support.compare import collect_sorted_tuples


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    large_basket = spark.sql(
        "SELECT -1L AS basket_id, sequence(0L, 99999L) AS variants"
    )
    small_baskets = spark.range(50_000).selectExpr("id", "array(2 * id, 2 * id + 1)")
    assert collect_sorted_tuples(
        count_cooccurring_pairs(large_basket.union(small_baskets))
        .groupBy("baskets")
        .count()
    ) == [(2, 50_000)]
