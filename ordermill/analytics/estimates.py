"""Approximate metrics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
)

from ordermill.schema import AMOUNT_TYPE
from ordermill.storage.tables import Table

BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "batch_no": "int",
        "order_month": "string",
        "row_count": "bigint",
        "buyers": "binary",
    },
)

# 2^15 HLL registers: 16 KB per sketch, with a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
# Gives a KLL rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192
# Keeps the count error below 0.05% of total occurrences.
_FREQUENCY_SKETCH_SIZE = 8_192


def build_buyer_sketches(valid_orders: DataFrame) -> DataFrame:
    """Build ``BUYER_SKETCHES`` rows from the valid orders of one or more batches."""
    return valid_orders.groupBy("batch_no", "order_month").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("user_id", _DISTINCT_SKETCH_BITS).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers using only the stored sketches."""
    monthly_sketches = sketches.groupBy("order_month").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("buyers").alias("sketch")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    running_window = Window.orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "order_month",
        "row_count",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "buyers_to_date"
        ),
    )


def order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per month and overall (labelled ``all``).

    The sketch stores integer cents, so every result is a price that occurs in the data.
    """
    cents = (col("total_price") * 100).cast("bigint")
    sketches = (
        orders.withColumn("order_month", explode(array("order_month", lit("all"))))
        .groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    return sketches.select("*", by_percentile.alias("percentile", "cents")).selectExpr(
        "order_month",
        "percentile",
        "order_count",
        f"CAST(cents * 0.01 AS {AMOUNT_TYPE}) AS order_value",
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users and variants with roughly ``min_share`` or more of a batch's occurrences.

    Every value at or above the threshold is returned, and none below half the threshold.
    """
    users = feed.selectExpr("batch_no", "'user' AS kind", "user_id AS value")
    variants = feed.selectExpr(
        "batch_no", "'variant'", "explode(line_items.variant_id)"
    )
    top_k_expr = (
        f"approx_top_k(value, {int(2 / min_share)}, {_FREQUENCY_SKETCH_SIZE}) AS top"
    )
    return (
        users.union(variants)
        .where("value IS NOT NULL")
        .groupBy("batch_no", "kind")
        .agg(count("*").alias("occurrences"), expr(top_k_expr))
        .selectExpr("*", "inline(top) AS (key_value, estimated_count)")
        .where(col("estimated_count") >= 0.75 * min_share * col("occurrences"))
        .select("batch_no", "kind", "key_value", "estimated_count")
    )
