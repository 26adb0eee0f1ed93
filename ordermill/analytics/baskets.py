"""Market basket analysis. A basket is the set of variants in an order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, size, sort_array, try_divide

from ordermill.operators.cooccurrence import (
    build_baskets,
    count_cooccurring_pairs,
    count_baskets_per_variant,
)
from ordermill.storage.scratch import materialize


def compute_pair_lift(lines: DataFrame) -> DataFrame:
    """Compute the lift of each variant pair that co-occurs in at least two orders."""
    baskets = materialize(build_baskets(lines, "order_id"))
    variant_counts = count_baskets_per_variant(baskets)
    count_product = col("a_orders").cast("double") * col("b_orders")
    return (
        count_cooccurring_pairs(baskets)
        .withColumnRenamed("baskets", "pair_orders")
        .join(variant_counts.toDF("variant_a", "a_orders"), "variant_a")
        .join(variant_counts.toDF("variant_b", "b_orders"), "variant_b")
        .select("variant_a", "variant_b", "pair_orders", "a_orders", "b_orders")
        .withColumn("lift", col("pair_orders") * float(baskets.count()) / count_product)
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Find variant itemsets with count >= ``min_orders`` and support >= ``1 / support_divisor``."""
    baskets = materialize(build_baskets(lines, "order_id").select("variants"))
    basket_count = baskets.count()
    min_count = max(min_orders, -(-basket_count // support_divisor))
    # Subtract 0.5 so that floating-point error cannot round the threshold up by one order.
    min_support = (min_count - 0.5) / max(basket_count, min_count)
    itemsets = (
        FPGrowth(itemsCol="variants", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.where(col("freq") >= min_count).select(
        concat_ws(",", sort_array("items").cast("array<string>")).alias("variant_ids"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
