"""Count co-occurrences of variant pairs that appear together in at least two baskets.

A basket contains distinct variants, so its size is bounded by the catalogue regardless of the
number of line items. To avoid a self-join, baskets are split into fixed-size tiles, identical tiles
are aggregated, and each tile's pairs are counted in the task that explodes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    nvl2,
    size,
    sort_array,
)

from ordermill.storage.scratch import materialize

TILE_SIZE = 32
# Baskets above this size (e.g. a point-of-sale account's) are not exploded into all their pairs.
LARGE_BASKET_SIZE = 256


def build_baskets(lines: DataFrame, basket_key: str) -> DataFrame:
    """Group lines by ``basket_key`` into ``basket_id`` and sorted, distinct, non-null ``variants``."""
    return (
        lines.where("variant_id IS NOT NULL")
        .groupBy(col(basket_key).alias("basket_id"))
        .agg(sort_array(collect_set("variant_id")).alias("variants"))
    )


def count_baskets_per_variant(baskets: DataFrame) -> DataFrame:
    """Return the number of ``baskets`` containing each ``variant_id``."""
    items = baskets.select(explode("variants").alias("variant_id"))
    return items.groupBy("variant_id").agg(count("*").alias("baskets"))


def count_cooccurring_pairs(baskets: DataFrame) -> DataFrame:
    """Return exact basket counts for pairs (``variant_a < variant_b``) in at least two baskets.

    The input is scanned more than once, so it should be materialized.
    """
    is_large = size("variants") > LARGE_BASKET_SIZE
    pairs = _count_pairs(baskets.where(~is_large))
    if baskets.agg(bool_or(is_large)).first()[0]:
        pairs = _add_large_baskets(pairs, baskets.where(is_large))
    return pairs.where("baskets >= 2")


def _count_pairs(baskets: DataFrame) -> DataFrame:
    def tile_offsets_sql(start: str) -> str:
        return f"explode(sequence({start}, size(variants), {TILE_SIZE}))"

    tiles = (
        baskets.where("size(variants) > 1")
        .selectExpr("variants", f"{tile_offsets_sql('1')} AS low")
        .selectExpr("*", f"{tile_offsets_sql('low')} AS high")
        .groupBy(
            F.slice("variants", col("low"), TILE_SIZE).alias("lower"),
            F.slice("variants", col("high"), TILE_SIZE).alias("higher"),
        )
        .count()
    )
    return (
        tiles.withColumn("variant_a", explode("lower"))
        .withColumn("variant_b", explode("higher"))
        .where("variant_a < variant_b")
        .groupBy("variant_a", "variant_b")
        .agg(F.sum("count").alias("baskets"))
    )


def _add_large_baskets(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Add co-occurrence counts from large baskets by looking up candidate pairs.

    A pair absent from all small baskets must occur in two large ones to qualify. Only variants
    shared by multiple large baskets can therefore add candidates beyond ``pairs``.
    """
    items = large_baskets.select("basket_id", explode("variants").alias("variant_id"))
    basket_counts = items.groupBy("variant_id").agg(count("*").alias("holders"))
    items = materialize(items.join(basket_counts, "variant_id"))
    overlap_pairs = _count_pairs(build_baskets(items.where("holders > 1"), "basket_id"))

    # Each remaining variant is in exactly one large basket; check it for the pair's other variant.
    single_basket_items = items.where("holders = 1").select("variant_id", "basket_id")
    updated_pairs = (
        pairs.join(
            single_basket_items.toDF("variant_a", "basket_a"), "variant_a", "left"
        )
        .join(single_basket_items.toDF("variant_b", "basket_b"), "variant_b", "left")
        .withColumn("basket_id", coalesce("basket_a", "basket_b"))
        .withColumn("variant_id", nvl2("basket_a", "variant_b", "variant_a"))
        .join(items, ["basket_id", "variant_id"], "left")
        .selectExpr(
            "variant_a", "variant_b", "baskets + nvl2(holders, 1, 0) AS baskets"
        )
    )
    return (
        updated_pairs.unionByName(overlap_pairs)
        .groupBy("variant_a", "variant_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
