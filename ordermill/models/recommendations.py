"""Item-based variant recommendations from co-purchase counts.

The affinity of variant b for variant a is the fraction of a's buyers who also bought b. A
candidate's score is the sum of its affinities for the user's purchased variants, with ties broken
by buyer count. Every candidate is scored. Affinities are fixed-point integers (millionths), so sums
are exact regardless of aggregation order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, desc, expr, lit, struct

from ordermill.analytics.buyers import filter_buyer_orders
from ordermill.operators.cooccurrence import (
    build_baskets,
    count_cooccurring_pairs,
    count_baskets_per_variant,
)
from ordermill.operators.joins import salted_join
from ordermill.operators.ordered import OrderedGroups, row_number
from ordermill.storage.scratch import materialize

# Largest catalogue for which affinities are broadcast as a dense matrix (at most 16 MB).
MAX_BROADCAST_VARIANTS = 2_048

_MILLION = 1_000_000
# Smoothing pseudo-count added to the buyer count to damp affinities of rarely bought variants.
_DAMPING_BUYERS = 10
_USERS_PER_BLOCK = 512
_VARIANTS_PER_CHUNK = 4_096
_PURCHASED_RANK = 0


@dataclass(frozen=True)
class Recommender:
    """Co-purchase model: buyer counts per variant (``catalogue``) and pairwise ``affinities``."""

    catalogue: DataFrame
    affinities: DataFrame

    @classmethod
    def fit(cls, baskets: DataFrame) -> Recommender:
        """Fit the model on a materialized DataFrame with one basket per buyer."""
        catalogue = materialize(count_baskets_per_variant(baskets))
        directed_pairs = count_cooccurring_pairs(baskets).selectExpr(
            "stack(2, variant_a, variant_b, variant_b, variant_a) AS (owned, variant_id)",
            "baskets",
        )
        affinities = directed_pairs.join(
            catalogue.toDF("owned", "buyers"), "owned"
        ).selectExpr(
            "owned",
            "variant_id",
            f"{_MILLION} * baskets div (buyers + {_DAMPING_BUYERS}) AS affinity",
        )
        return cls(catalogue, affinities)

    def most_bought(self) -> Recommender:
        """Return a popularity baseline that ranks variants by buyer count alone."""
        return replace(self, affinities=self.affinities.limit(0))

    def recommend(self, baskets: DataFrame, top_k: int = 10) -> DataFrame:
        """Return each buyer's ``top_k`` unpurchased variants, with rank and score."""
        can_broadcast = self.catalogue.count() <= MAX_BROADCAST_VARIANTS
        ranked = (self._rank_in_tasks if can_broadcast else self._rank_by_joins)(
            baskets, top_k
        )
        return ranked.selectExpr(
            "basket_id AS user_id",
            "pick_rank",
            "variant_id",
            f"affinity / {_MILLION} AS score",
        )

    def _rank_in_tasks(self, baskets: DataFrame, top_k: int) -> DataFrame:
        """Score batches of buyers against a broadcast affinity matrix, avoiding a shuffle."""
        catalogue = self.catalogue.toArrow().sort_by("variant_id")
        variant_ids, buyer_counts = (column.to_numpy() for column in catalogue.columns)
        owned_ids, candidate_ids, affinity = (
            c.to_numpy() for c in self.affinities.toArrow().columns
        )
        matrix = np.zeros((len(variant_ids), len(variant_ids)), np.int32)
        matrix[
            np.searchsorted(variant_ids, owned_ids),
            np.searchsorted(variant_ids, candidate_ids),
        ] = affinity
        popularity_rank = np.argsort(np.argsort(-buyer_counts, kind="stable"))
        model = baskets.sparkSession.sparkContext.broadcast(
            (variant_ids, popularity_rank, matrix)
        )

        def rank_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _USERS_PER_BLOCK):
                    yield _top_k_recommendations(
                        batch.slice(start, _USERS_PER_BLOCK), *model.value, top_k
                    )

        schema = "basket_id bigint, pick_rank int, variant_id bigint, affinity bigint"
        return baskets.mapInArrow(rank_partition, schema)

    def _rank_by_joins(self, baskets: DataFrame, top_k: int) -> DataFrame:
        """Compute the same ranking as :meth:`_rank_in_tasks` with joins, for any catalogue size.

        Affinities are shuffled to each user's partition as chunked arrays. Candidates are exploded,
        aggregated and limited to the top k in that partition, so they are never shuffled or written.
        """
        popularity = OrderedGroups.of(
            self.catalogue.withColumn("rarity", -col("baskets")),
            [],
            ["rarity", "variant_id"],
        )
        popularity = popularity.with_columns(place=row_number()).rows.select(
            "variant_id", "place"
        )
        affinity_chunks = (
            salted_join(
                materialize(self.affinities),
                popularity,
                ["variant_id"],
                spread_by="owned",
            )
            .groupBy("owned", expr(f"place div {_VARIANTS_PER_CHUNK}"))
            .agg(collect_list(struct("variant_id", "place", "affinity")).alias("pack"))
            .select("owned", "pack")
        )
        owned = baskets.selectExpr("basket_id", "explode(variants) AS owned")
        # Over-fetch popular variants by the basket size so top_k remain after excluding purchases.
        fallback_ranks = baskets.selectExpr(
            "basket_id", f"explode(sequence(1L, size(variants) + {top_k})) AS place"
        )
        fallbacks = salted_join(
            fallback_ranks, popularity, ["place"], spread_by="basket_id"
        )
        singleton_chunk_sql = (
            "array(named_struct('variant_id', {}, 'place', {}, 'affinity', 0L))".format
        )
        candidates = (
            salted_join(owned, affinity_chunks, ["owned"], spread_by="basket_id")
            .select("basket_id", "pack")
            .union(
                fallbacks.selectExpr(
                    "basket_id", singleton_chunk_sql("variant_id", "place")
                )
            )
            .union(
                owned.selectExpr(
                    "basket_id", singleton_chunk_sql("owned", _PURCHASED_RANK)
                )
            )
            .repartition("basket_id")
            .selectExpr("basket_id", "inline(pack)")
            .groupBy("basket_id", "variant_id")
            .agg(F.sum("affinity").alias("affinity"), F.min("place").alias("place"))
            .where(col("place") != _PURCHASED_RANK)
        )
        rank_window = Window.partitionBy("basket_id").orderBy(desc("affinity"), "place")
        ranked = candidates.withColumn("pick_rank", F.row_number().over(rank_window))
        return ranked.where(col("pick_rank") <= top_k)


def backtest_recommendations(
    orders: DataFrame, lines: DataFrame, cutoff: datetime
) -> tuple[DataFrame, dict[str, int]]:
    """Fit on purchases before the cutoff and evaluate on later purchases.

    Returns the recommendations and the hit counts for the model and the popularity baseline.
    """
    is_past = col("processed_at") < lit(cutoff)
    purchases = materialize(
        lines.select("order_id", "variant_id")
        .distinct()
        .join(filter_buyer_orders(orders), "order_id")
        .select("user_id", "variant_id", is_past.alias("is_past"))
        .distinct()
    )
    baskets = materialize(build_baskets(purchases.where("is_past"), "user_id"))
    model = Recommender.fit(baskets)
    recommendations = materialize(model.recommend(baskets))

    baseline = model.most_bought().recommend(baskets)
    hits = (
        recommendations.withColumn("is_baseline", lit(False))
        .union(baseline.withColumn("is_baseline", lit(True)))
        .join(purchases.where("NOT is_past"), ["user_id", "variant_id"], "left_semi")
        .agg(
            count_if(~col("is_baseline")).alias("hits"),
            count_if("is_baseline").alias("most_bought_hits"),
        )
    )
    return recommendations, hits.first().asDict()


def _top_k_recommendations(
    baskets: pa.RecordBatch,
    variant_ids: np.ndarray,
    popularity_rank: np.ndarray,
    matrix: np.ndarray,
    top_k: int,
) -> pa.RecordBatch:
    owned_ids = baskets["variants"].flatten().to_numpy()
    basket_idx = np.repeat(
        np.arange(len(baskets)), baskets["variants"].value_lengths().to_numpy()
    )
    in_catalogue = np.isin(owned_ids, variant_ids)
    owned_mask = np.zeros((len(baskets), len(variant_ids)), bool)
    owned_mask[
        basket_idx[in_catalogue], np.searchsorted(variant_ids, owned_ids[in_catalogue])
    ] = True

    affinity = np.zeros(owned_mask.shape, np.int64)
    for variant_idx in np.flatnonzero(owned_mask.any(axis=0)):
        affinity[owned_mask[:, variant_idx]] += matrix[variant_idx]
    # Composite sort key: highest affinity first, then popularity, with purchased variants last.
    sort_key = np.where(
        owned_mask, len(variant_ids), popularity_rank - affinity * len(variant_ids)
    )
    top_indices = np.argsort(sort_key, axis=1)[:, :top_k]
    user_idx, rank_idx = np.nonzero(
        ~np.take_along_axis(owned_mask, top_indices, axis=1)
    )
    return pa.record_batch(
        {
            "basket_id": baskets["basket_id"].take(user_idx),
            "pick_rank": (rank_idx + 1).astype(np.int32),
            "variant_id": variant_ids[top_indices[user_idx, rank_idx]],
            "affinity": affinity[user_idx, top_indices[user_idx, rank_idx]],
        }
    )
