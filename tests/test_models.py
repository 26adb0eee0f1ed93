"""Tests that compare models with their baselines on holdout data and check for data leakage."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from ordermill.models import demand, recommendations, repeat_buyers, segments
from ordermill.plans import models
from ordermill.sources.dataset import Dataset
from ordermill.storage.tables import USERS
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    read_table_records,
    collect_sorted_tuples,
)
from tests.support.made_up import create_table_df

CUTOFF = models.HOLDOUT_START.replace(tzinfo=None)


def _collect_purchases(data: Dataset) -> list[dict]:
    joined = data.lines().join(
        data.orders().where("processed_at IS NOT NULL"), "order_id"
    )
    return collect_records(
        joined.select("user_id", "variant_id", "product_id", "processed_at")
    )


def _compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_segments_have_low_within_cluster_variance(spark, shop_dir):
    result = models.user_segments(spark, shop_dir).toArrow()
    rows = collect_records(result)
    features = ("log_orders", "log_spend")
    expected = [
        {
            "user_id": user["user_id"],
            "log_orders": np.log1p(max(user["total_orders"], 0)),
            "log_spend": np.log1p(max(float(user["total_spend"]), 0)),
        }
        for user in read_table_records(shop_dir, "stored_users")
    ]
    assert_same_rows(result.drop_columns("segment"), expected)

    points = np.array([[row[name] for name in features] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.25 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_reloaded_model_assigns_same_segments_to_new_users(
    spark, awkward_dir, tmp_path
):
    users = Dataset(spark, awkward_dir).stored(USERS)
    model = segments.fit_segments(users)
    model.save(str(tmp_path / "model"))
    new_users = users.withColumn("user_id", col("user_id") + 1_000)
    assigned = segments.assign_segments(
        new_users, PipelineModel.load(str(tmp_path / "model"))
    )
    assert_same_rows(
        assigned.drop("user_id"),
        collect_records(segments.assign_segments(users, model)),
    )


@pytest.mark.parametrize("count", [1, 3])
def test_identical_users_form_one_segment(spark, count):
    users = [
        {"user_id": n, "total_orders": 2, "total_spend": Decimal(5)}
        for n in range(count)
    ]
    users = create_table_df(spark, "stored_users", users)
    assigned = segments.assign_segments(users, segments.fit_segments(users))
    ((segment, segment_size),) = collect_sorted_tuples(
        assigned.groupBy("segment").count()
    )
    assert segment in range(5) and segment_size == count


def test_buyer_scores_match_recency_baseline_auc_without_data_leakage(spark, shop_dir):
    orders = Dataset(spark, shop_dir).orders()
    scored = repeat_buyers.score_buyers(orders, models.HOLDOUT_START)
    _, _, recency, labels, scores = zip(*collect_sorted_tuples(scored))
    auc = _compute_roc_auc(scores, labels)
    recency_auc = 1 - _compute_roc_auc(recency, labels)
    assert auc >= recency_auc - 0.03
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.2
    assert repeat_buyers.evaluate_scores(scored) == pytest.approx(
        {"area_under_roc": auc, "recency_area_under_roc": recency_auc}
    )

    train_orders = orders.where(col("processed_at") < models.HOLDOUT_START)
    scored_without_holdout = repeat_buyers.score_buyers(
        train_orders, models.HOLDOUT_START
    )
    assert [
        row[-1] for row in collect_sorted_tuples(scored_without_holdout)
    ] == pytest.approx(scores, abs=1e-9)


def test_roc_auc_is_exact_for_many_distinct_scores(spark):
    scores = spark.range(9_000, numPartitions=1).selectExpr(
        "id / 9000 AS score", "-id AS recency_days", "id % 9 > 4 AS ordered_again"
    )
    positive_ranks = [rank for rank in range(9_000) if rank % 9 > 4]
    concordant_pairs = sum(rank - i for i, rank in enumerate(positive_ranks))
    auc = repeat_buyers.evaluate_scores(scores)["area_under_roc"]
    assert auc == pytest.approx(concordant_pairs / 4_000 / 5_000, abs=1e-9)


def test_scores_fall_back_to_default_with_insufficient_history(spark, shop_dir):
    recent_orders = (
        Dataset(spark, shop_dir).orders().where("processed_at >= '2023-09-01'")
    )
    scores = repeat_buyers.score_buyers(recent_orders, models.HOLDOUT_START)
    assert set(collect_sorted_tuples(scores, "score")) == {(0.5,)}


def test_forecast_beats_last_week_baseline_without_data_leakage(spark, shop_dir):
    data = Dataset(spark, shop_dir)
    cutoff = models.FIRST_HOLDOUT_WEEK
    forecast = demand.forecast_demand(data.orders(), data.lines(), cutoff)
    _, _, actual, last_week, predicted = np.array(collect_sorted_tuples(forecast)).T
    error = ((predicted - actual) ** 2).sum()
    last_week_error = ((last_week - actual) ** 2).sum()
    assert error < last_week_error
    assert demand.evaluate_forecast(forecast) == pytest.approx(
        {"squared_error": error, "last_week_squared_error": last_week_error}
    )

    train_orders = data.orders().where(col("processed_at") < cutoff)
    forecast_without_holdout = demand.forecast_demand(
        train_orders, data.lines(), cutoff
    )
    assert [
        row[-1] for row in collect_sorted_tuples(forecast_without_holdout)
    ] == pytest.approx(predicted, abs=1e-9)


def test_recommendations_beat_popularity_baseline(spark, shop_dir):
    data = Dataset(spark, shop_dir)
    train, holdout = set(), set()
    for line in _collect_purchases(data):
        if None not in (purchase := (line["user_id"], line["variant_id"])):
            (train if line["processed_at"] < CUTOFF else holdout).add(purchase)
    buyer_counts = Counter(variant for _, variant in train)
    best_sellers = sorted(
        buyer_counts, key=lambda variant: (-buyer_counts[variant], variant)
    )
    baseline_hits = sum(
        len(
            holdout.intersection(
                [(user, v) for v in best_sellers if (user, v) not in train][:10]
            )
        )
        for user in {user for user, _ in train}
    )

    recommended, metrics = recommendations.backtest_recommendations(
        data.orders(), data.lines(), models.HOLDOUT_START
    )
    hits = len(
        holdout.intersection(
            collect_sorted_tuples(recommended, "user_id", "variant_id")
        )
    )
    assert metrics == {"hits": hits, "most_bought_hits": baseline_hits}
    assert hits > baseline_hits
