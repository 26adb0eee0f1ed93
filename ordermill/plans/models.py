"""Jobs that train models on the stored tables. Predictive jobs also report evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import demand, recommendations, repeat_buyers, segments
from ordermill.plans.workspace import create_work_folder
from ordermill.sources.dataset import Dataset
from ordermill.storage.files import SharedPath
from ordermill.storage.tables import USERS

logger = logging.getLogger(__name__)

# By default, the last quarter of 2023 is held out. Weeks start on Monday.
HOLDOUT_START = datetime(2023, 10, 1, tzinfo=UTC)
FIRST_HOLDOUT_WEEK = datetime(2023, 10, 2, tzinfo=UTC)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-segment model on order count and spend; return each user's segment."""
    users = Dataset(spark, data_dir).stored(USERS)
    model = segments.fit_segments(users)
    path = f"{create_work_folder(spark, 'segments')}/model"
    model.save(path)
    logger.info("Saved the segment model to %s", path)
    return segments.assign_segments(users, model)


def repeat_buyer_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict each buyer's probability of ordering again within 90 days of the cutoff."""
    scores = repeat_buyers.score_buyers(Dataset(spark, data_dir).orders(), cutoff)
    _save_metrics(spark, "repeat-buyers", repeat_buyers.evaluate_scores(scores))
    return scores


def variant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend ten variants to each buyer, training on purchases before the cutoff."""
    data = Dataset(spark, data_dir)
    top_variants, metrics = recommendations.backtest_recommendations(
        data.orders(), data.lines(), cutoff
    )
    _save_metrics(spark, "recommendations", metrics)
    return top_variants


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_HOLDOUT_WEEK
) -> DataFrame:
    """Return forecast and actual line item counts per product for four weeks from the cutoff."""
    data = Dataset(spark, data_dir)
    forecast = demand.forecast_demand(data.orders(), data.lines(), cutoff)
    _save_metrics(spark, "demand", demand.evaluate_forecast(forecast))
    return forecast


def _save_metrics(
    spark: SparkSession, model_name: str, metrics: Mapping[str, float]
) -> None:
    path = SharedPath(spark, f"{create_work_folder(spark, model_name)}/accuracy.json")
    path.create_with_text(json.dumps(metrics))
    logger.info("Accuracy of %s, saved to %s: %s", model_name, path, metrics)
