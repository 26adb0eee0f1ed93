"""Predict each buyer's repeat purchase probability."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    timestamp_seconds,
    unix_seconds,
    when,
)

from ordermill.analytics.buyers import filter_buyer_orders
from ordermill.functions.times import SECONDS_PER_DAY, whole_periods_between
from ordermill.session import run_concurrently
from ordermill.storage.scratch import materialize

_FEATURES = ("prior_orders", "recent_orders", "recency_days", "tenure_days")


def score_buyers(
    orders: DataFrame, cutoff: datetime, horizon_days: int = 90
) -> DataFrame:
    """Estimate each existing buyer's probability of ordering within the horizon after the cutoff.

    Trains a logistic regression on features as of one horizon before the cutoff, labelled by
    whether the buyer ordered again within that horizon. Orders at or after the cutoff only populate
    ``ordered_again``, for evaluation.
    """
    features = materialize(_build_buyer_features(orders, cutoff, horizon_days))
    train_df = features.where("horizons_back = 1").withColumns(
        {
            "features": array_to_vector(array(*map(log1p, _FEATURES))),
            "label": _label_column(),
        }
    )
    scoring_df = features.where("horizons_back = 0")

    example_count, positive_count = train_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if 0 < positive_count < example_count:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(train_df)
        terms = (
            log1p(name) * float(w) for name, w in zip(_FEATURES, model.coefficients)
        )
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # Fall back to the Laplace-smoothed base rate when the training set lacks either class.
        score = lit((positive_count + 1) / (example_count + 2))
    return scoring_df.select(
        "user_id", "prior_orders", "recency_days", "ordered_again", score.alias("score")
    )


def evaluate_scores(scores: DataFrame) -> dict[str, float]:
    """Return the ROC AUC of the model scores and of a recency-only baseline."""

    def compute_auc(prediction: Column) -> float:
        predictions = scores.select(
            prediction.cast("double").alias("rank"), _label_column().alias("label")
        )
        return BinaryClassificationEvaluator(
            rawPredictionCol="rank", numBins=0
        ).evaluate(predictions)

    model_auc, recency_auc = run_concurrently(
        scores.sparkSession,
        lambda: compute_auc(col("score")),
        lambda: compute_auc(-col("recency_days")),
    )
    return {"area_under_roc": model_auc, "recency_area_under_roc": recency_auc}


def _build_buyer_features(
    orders: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Compute buyer features and labels as of the cutoff and one horizon earlier, in one pass."""
    horizon_seconds = horizon_days * SECONDS_PER_DAY
    as_of = timestamp_seconds(
        unix_seconds(lit(cutoff)) - col("horizons_back") * horizon_seconds
    )
    period = whole_periods_between(as_of, "processed_at", horizon_seconds)
    age_days = when(
        period < 0, whole_periods_between("processed_at", as_of, SECONDS_PER_DAY)
    )
    return (
        filter_buyer_orders(orders)
        .withColumn("horizons_back", explode(lit([0, 1])))
        .groupBy("user_id", "horizons_back")
        .agg(
            count_if(period < 0).alias("prior_orders"),
            count_if(period == -1).alias("recent_orders"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            bool_or(period == 0).alias("ordered_again"),
        )
        .where("prior_orders > 0")
    )


def _label_column() -> Column:
    return col("ordered_again").cast("double")
