"""Segment users by order count and spend with k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, floor, greatest, lit, log1p

from ordermill.session import run_concurrently
from ordermill.storage.scratch import materialize

_FEATURES = {"log_orders": "total_orders", "log_spend": "total_spend"}
_CELLS_PER_STDDEV = 100
_SEEDS = (1, 2, 3)


def fit_segments(users: DataFrame, max_segments: int = 5) -> PipelineModel:
    """Fit up to ``max_segments`` clusters. Save the model to assign new users to the same segments.

    Users are first binned into a fine grid. K-means then runs on the weighted grid cells, whose
    count grows very slowly with the user count. The lowest-cost model of several seeds is returned.
    """
    spark = users.sparkSession
    features = _with_features(users)
    if features.isEmpty():
        features = spark.sql("SELECT 0D, 0D").toDF(*_FEATURES)
    scaling_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(features)

    scaled_cols = [vector_to_array(col("features"))[i] for i in range(len(_FEATURES))]
    cells = materialize(
        scaling_model.transform(features)
        .groupBy(*(floor(column * _CELLS_PER_STDDEV) for column in scaled_cols))
        .agg(array(*map(avg, scaled_cols)).alias("centre"), count("*").alias("users"))
        .select(array_to_vector(col("centre")).alias("features"), "users")
    )
    if cells.count() < 2:
        # MLlib's k-means fails on a single point, so add a zero-weight dummy point.
        cells = cells.union(cells.select(array_to_vector(lit([1.0, 1.0])), lit(0)))

    k_means = partial(
        KMeans, k=max_segments, weightCol="users", predictionCol="segment", tol=2e-3
    )
    fit_jobs = [partial(k_means(seed=seed, maxIter=60).fit, cells) for seed in _SEEDS]
    best_model = min(
        run_concurrently(spark, *fit_jobs), key=lambda model: model.summary.trainingCost
    )
    return PipelineModel([*scaling_model.stages, best_model])


def assign_segments(users: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each user's features and predicted ``segment``."""
    return model.transform(_with_features(users)).select(
        "user_id", *_FEATURES, "segment"
    )


def _with_features(users: DataFrame) -> DataFrame:
    log_features = [
        log1p(greatest(col(source_col).cast("double"), lit(0.0))).alias(name)
        for name, source_col in _FEATURES.items()
    ]
    return users.select("user_id", *log_features)
