"""FTRL fits its training data, independently of partitioning and batch size."""

from __future__ import annotations

import numpy as np

from ordermill.llm.ftrl import FtrlOptimizer
from ordermill.session import default_settings

SCHEMA = "label int, turn long, features array<int>, values array<float>"
EXAMPLES = [(n % 2, n * 37 % 101, [n % 2, 2 + n % 5], [1.0, 0.5]) for n in range(100)]


def test_weights_are_independent_of_partitioning_and_batch_size(spark):
    examples_df = spark.createDataFrame(EXAMPLES, SCHEMA)
    optimizer = FtrlOptimizer(epochs=2)
    weights = optimizer.fit(examples_df.coalesce(1), n_features=8, n_classes=2)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[7].any()
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert np.array_equal(optimizer.fit(examples_df.repartition(5), 8, 2), weights)


def test_empty_training_set_yields_zero_weights(spark):
    assert (
        not FtrlOptimizer(epochs=1).fit(spark.createDataFrame([], SCHEMA), 8, 2).any()
    )
