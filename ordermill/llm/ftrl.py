"""Multinomial logistic regression on sparse features, trained with follow-the-regularised-leader.

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Each worker trains on its own shard and the states are averaged after each epoch, as in
McDonald et al., "Distributed Training Strategies for the Structured Perceptron" (2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from ordermill.llm.tables import low_footprint_conf

_TEMPERATURES = np.geomspace(0.02, 20, 300)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Distributed FTRL-Proximal optimizer.

    ``alpha`` and ``beta`` control the per-coordinate learning rate. ``l1`` and ``l2`` are the
    elastic net penalties.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3
    workers: int = 4

    def fit(self, examples: DataFrame, n_features: int, n_classes: int) -> np.ndarray:
        """Train the model and return weights of shape ``(n_features, n_classes)``.

        ``examples`` must have ``label``, ``features``, ``values`` and ``turn`` columns. ``turn`` is
        a pseudo-random integer that determines an example's shard and its order within the shard.
        """
        state = np.zeros((2, n_features, n_classes), np.float32)
        sharded_df = examples.withColumn("worker", pmod("turn", lit(self.workers)))
        for _ in range(self.epochs):
            state = self._epoch(sharded_df, state)
        return self._weights(*state)

    def _epoch(self, sharded_df: DataFrame, state: np.ndarray) -> np.ndarray:
        broadcast_state = sharded_df.sparkSession.sparkContext.broadcast(state)

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples = (example for batch in batches for example in zip(*batch.columns))
            for worker, shard in groupby(
                examples, key=lambda example: example[0].as_py()
            ):
                local_state = broadcast_state.value.copy()
                for _, label, features, values in shard:
                    rows = features.values.to_numpy()
                    inputs = values.values.to_numpy()
                    local_state[:, rows] = self._step(
                        *local_state[:, rows], inputs, label.as_py()
                    )
                delta = (local_state - broadcast_state.value).ravel()
                indices = np.flatnonzero(delta)
                yield pa.record_batch(
                    {"worker": [worker], "at": [indices], "by": [delta[indices]]}
                )

        # Sort in Spark, which can spill to disk, so a worker holds only one batch in memory.
        sorted_df = sharded_df.repartition("worker").sortWithinPartitions(
            "worker", "turn", "label"
        )
        sorted_df = sorted_df.select("worker", "label", "features", "values")
        schema = "worker long, at array<long>, by array<float>"
        with low_footprint_conf(sharded_df.sparkSession):
            updates = (
                sorted_df.mapInArrow(train_partition, schema)
                .toArrow()
                .sort_by("worker")
            )
        broadcast_state.destroy()
        averaged = state.flatten()
        for indices, delta in zip(updates["at"], updates["by"]):
            averaged[indices.values.to_numpy()] += delta.values.to_numpy() / len(
                updates
            )
        return averaged.reshape(state.shape)

    def _step(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self._weights(z, n)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = z.clip(-self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on a holdout set, or 1 if it is empty.

    As in Platt scaling, the labels are smoothed with one pseudo-example so that a perfectly
    classified set does not drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
