"""Helpers for reading corpus tables and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ordermill.session import default_settings
from ordermill.storage.scratch import materialize, create_scratch_folder, scratch_scope

MAX_BROADCAST_ROWS = 250_000

_KEYS_PER_ROW = 16
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each write and use small Arrow batches."""
    return default_settings(spark, _LOW_FOOTPRINT_CONF)


def written(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and read it back."""
    with low_footprint_conf(df.sparkSession):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = f"{create_scratch_folder(spark, 'result')}/rows"
    with scratch_scope(), low_footprint_conf(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has few enough rows."""
    return broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Count the rows of a narrow, materialized DataFrame to check whether it can be broadcast.

    The limit is higher for a single 64-bit key column, which needs much less memory per row.
    """
    is_single_bigint = [sql_type for _, sql_type in df.dtypes] == ["bigint"]
    return df.count() <= MAX_BROADCAST_ROWS * (_KEYS_PER_ROW if is_single_bigint else 1)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
