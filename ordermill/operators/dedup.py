"""Deduplicate orders and line items.

All strategies rank duplicates by arrival position, so results are deterministic across
partitionings and retries. They also tolerate heavily skewed keys: Spark optimizes the
``row_number = 1`` filter into a window group limit before the shuffle, so each task shuffles at
most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number


def arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort orders or line items by arrival."""
    return ["file_key", *_position_columns(df)]


def deduplicate_across_files(df: DataFrame, key: str) -> DataFrame:
    """Keep the last record in the earliest file for each key.

    Loads use this rule so that a file can correct its own records but later files cannot.
    """
    return keep_first(df, [key], ["file_key", *map(desc, _position_columns(df))])


def deduplicate_within_files(df: DataFrame, key: str) -> DataFrame:
    """Keep the last record for each key within each file."""
    return keep_first(df, [key, "file_key"], [*map(desc, _position_columns(df))])


def keep_first_arrival(df: DataFrame, key: str) -> DataFrame:
    """Keep the first record for each key in arrival order."""
    return keep_first(df, [key], arrival_order_columns(df))


def keep_last_arrival(df: DataFrame, key: str) -> DataFrame:
    """Keep the last record for each key in arrival order."""
    return keep_first(df, [key], [*map(desc, arrival_order_columns(df))])


def deduplicate_stored(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stored table with no unique constraint, preferring the lowest ``file_id``."""
    return keep_first(df, [key], [asc_nulls_last("file_id")])


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key when sorted by ``order_by``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def _position_columns(df: DataFrame) -> list[str]:
    return ["order_pos", "line_pos"] if "line_pos" in df.columns else ["order_pos"]
