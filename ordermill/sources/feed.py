"""Read and validate the order feed: exports already unpacked to one row of raw values per order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.operators.validation import FileStatus, validate_orders
from ordermill.schema import LINE_FIELDS, RAW_ORDER_FIELDS, to_ddl
from ordermill.session import read_in_splits

FEED_FIELDS = {
    **RAW_ORDER_FIELDS,
    "extra": "string",
    "line_items": f"array<struct<{to_ddl(LINE_FIELDS)}>>",
}
FEED_COLUMNS = {
    "file_id": "bigint",
    "order_pos": "int",
    "batch_no": "int",
    "source_file": "string",
    **FEED_FIELDS,
}
# Once validated and cached, orders are about ten times their Parquet size.
SPLIT_BYTES = 8 << 20

_FILES_PER_SPLIT = 8


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Create a batch or streaming scan of Parquet orders with a bounded input size per task."""
    return read_in_splits(spark, read_fn, SPLIT_BYTES, _FILES_PER_SPLIT)


def validate_feed(feed_df: DataFrame) -> DataFrame:
    """Validate the feed's orders. ``file_id`` increases in arrival order, even across batches."""
    raw_df = feed_df.selectExpr(
        "*",
        "file_id AS file_key",
        "CAST(NULL AS string) AS origin",
        "CAST(NULL AS int) AS member_pos",
        f"'{FileStatus.ORDERS}' AS file_status",
        "CAST(array() AS array<string>) AS mistyped",
        f"struct({', '.join(FEED_COLUMNS)}) AS record",
    )
    return validate_orders(raw_df)


def batch_numbers(feed_df: DataFrame) -> list[int]:
    """Return the feed's distinct batch numbers, sorted. Each batch is loaded separately."""
    return sorted(
        row.batch_no for row in feed_df.select("batch_no").distinct().collect()
    )


def split_off_last_batch(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (earlier batches, latest batch)."""
    is_last_batch = col("batch_no") == feed_df.agg(F.max("batch_no")).first()[0]
    return feed_df.where(~is_last_batch), feed_df.where(is_last_batch)
