"""Read a folder of Parquet tables containing a shop's raw inputs and previously loaded data."""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ordermill.operators.dedup import deduplicate_stored
from ordermill.operators.normalize import deduplicate_valid_orders
from ordermill.operators.validation import filter_valid_orders
from ordermill.schema import to_ddl
from ordermill.sources.feed import FEED_COLUMNS, validate_feed, read_in_small_splits
from ordermill.sources.task_io import TaskFiles
from ordermill.storage.files import SharedPath
from ordermill.storage.tables import LINE_ITEMS, ORDERS, USERS, Table

_DELIVERY_SCHEMAS = {
    "order_feed": to_ddl(FEED_COLUMNS),
    "order_files": "file_id bigint, file_path string, landed_at timestamp, body string",
    "order_archives": (
        "archive_id bigint, url string, fetched_at timestamp, http_status int, zip_bytes binary"
    ),
}
MIN_ROWS_TO_REPARTITION = 50_000
MAX_TASK_ROWS = 400_000

STORED_NAMES = {
    ORDERS: "stored_orders",
    LINE_ITEMS: "stored_line_items",
    USERS: "stored_users",
}


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas to avoid schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def feed(self) -> DataFrame:
        """Read the raw order feed, with one row per order received, including duplicates."""
        return self._delivery("order_feed")

    def spread_feed(self) -> DataFrame:
        """Read the feed in small splits for jobs with expensive per-row processing.

        Each Parquet row group is read by a single task. The feed is repartitioned if its row groups
        are too large for one task, or if it is a single file with too few to keep the cores busy.
        """
        feed_df = read_in_small_splits(
            self.spark, lambda session: replace(self, spark=session).feed()
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        split_counts_df = (
            feed_df.select(spark_partition_id().alias("split")).groupBy("split").count()
        )
        max_rows, total_rows = split_counts_df.agg(
            F.max("count"), F.sum("count")
        ).first()
        if max_rows and max_rows > MAX_TASK_ROWS:
            return feed_df.repartition(
                max(parallelism, 3 * total_rows // MAX_TASK_ROWS),
                "file_id",
                "order_pos",
            )

        path = SharedPath(self.spark, self.path("order_feed"))
        if not path.is_file():
            return feed_df
        with TaskFiles().open(str(path)) as file:
            footer = pq.read_metadata(file)
        if (
            2 * footer.num_row_groups > parallelism
            or footer.num_rows < MIN_ROWS_TO_REPARTITION
        ):
            return feed_df
        return feed_df.repartition(parallelism, "file_id", "order_pos")

    def files(self) -> DataFrame:
        """Read the standalone files from the landing folder, one row per file."""
        return self._delivery("order_files")

    def archives(self) -> DataFrame:
        """Read ZIP archive downloads, one row per download, including failures."""
        return self._delivery("order_archives")

    def valid_feed_orders(self) -> DataFrame:
        """Return the feed's valid orders with typed columns, including duplicates."""
        return filter_valid_orders(validate_feed(self.spread_feed()))

    def kept_feed_orders(self) -> DataFrame:
        """Return the feed's valid orders, deduplicated as they would be during a load."""
        return deduplicate_valid_orders(validate_feed(self.spread_feed()))

    def stored(self, table: Table) -> DataFrame:
        """Read the previously loaded order, line item or user table, including duplicates."""
        return self.spark.read.schema(to_ddl(table.columns)).parquet(
            self.path(STORED_NAMES[table])
        )

    def orders(self) -> DataFrame:
        """Return the stored orders, deduplicated."""
        return deduplicate_stored(self.stored(ORDERS), ORDERS.key)

    def lines(self) -> DataFrame:
        """Return the stored line items, deduplicated."""
        return deduplicate_stored(self.stored(LINE_ITEMS), LINE_ITEMS.key)

    def key_column(self, table_name: str, column: str) -> DataFrame:
        """Read a table's key column. A missing table reads as empty; other errors propagate."""
        if not SharedPath(self.spark, self.path(table_name)).exists():
            return self.spark.range(0).toDF(column)
        return self.spark.read.parquet(self.path(table_name)).select(column)

    def _delivery(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(_DELIVERY_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )
