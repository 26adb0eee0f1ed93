"""Streaming per-user statistics, maintained in Spark's state store.

Two streaming queries are chained. The first deduplicates orders. It cannot use ``dropDuplicates``,
which would keep an arbitrary record when an order appears twice in one micro-batch. The second is
a plain streaming aggregation over those orders and emits only the users that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.dedup import keep_first
from ordermill.operators.normalize import select_new_orders
from ordermill.operators.users import summarize_users
from ordermill.operators.validation import filter_valid_orders
from ordermill.schema import AMOUNT_TYPE, PROFILE_FIELDS, to_ddl
from ordermill.session import default_settings
from ordermill.sources.feed import validate_feed
from ordermill.storage.files import SharedPath
from ordermill.storage.store import Store, Transaction
from ordermill.storage.tables import USERS, Table
from ordermill.streaming.deliveries import (
    start,
    start_transactional_stream,
    watch_parquet,
)

# Changelog with the user's full row for every update. The highest version is current.
USER_CHANGES = Table("user_changes", {**USERS.columns, "version": "bigint"})

_COUNTED_COLUMNS = {
    "order_id": "bigint",
    "file_key": "bigint",
    "order_pos": "int",
    "user_id": "bigint",
    "processed_at": "timestamp",
    "total_price": AMOUNT_TYPE,
    **PROFILE_FIELDS,
}
# The state has a row for every user ever seen, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_distinct_orders(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the first query, which writes the feed's deduplicated orders to a directory."""
    folder = _distinct_orders_folder(store)

    def write_new_orders(batch_df: DataFrame, batch_id: int) -> None:
        target_path = folder / f"{batch_id:010d}"
        if target_path.exists():
            return
        reader = store.spark.read.schema(to_ddl(_COUNTED_COLUMNS))
        seen_orders = reader.option("recursiveFileLookup", True).parquet(str(folder))
        staging_path = target_path.draft()
        select_new_orders(batch_df, seen_orders).write.parquet(str(staging_path))
        staging_path.publish_as(target_path)

    valid_orders = filter_valid_orders(validate_feed(feed)).select(*_COUNTED_COLUMNS)
    return start(
        valid_orders.writeStream.foreachBatch(write_new_orders),
        store,
        "distinct_orders",
        every,
    )


def stream_user_changes(store: Store, every: str | None = None) -> StreamingQuery:
    """Start the second query, which aggregates the deduplicated orders into ``USER_CHANGES``."""

    def append_changes(transaction: Transaction, updated_users: DataFrame) -> None:
        version = lit(transaction.pending().version).cast("bigint")
        transaction.append(USER_CHANGES, updated_users.withColumn("version", version))

    orders = watch_parquet(
        store.spark, str(_distinct_orders_folder(store)), to_ddl(_COUNTED_COLUMNS)
    )
    with default_settings(store.spark, _STATE_SETTINGS):
        return start_transactional_stream(
            store, "user_changes", summarize_users(orders), append_changes, every
        )


def get_latest_user_stats(store: Store) -> DataFrame:
    """Return the latest row for each user in ``USER_CHANGES``."""
    return keep_first(store.read(USER_CHANGES), ["user_id"], [desc("version")]).drop(
        "version"
    )


def _distinct_orders_folder(store: Store) -> SharedPath:
    return (store.root / "distinct_orders").ensure_folder()
