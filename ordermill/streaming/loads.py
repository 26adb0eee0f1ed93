"""Incrementally load a store from a stream of feed rows, archives or individual files."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.file_names import file_month
from ordermill.functions.money import sum_amounts
from ordermill.loading.archives import check_archives
from ordermill.loading.incremental import write_load
from ordermill.operators.normalize import select_table_columns
from ordermill.operators.validation import filter_valid_orders
from ordermill.schema import PROFILE_FIELDS, TOTAL_TYPE
from ordermill.session import run_concurrently
from ordermill.sources.documents import validate_documents, parse_json_documents
from ordermill.sources.feed import validate_feed
from ordermill.sources.files import (
    DeliveredFiles,
    files_from_micro_batch,
    watch_folder,
    add_small_files,
)
from ordermill.storage.scratch import cached, materialize
from ordermill.storage.store import Store, Transaction
from ordermill.storage.tables import ORDERS, Table
from ordermill.streaming.deliveries import start_transactional_stream

# One row per received file, regardless of its processing outcome.
INTAKE_LOG = Table(
    "intake_log",
    {
        "file_id": "bigint",
        "origin": "string",
        "status": "string",
        "order_month": "string",
        "order_count": "bigint",
        "valid_count": "bigint",
        "valid_spend": TOTAL_TYPE,
    },
)
# Every valid order record received, typed but not deduplicated or normalized.
INTAKE_ORDERS = Table(
    "intake_orders",
    {
        **ORDERS.columns,
        "order_pos": "int",
        **PROFILE_FIELDS,
        "line_items": (
            "array<struct<id:bigint,variant_id:bigint,product_id:bigint,quantity:bigint,"
            "extra:string>>"
        ),
    },
    key=ORDERS.key,
    by_month=True,
)
# Tracks the zero-byte files already reported, since the stream's checkpoint doesn't record them.
_EMPTY_FILES = Table(
    "empty_files",
    {
        "file_id": "bigint",
        "origin": "string",
        "name": "string",
        "size_bytes": "bigint",
        "content": "binary",
    },
)


def stream_feed_load(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Run the incremental load on each micro-batch of a streaming feed."""

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> dict:
        with cached(validate_feed(batch_df)) as validated_df:
            return asdict(write_load(transaction, validated_df))

    return start_transactional_stream(store, "feed_load", feed, load_batch, every)


def stream_archives(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Run the incremental load on archives as they arrive in ``folder``."""

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> dict:
        with cached(
            check_archives(_new_files(transaction, batch_df, folder))
        ) as validated_df:
            return asdict(write_load(transaction, validated_df))

    return start_transactional_stream(
        store, "archive_load", watch_folder(store.spark, folder), load_batch, every
    )


def stream_file_intake(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each new file in ``folder`` exactly once, logging it and storing its valid orders."""

    def ingest_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        documents = parse_json_documents(_new_files(transaction, batch_df, folder))
        with cached(validate_documents(documents)) as validated_df:
            orders = select_table_columns(
                INTAKE_ORDERS, filter_valid_orders(validated_df)
            )
            run_concurrently(
                store.spark,
                lambda: transaction.append(INTAKE_LOG, build_intake_log(validated_df)),
                lambda: transaction.append(INTAKE_ORDERS, orders),
            )

    return start_transactional_stream(
        store, "file_intake", watch_folder(store.spark, folder), ingest_batch, every
    )


def build_intake_log(validated_df: DataFrame) -> DataFrame:
    """Return each file's status and order count, plus the count and spend of its valid orders."""
    status = col("file_status").alias("status")
    month = file_month("source_file").alias("order_month")
    return validated_df.groupBy("file_id", "origin", status, month).agg(
        count("order_pos").alias("order_count"),
        count_if("is_valid").alias("valid_count"),
        sum_amounts(when(col("is_valid"), col("total_price"))).alias("valid_spend"),
    )


def _new_files(
    transaction: Transaction, batch_df: DataFrame, folder: str
) -> DeliveredFiles:
    """Return a micro-batch's files, plus any empty files in ``folder`` not previously reported."""
    files, empty_files = files_from_micro_batch(batch_df, folder)
    new_empty_files = materialize(
        empty_files.join(transaction.base.read(_EMPTY_FILES), "origin", "left_anti")
    )
    if new_empty_files.isEmpty():
        return files
    return add_small_files(files, transaction.append(_EMPTY_FILES, new_empty_files))
