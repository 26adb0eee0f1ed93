"""Commit micro-batches (deliveries) to a store exactly once, and replay tables as micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordermill.schema import to_ddl
from ordermill.session import LISTING_TASKS_SETTING, default_settings, run_concurrently
from ordermill.sources.feed import FEED_COLUMNS, read_in_small_splits
from ordermill.sources.files import WATCH_OPTIONS
from ordermill.storage.files import SharedPath
from ordermill.storage.scratch import scratch_scope
from ordermill.storage.store import Store, Transaction

# Performs the writes for one micro-batch and optionally returns a report for the store's history.
DeliveryHandler = Callable[[Transaction, DataFrame], Mapping[str, Any] | None]


def watch_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order feed as a stream. Each batch is a Parquet directory moved in atomically."""
    return watch_parquet(spark, folder, to_ddl(FEED_COLUMNS))


def watch_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive under ``folder``."""

    def read_stream(session: SparkSession) -> DataFrame:
        return (
            session.readStream.schema(schema)
            .options(**WATCH_OPTIONS)
            .parquet(str(folder))
        )

    return read_in_small_splits(spark, read_stream)


def start_transactional_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: DeliveryHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in its own transaction.

    If ``every`` is a trigger interval such as ``"10 minutes"``, the query keeps running. Otherwise
    it processes the available data and returns when done. Reusing ``name`` resumes from the
    progress saved in the store.
    """
    process_batch = partial(take_delivery, store, name, handler)
    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        store,
        name,
        every,
    )


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the store, so the two cannot be mismatched."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = f"{store.root}/streams/{name}"
    # Spark would otherwise launch one task per new file just to look up its size.
    listing_tasks = str(store.spark.sparkContext.defaultParallelism)
    with default_settings(store.spark, {LISTING_TASKS_SETTING: listing_tasks}):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
        if not every:
            query.awaitTermination()
    return query


def take_delivery(
    store: Store, name: str, handler: DeliveryHandler, rows: DataFrame, delivery: int
) -> None:
    """Process a micro-batch idempotently, skipping it if it is already committed to the store.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID
    (``delivery``) is committed atomically with the data, so replays are reliably detected.
    """
    transaction = store.begin()
    if delivery <= transaction.base.progress.get(name, -1):
        # A stateful query only commits its state if the batch is consumed.
        rows.write.format("noop").mode("append").save()
        return
    with scratch_scope():
        report = handler(transaction, rows)
    transaction.mark_progress(name, delivery)
    transaction.commit(report and {"delivery": delivery, **report})


def replay(
    rows: DataFrame,
    folder: str,
    num_batches: int,
    write_batch: Callable[[DataFrame, str], None],
) -> Iterator[int]:
    """Backfill a watched directory from a table, yielding after each batch so the stream can run.

    Rows are split by ``file_id`` range into batches with roughly equal numbers of complete files.
    ``write_batch`` writes each to a hidden staging directory, which is then published atomically.
    """
    spark = rows.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches)]
    file_ids = rows.select("file_id").distinct()
    boundaries = (
        file_ids.agg(percentile_approx("file_id", quantiles)).first()[0]
        if quantiles
        else None
    )

    staging_paths, write_tasks = {}, []
    for batch_index, (lower, upper) in enumerate(
        pairwise([None, *(boundaries or []), None])
    ):
        batch_df = rows if lower is None else rows.where(col("file_id") > lower)
        batch_df = (
            batch_df if upper is None else batch_df.where(col("file_id") <= upper)
        )
        target_path = SharedPath(spark, f"{folder}/{batch_index:06d}")
        staging_paths[target_path] = target_path.draft()
        write_tasks.append(
            partial(write_batch, batch_df, str(staging_paths[target_path]))
        )
    run_concurrently(spark, *write_tasks)
    for batch_index, (target_path, staging_path) in enumerate(staging_paths.items()):
        staging_path.publish_as(target_path)
        yield batch_index


def replay_feed(feed: DataFrame, folder: str, num_batches: int) -> Iterator[int]:
    """Replay the feed as Parquet batches for :func:`watch_feed`; see :func:`replay`."""
    return replay(
        feed, folder, num_batches, lambda rows, path: rows.write.parquet(path)
    )
