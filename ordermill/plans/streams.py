"""Jobs that backfill a stream from the dataset.

The data is replayed into a watched folder in several deliveries. For each one, the stream resumes
from its checkpoint, processes the new data and stops, as it would under a scheduler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.workspace import (
    create_empty_store,
    clone_store,
    create_work_folder,
)
from ordermill.sources.dataset import Dataset
from ordermill.sources.downloads import download_rows
from ordermill.sources.files import land, loose_file_rows
from ordermill.storage.tables import ORDERS, USERS
from ordermill.streaming import alerts, daily_sales, loads, user_stats
from ordermill.streaming.deliveries import replay, replay_feed, watch_feed


def stream_new_files(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Ingest each standalone file exactly once; return the intake log."""
    store = create_empty_store(spark)
    landing_dir = create_work_folder(spark, "inbox")
    for _ in replay(
        loose_file_rows(Dataset(spark, data_dir).files()),
        landing_dir,
        num_deliveries,
        land,
    ):
        loads.stream_file_intake(store, landing_dir)
    return store.read(loads.INTAKE_LOG).drop("origin")


def stream_archive_load(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Load incoming archives into an empty store; return the order table."""
    store = create_empty_store(spark)
    landing_dir = create_work_folder(spark, "inbox")
    for _ in replay(
        download_rows(Dataset(spark, data_dir).archives()),
        landing_dir,
        num_deliveries,
        land,
    ):
        loads.stream_archives(store, landing_dir)
    return store.read(ORDERS).selectExpr(
        *("order_id", "file_id AS archive_id", "order_month", "user_id"),
        *("processed_at", "total_price", "line_item_total"),
    )


def stream_daily_load(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Update all stored tables on every delivery of the feed; return the user table."""
    data = Dataset(spark, data_dir)
    store = clone_store(data)
    landing_dir = create_work_folder(spark, "inbox")
    for _ in replay_feed(data.spread_feed(), landing_dir, num_deliveries):
        loads.stream_feed_load(store, watch_feed(spark, landing_dir))
    return store.read(USERS).select(*USERS.columns)


def stream_user_stats(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Maintain the feed's per-user statistics as streaming state; return each user's latest row."""
    store = create_empty_store(spark)
    landing_dir = create_work_folder(spark, "inbox")
    for _ in replay_feed(
        Dataset(spark, data_dir).spread_feed(), landing_dir, num_deliveries
    ):
        user_stats.stream_distinct_orders(store, watch_feed(spark, landing_dir))
        user_stats.stream_user_changes(store)
    return user_stats.get_latest_user_stats(store)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Aggregate daily sales from the stream, including late orders; return the daily table."""
    store = create_empty_store(spark)
    landing_dir = create_work_folder(spark, "inbox")
    for _ in replay_feed(
        Dataset(spark, data_dir).spread_feed(), landing_dir, num_deliveries
    ):
        daily_sales.stream_sales_by_day(store, watch_feed(spark, landing_dir))
    return store.read(daily_sales.DAILY_SALES)


def stream_repeated_orders(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Alert on feed orders that duplicate a stored or previously seen order; return the alerts."""
    data = Dataset(spark, data_dir)
    store = create_empty_store(spark)
    landing_dir = create_work_folder(spark, "inbox")
    for _ in replay_feed(data.spread_feed(), landing_dir, num_deliveries):
        feed = watch_feed(spark, landing_dir)
        alerts.stream_repeat_alerts(store, feed, data.stored(ORDERS))
    return store.read(alerts.REPEAT_ALERTS)
