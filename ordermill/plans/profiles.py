"""Jobs that profile the order feed's contents and arrival patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import deliveries, estimates, profiling
from ordermill.operators import repeats
from ordermill.operators.dedup import keep_first_arrival
from ordermill.plans.workspace import create_empty_store
from ordermill.sources.dataset import Dataset


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's first 100 rows, row number 10, and the first multi-line order."""
    return profiling.preview(Dataset(spark, data_dir).feed()).select(
        "pick",
        "row_no",
        "file_id",
        "order_pos",
        "id",
        "user_id",
        "processed_at",
        "total_price",
    )


def mostly_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values per batch and field, to identify sparse fields to drop."""
    return profiling.null_profile(Dataset(spark, data_dir).feed())


def order_times_local_and_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed timestamp in UTC, with the buyer's local time and UTC offset."""
    return profiling.local_and_utc_times(Dataset(spark, data_dir).spread_feed())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables of cancellation times, and of days seen and units bought per user."""
    orders = keep_first_arrival(
        Dataset(spark, data_dir).valid_feed_orders(), "order_id"
    )
    return profiling.frequency_tables(orders)


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate order and line item ids that keep-first deduplication would drop."""
    return repeats.find_duplicate_ids(Dataset(spark, data_dir).valid_feed_orders())


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive copies of each order to distinguish updates from unchanged redeliveries."""
    return repeats.diff_consecutive_copies(Dataset(spark, data_dir).valid_feed_orders())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order arrival delays in days and the number of redelivered orders."""
    return deliveries.arrival_delay_by_batch(Dataset(spark, data_dir).spread_feed())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per batch and month, and estimate distinct buyers from the sketches alone."""
    sketches = estimates.build_buyer_sketches(
        Dataset(spark, data_dir).valid_feed_orders()
    )
    transaction = create_empty_store(spark).begin()
    transaction.append(estimates.BUYER_SKETCHES, sketches)
    return estimates.estimate_distinct_buyers(
        transaction.commit().read(estimates.BUYER_SKETCHES)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and variants that account for at least 1% of a batch."""
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).feed())
