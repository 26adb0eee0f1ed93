"""Reports on the contents, latency and completeness of source deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    struct,
    when,
)

from ordermill.functions.file_names import file_date, monthly_table_name
from ordermill.functions.money import sum_amounts
from ordermill.functions.times import month_label, to_local_time, utc_date
from ordermill.operators.calendar import build_date_spine
from ordermill.operators.ordered import OrderedGroups
from ordermill.operators.validation import FileStatus, filter_valid_orders
from ordermill.sources.documents import summarize_files
from ordermill.sources.feed import validate_feed
from ordermill.storage.scratch import materialize


def list_archive_members(documents: DataFrame) -> DataFrame:
    """List every archive member with its status and target table."""
    return (
        summarize_files(documents)
        .where("member_pos IS NOT NULL")
        .select(
            col("file_id").alias("archive_id"),
            "member_pos",
            col("source_file").alias("member_name"),
            "size_bytes",
            col("file_status").alias("status"),
            monthly_table_name("order_month").alias("table_name"),
            "order_count",
        )
    )


def find_consecutive_month_runs(documents: DataFrame) -> DataFrame:
    """Find runs of consecutive order files with the same target month within each archive.

    A month that reappears after a different month starts a new run.
    """
    files = (
        summarize_files(documents)
        .where(col("file_status") == FileStatus.ORDERS)
        .select("file_key.delivery", "member_pos", "order_month", "order_count")
    )
    archives = OrderedGroups.of(files, by=["delivery"], order=["member_pos"])
    return (
        archives.with_run_number("run_no", "order_month")
        .rows.groupBy("delivery", "run_no", "order_month")
        .agg(count("*").alias("file_count"), F.sum("order_count").alias("order_count"))
        .select(
            col("delivery.file_id").alias("archive_id"),
            col("run_no").cast("int"),
            monthly_table_name("order_month").alias("table_name"),
            "file_count",
            "order_count",
        )
    )


def coverage_by_day(documents: DataFrame, downloads: DataFrame) -> DataFrame:
    """Classify each calendar day's file as missing, unreadable, empty or covered.

    ``downloads`` maps each ``archive_id`` to its ``fetched_at`` timestamp.
    """
    count_columns = ("file_count", "readable_count", "order_count")
    daily_counts = materialize(
        summarize_files(documents)
        .where("file_date IS NOT NULL")
        .groupBy(col("file_id").alias("archive_id"), "file_date")
        .agg(
            count("*").alias("file_count"),
            count("order_count").alias("readable_count"),
            F.sum("order_count").alias("order_count"),
        )
        .join(downloads.select("archive_id", "fetched_at"), "archive_id", "left")
        .groupBy("file_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            expr(
                "min(fetched_at) FILTER (WHERE readable_count > 0) AS first_fetched_at"
            ),
        )
    )
    return (
        build_date_spine(daily_counts, "file_date")
        .join(daily_counts, "file_date", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "file_date",
            *count_columns,
            """CASE WHEN file_count = 0 THEN 'missing'
                    WHEN readable_count = 0 THEN 'unreadable'
                    WHEN order_count = 0 THEN 'empty'
                    ELSE 'covered' END AS status""",
            "first_fetched_at",
        )
    )


def arrival_delay_by_batch(feed: DataFrame) -> DataFrame:
    """Count first arrivals and duplicates by batch and days since the buyer's local order date."""
    local_date = to_local_time(col("processed_at")).cast("date")
    with_delay = feed.withColumn(
        "days_late", datediff(file_date("source_file"), local_date)
    )
    is_month_mismatch = month_label(utc_date("processed_at")) != col("order_month")
    arrival = struct(
        "file_key", "order_pos", "total_price", is_month_mismatch.alias("is_misfiled")
    )
    # Pre-aggregate by order, batch and delay so heavily duplicated ids don't skew the window below.
    per_order = (
        filter_valid_orders(validate_feed(with_delay))
        .groupBy("order_id", "batch_no", "days_late")
        .agg(count("*").alias("copies"), F.min(arrival).alias("earliest"))
    )
    is_first = col("earliest") == F.min("earliest").over(Window.partitionBy("order_id"))
    return (
        per_order.withColumn("first", when(is_first, col("earliest")))
        .groupBy("batch_no", "days_late")
        .agg(
            count("first").alias("first_copies"),
            (F.sum("copies") - count("first")).alias("repeat_copies"),
            sum_amounts("first.total_price").alias("first_spend"),
            count_if("first.is_misfiled").alias("other_month"),
        )
    )


def list_validation_errors(quarantine: DataFrame) -> DataFrame:
    """Return one row per validation error in each quarantined order, for the sender to fix."""
    return (
        quarantine.where("order_pos IS NOT NULL")
        .select("*", inline("faults"))
        .select("file_id", "order_pos", "field", "order_id", "problem", "raw_value")
    )
