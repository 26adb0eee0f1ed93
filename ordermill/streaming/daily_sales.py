"""Streaming daily sales aggregates. A late-arriving order updates the day it was placed on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.line_items import unit_count
from ordermill.functions.money import sum_amounts
from ordermill.functions.times import utc_date
from ordermill.operators.joins import prune_by_key_ranges
from ordermill.operators.normalize import select_table_columns, select_new_orders
from ordermill.operators.validation import filter_valid_orders
from ordermill.schema import AMOUNT_TYPE, TOTAL_TYPE
from ordermill.sources.feed import validate_feed
from ordermill.storage.store import Store, Transaction
from ordermill.storage.tables import Table
from ordermill.streaming.deliveries import start_transactional_stream

DAILY_SALES = Table(
    "daily_sales",
    {
        "order_date": "date",
        "order_count": "bigint",
        "revenue": TOTAL_TYPE,
        "cancelled_count": "bigint",
        "buyers": "bigint",
        "units": "bigint",
    },
    key="order_date",
)
# Each order's contribution to its day, used to avoid double-counting orders and daily buyers.
# Partitioned by the month of order_date, so buyer lookups scan only the months in the micro-batch.
_COUNTED_SALES = Table(
    "counted_sales",
    {
        "order_id": "bigint",
        "order_date": "date",
        "order_month": "string",
        "user_id": "bigint",
        "total_price": AMOUNT_TYPE,
        "is_cancelled": "boolean",
        "units": "bigint",
    },
    key="order_id",
    by_month=True,
)


def stream_sales_by_day(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``DAILY_SALES`` after each micro-batch of a streaming feed."""
    copies = filter_valid_orders(validate_feed(feed)).select(
        *("order_id", "file_key", "order_pos", "user_id", "total_price"),
        utc_date("processed_at").alias("order_date"),
        isnotnull("cancelled_at").alias("is_cancelled"),
        unit_count(col("line_items")).alias("units"),
    )
    return start_transactional_stream(store, "daily_sales", copies, _add_sales, every)


def _add_sales(transaction: Transaction, copies: DataFrame) -> None:
    """Merge a micro-batch's new orders into the totals for their UTC dates."""
    counted_sales = transaction.base.read(_COUNTED_SALES)
    month = date_format("order_date", "yyyy_MM")
    new_sales = select_new_orders(copies, counted_sales).withColumn(
        "order_month", month
    )
    new_sales = transaction.append(
        _COUNTED_SALES, select_table_columns(_COUNTED_SALES, new_sales)
    )
    affected_months = (
        transaction.pending().added_since(transaction.base).months(_COUNTED_SALES)
    )
    if not affected_months:
        return
    prior_sales = transaction.base.read(_COUNTED_SALES, affected_months)
    counted_buyers = _buyer_days(prune_by_key_ranges(prior_sales, new_sales, "user_id"))

    order_metrics = new_sales.selectExpr(
        "order_date",
        "1 AS order_count",
        "total_price AS revenue",
        "CAST(is_cancelled AS int) AS cancelled_count",
        "units",
    )
    new_buyers = (
        _buyer_days(new_sales)
        .join(counted_buyers, ["order_date", "user_id"], "left_anti")
        .selectExpr("order_date", "1 AS buyers")
    )
    daily_totals = (
        transaction.base.read(DAILY_SALES)
        .unionByName(order_metrics, allowMissingColumns=True)
        .unionByName(new_buyers, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_amounts("revenue").alias("revenue"),
            F.sum("cancelled_count").alias("cancelled_count"),
            coalesce(F.sum("buyers"), lit(0)).alias("buyers"),
            F.sum("units").alias("units"),
        )
    )
    transaction.replace(DAILY_SALES, daily_totals)


def _buyer_days(sales: DataFrame) -> DataFrame:
    return sales.where("user_id IS NOT NULL").select("order_date", "user_id").distinct()
