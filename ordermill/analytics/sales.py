"""Sales reports: daily metrics, order status breakdowns and best sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_micros,
    when,
)

from ordermill.functions.line_items import unit_count, variant_count
from ordermill.functions.money import sum_amounts
from ordermill.functions.text import tidy
from ordermill.functions.times import MICROS_PER_SECOND, utc_date
from ordermill.operators.calendar import build_date_spine
from ordermill.operators.ordered import OrderedGroups, group_sum, running_sum
from ordermill.storage.scratch import materialize

_REVENUE_WINDOW_DAYS = 7
_ACTIVE_BUYER_WINDOW_DAYS = 30


def daily_summary(orders: DataFrame) -> DataFrame:
    """Compute orders, revenue, buyers, new buyers, 7-day revenue and 30-day buyers per UTC day.

    A buyer is active from each order date until their next, for at most 30 days. These spans don't
    overlap, so they can be aggregated before being exploded over the window and counts stay exact.
    """
    buyer_days = (
        orders.where("processed_at IS NOT NULL")
        .groupBy("user_id", utc_date("processed_at").alias("order_date"))
        .agg(count("*").alias("orders"), sum_amounts("total_price").alias("spend"))
    )
    # With one row per user and day, even a hot key's partition is bounded by the number of days.
    user_window = Window.partitionBy("user_id").orderBy("order_date")
    days_to_next = datediff(lead("order_date").over(user_window), "order_date")
    spans = materialize(
        buyer_days.withColumn(
            "span", least(days_to_next, lit(_ACTIVE_BUYER_WINDOW_DAYS))
        )
        .withColumn(
            "newcomer", when(row_number().over(user_window) == 1, col("user_id"))
        )
        .groupBy("order_date", "span")
        .agg(
            F.sum("orders").alias("orders"),
            sum_amounts("spend").alias("spend"),
            count("user_id").alias("users"),
            count("newcomer").alias("newcomers"),
        )
    )

    def value_in_window(days: int | Column, metric: str) -> Column:
        return when(col("age") < days, col(metric)).otherwise(0)

    exploded = spans.withColumn(
        "age", explode(sequence(lit(0), lit(_ACTIVE_BUYER_WINDOW_DAYS - 1)))
    )
    return (
        build_date_spine(spans, "order_date")
        .join(
            exploded.withColumn("order_date", date_add("order_date", "age")),
            "order_date",
            "left",
        )
        .groupBy("order_date")
        .agg(
            F.sum(value_in_window(1, "orders")).alias("order_count"),
            sum_amounts(value_in_window(1, "spend")).alias("revenue"),
            F.sum(value_in_window(1, "users")).alias("buyers"),
            F.sum(value_in_window(1, "newcomers")).alias("new_buyers"),
            sum_amounts(value_in_window(_REVENUE_WINDOW_DAYS, "spend")).alias(
                "revenue_7d"
            ),
            F.sum(value_in_window(col("span"), "users")).alias("buyers_30d"),
        )
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Compute counts, revenue and median time to close by month, payment and fulfilment status.

    The median is exact. It is derived from a running count over the distinct durations, so no task
    has to hold all of a group's values.
    """
    status_columns = ["financial_status", "fulfillment_status"]
    group_keys = ["order_month", *status_columns]
    by_duration = (
        orders.withColumns(
            {name: coalesce(tidy(name), lit("none")) for name in status_columns}
        )
        .withColumn("micros", unix_micros("closed_at") - unix_micros("processed_at"))
        .groupBy(*group_keys, "micros")
        .agg(
            count("*").alias("order_count"),
            sum_amounts("total_price").alias("revenue"),
            count_if("confirmed").alias("confirmed_count"),
            count("cancelled_at").alias("cancelled_count"),
            count("closed_at").alias("closed_count"),
            count("micros").alias("timed"),
        )
    )
    ranked = OrderedGroups.of(
        by_duration, by=group_keys, order=["micros"]
    ).with_columns(timed_so_far=running_sum("timed"), all_timed=group_sum("timed"))
    lower_median = expr("min(micros) FILTER (WHERE 2 * timed_so_far >= all_timed)")
    upper_median = expr("min(micros) FILTER (WHERE 2 * timed_so_far > all_timed)")
    return ranked.rows.groupBy(*group_keys).agg(
        F.sum("order_count").alias("order_count"),
        sum_amounts("revenue").alias("revenue"),
        *(
            F.sum(n).alias(n)
            for n in ("confirmed_count", "cancelled_count", "closed_count")
        ),
        ((lower_median + upper_median) / (2 * MICROS_PER_SECOND)).alias(
            "median_close_seconds"
        ),
    )


def best_sellers(orders: DataFrame, lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top variants by units in uncancelled orders. Ties go to the lower id."""
    units_sold = (
        lines.where("variant_id IS NOT NULL")
        .groupBy("order_id", "variant_id")
        .agg(F.sum("quantity").alias("units"))
    )
    monthly = (
        units_sold.join(orders.where("cancelled_at IS NULL"), "order_id")
        .groupBy("order_month", "variant_id")
        .agg(
            coalesce(F.sum("units"), lit(0)).alias("units"),
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    rank_window = Window.partitionBy("order_month").orderBy(desc("units"), "variant_id")
    rank = row_number().over(rank_window).alias("sales_rank")
    ranked = monthly.select(
        "order_month", rank, "variant_id", "units", "order_count", "buyers"
    )
    return ranked.where(col("sales_rank") <= top_n)


def get_multi_line_orders(orders: DataFrame) -> DataFrame:
    """Return orders with at least two nested line items, with their unit and variant counts."""
    return orders.where("line_item_total > 1").select(
        "order_id",
        "user_id",
        "total_price",
        "line_item_total",
        unit_count(col("line_items")).alias("item_total"),
        variant_count(col("line_items")).alias("distinct_variants"),
    )
