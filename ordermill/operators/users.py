"""Aggregate per-user statistics and merge them into the stored user table.

Guest orders, whose ``user_id`` is null, are grouped as one user. All aggregates use partial
aggregation before the shuffle, so a user with a large share of the orders does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    negative,
    struct,
    unix_micros,
)

from ordermill.functions.line_items import unit_count
from ordermill.functions.money import sum_amounts
from ordermill.functions.times import inclusive_day_span
from ordermill.schema import PROFILE_FIELDS, TOTAL_TYPE, quote_name
from ordermill.storage.tables import USERS


def latest_order_values(*columns: str) -> Column:
    """Aggregate to a struct of the latest processed order's columns, breaking ties by first arrival."""
    sort_key = struct(negative(unix_micros("processed_at")), "file_key", "order_pos")
    return min_by(struct(*columns), sort_key)


def summarize_users(orders: DataFrame) -> DataFrame:
    """Aggregate deduplicated orders into user table rows. Supports streaming DataFrames."""
    totals = orders.groupBy("user_id").agg(
        latest_order_values(*PROFILE_FIELDS).alias("profile"),
        count("*").alias("total_orders"),
        sum_amounts("total_price").alias("total_spend"),
        *_order_time_bounds(),
    )
    return _with_profile_unpacked(totals)


def summarize_user_items(orders: DataFrame) -> DataFrame:
    """Return each user's first received profile with their order, line item and unit totals."""
    first_profile = min_by(struct(*PROFILE_FIELDS), struct("file_key", "order_pos"))
    totals = (
        orders.withColumn("units", unit_count(col("line_items")))
        .groupBy("user_id")
        .agg(
            first_profile.alias("profile"),
            count("*").alias("total_orders"),
            F.sum("line_item_total").alias("total_line_items"),
            F.sum("units").alias("total_items"),
            *_order_time_bounds(),
        )
    )
    return _with_profile_unpacked(totals)


def with_total_days(users: DataFrame) -> DataFrame:
    """Add or recompute ``total_days`` from the first and last order timestamps."""
    return users.withColumn(
        "total_days", inclusive_day_span("min_processed_at", "max_processed_at")
    )


def split_new_and_existing_users(
    incoming: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split incoming user rows into (new users, existing users)."""
    existing_ids = existing.selectExpr("user_id AS stored_user_id")
    join_condition = expr("user_id <=> stored_user_id")
    return (
        incoming.join(existing_ids, join_condition, "left_anti"),
        incoming.join(existing_ids, join_condition, "left_semi"),
    )


def merge_users(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming user statistics into the existing user table.

    Totals are summed and the order time range is extended. The profile is replaced as a whole, and
    only by a strictly later order, so late-arriving data never overwrites newer contact details.
    Columns present only in the existing table are preserved.
    """
    joined = existing.alias("old").join(
        incoming.alias("new"), expr("old.user_id <=> new.user_id"), "full"
    )
    is_newer = "coalesce(new.max_processed_at > old.max_processed_at, new.max_processed_at IS NOT NULL)"
    extra_columns = [name for name in existing.columns if name not in USERS.columns]
    merged = joined.selectExpr(
        "coalesce(old.user_id, new.user_id) AS user_id",
        *(
            f"IF({is_newer}, new.{name}, old.{name}) AS {name}"
            for name in PROFILE_FIELDS
        ),
        "coalesce(old.total_orders, 0) + coalesce(new.total_orders, 0) AS total_orders",
        f"CAST(coalesce(old.total_spend, 0) + coalesce(new.total_spend, 0) AS {TOTAL_TYPE})"
        " AS total_spend",
        "least(old.min_processed_at, new.min_processed_at) AS min_processed_at",
        "greatest(old.max_processed_at, new.max_processed_at) AS max_processed_at",
        "new.total_days",
        *(f"old.{quote_name(name)}" for name in extra_columns),
    )
    return with_total_days(merged)


def with_merge_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an ``action`` column marking each user as inserted, updated or kept since ``before``."""
    previous = before.selectExpr(
        "user_id AS earlier_id", "total_orders AS earlier_orders"
    )
    return after.join(previous, expr("user_id <=> earlier_id"), "left").selectExpr(
        *map(quote_name, after.columns),
        """CASE WHEN earlier_orders IS NULL THEN 'inserted'
                WHEN earlier_orders = total_orders THEN 'kept'
                ELSE 'updated' END AS action""",
    )


def _order_time_bounds() -> list[Column]:
    return [
        F.min("processed_at").alias("min_processed_at"),
        F.max("processed_at").alias("max_processed_at"),
    ]


def _with_profile_unpacked(totals: DataFrame) -> DataFrame:
    columns = ["profile.*" if name == "profile" else name for name in totals.columns]
    return with_total_days(totals.selectExpr(*columns))
