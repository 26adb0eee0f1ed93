"""Jobs that audit, repair and compact the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ordermill.analytics import audits
from ordermill.loading import maintenance
from ordermill.plans.workspace import clone_store
from ordermill.schema import TOTAL_TYPE
from ordermill.sources.dataset import STORED_NAMES, Dataset
from ordermill.storage.tables import LINE_ITEMS, ORDERS, USER_STAGING, USERS


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate orders and line items; return control totals before and after."""
    store = clone_store(Dataset(spark, data_dir))
    before = audits.control_totals(store.snapshot().read, [ORDERS, LINE_ITEMS])
    after = audits.control_totals(maintenance.compact(store).read, [ORDERS, LINE_ITEMS])
    return (
        before.where("row_count > 0")
        .alias("old")
        .join(after.alias("new"), "table_name", "left")
        .selectExpr(
            "table_name",
            "old.row_count AS rows_before",
            "coalesce(new.row_count, 0) AS rows_after",
            "old.control_total AS total_before",
            f"CAST(coalesce(new.control_total, 0) AS {TOTAL_TYPE}) AS total_after",
        )
    )


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored orders by update time; return the table with merge actions."""
    data = Dataset(spark, data_dir)
    store = clone_store(data)
    maintenance.compact(store, [ORDERS])
    changes = maintenance.upsert_orders(store, data.valid_feed_orders())
    return (
        store.read(ORDERS)
        .join(changes, "order_id", "left")
        .selectExpr(
            *(
                "order_id",
                "coalesce(action, 'kept') AS action",
                "order_month",
                "user_id",
            ),
            *(
                "total_price",
                "updated_at",
                "closed_at",
                "cancelled_at",
                "financial_status",
            ),
        )
    )


def refresh_total_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ``total_days`` for each stored user; return the rewritten table."""
    return maintenance.recompute_total_days(clone_store(Dataset(spark, data_dir))).read(
        USERS
    )


def repair_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored users' totals from the stored orders; return the repairs made."""
    return maintenance.repair_users(clone_store(Dataset(spark, data_dir)))


def stored_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each distinct key that a load checks against. Missing tables yield no keys."""
    data = Dataset(spark, data_dir)
    key_columns = [
        *((name, table.key) for table, name in STORED_NAMES.items()),
        (STORED_NAMES[LINE_ITEMS], ORDERS.key),
        (USER_STAGING.name, USER_STAGING.key),
    ]
    key_dfs = [
        data.key_column(name, column).selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS key_value",
        )
        for name, column in key_columns
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "column_name", "key_value")
        .agg(count("*").alias("row_count"))
    )


def audit_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with mismatched line item counts, and orphaned line items."""
    data = Dataset(spark, data_dir)
    return audits.line_count_mismatches(data.orders(), data.lines())


def audit_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with inconsistent counters, amounts or order month."""
    return audits.broken_order_rules(Dataset(spark, data_dir).orders())


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing orders from gaps in the shop's order number sequence."""
    return audits.counter_gaps(Dataset(spark, data_dir).stored(ORDERS))
