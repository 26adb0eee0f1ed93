"""Idempotent jobs that repair, update or compact stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, min_by, negative, struct, unix_micros

from ordermill.functions.money import sum_amounts
from ordermill.operators.dedup import deduplicate_stored
from ordermill.operators.normalize import select_table_columns
from ordermill.operators.users import with_total_days
from ordermill.schema import TOTAL_TYPE
from ordermill.session import run_concurrently
from ordermill.storage.scratch import materialize
from ordermill.storage.store import Snapshot, Store
from ordermill.storage.tables import LINE_ITEMS, ORDERS, USERS, Table

_RUNNING_TOTAL_COLUMNS = (
    "total_orders",
    "total_spend",
    "min_processed_at",
    "max_processed_at",
)


def compact(store: Store, tables: Sequence[Table] = (ORDERS, LINE_ITEMS)) -> Snapshot:
    """Deduplicate tables by key, keeping the row from the earliest file.

    The rewrite also merges small files from earlier loads and partitions linked orders by month.
    """
    transaction = store.begin()
    rewrites = [
        partial(
            transaction.replace,
            table,
            deduplicate_stored(transaction.base.read(table), table.key),
        )
        for table in tables
    ]
    run_concurrently(store.spark, *rewrites)
    return transaction.commit()


def recompute_total_days(store: Store) -> Snapshot:
    """Recompute ``total_days`` for every user and overwrite the user table."""
    transaction = store.begin()
    transaction.replace(USERS, with_total_days(transaction.base.read(USERS)))
    return transaction.commit()


def upsert_orders(store: Store, source_df: DataFrame) -> DataFrame:
    """Upsert orders by ``updated_at`` to apply later changes such as cancellations and closures.

    A null ``updated_at`` is treated as oldest. Ties prefer the existing row, then the first to
    arrive. Updates never move an order to another month partition, and only affected partitions
    are rewritten. Returns the ``order_id`` and ``action`` (inserted or updated) of each change.
    """
    transaction = store.begin()
    target_df = deduplicate_stored(transaction.base.read(ORDERS), ORDERS.key)
    changes_df = materialize(_select_rows_to_upsert(source_df, target_df))
    months = [
        row.order_month for row in changes_df.select("order_month").distinct().collect()
    ]
    if months:
        affected_months_df = deduplicate_stored(
            transaction.base.read(ORDERS, months), ORDERS.key
        )
        unchanged_df = affected_months_df.join(changes_df, ORDERS.key, "left_anti")
        merged_df = unchanged_df.unionByName(
            changes_df.drop("action"), allowMissingColumns=True
        )
        transaction.replace_months(ORDERS, months, merged_df)
        transaction.commit()
    return changes_df.select(ORDERS.key, "action")


def repair_users(store: Store) -> DataFrame:
    """Reconcile users' running totals with the order table and return the applied repairs.

    Existing profiles are preserved. Inserted users have null profile fields because the order
    table does not store them.
    """
    transaction = store.begin()
    users_df = transaction.base.read(USERS)
    orders_df = deduplicate_stored(transaction.base.read(ORDERS), ORDERS.key)
    repairs_df = materialize(compute_user_repairs(users_df, orders_df))
    if not repairs_df.isEmpty():
        corrected_df = (
            repairs_df.where("action != 'delete'")
            .select("user_id", *_RUNNING_TOTAL_COLUMNS)
            .join(users_df.drop(*_RUNNING_TOTAL_COLUMNS), "user_id", "left")
        )
        unchanged_df = users_df.join(repairs_df, "user_id", "left_anti")
        transaction.replace(
            USERS, with_total_days(unchanged_df.unionByName(corrected_df))
        )
        transaction.commit()
    return repairs_df


def compute_user_repairs(users_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the users to insert, update or delete, with recomputed totals. Guests are excluded."""
    expected_df = (
        orders_df.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("*").alias("total_orders"),
            sum_amounts("total_price").alias("total_spend"),
            F.min("processed_at").alias("min_processed_at"),
            F.max("processed_at").alias("max_processed_at"),
        )
    )
    totals_match = " AND ".join(
        f"old.{name} <=> new.{name}" for name in _RUNNING_TOTAL_COLUMNS
    )
    return (
        users_df.where("user_id IS NOT NULL")
        .alias("old")
        .join(expected_df.alias("new"), "user_id", "full")
        .where(f"NOT ({totals_match})")
        .selectExpr(
            "user_id",
            """CASE WHEN old.total_orders IS NULL THEN 'insert'
                    WHEN new.total_orders IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
            "coalesce(new.total_orders, 0) AS total_orders",
            f"CAST(coalesce(new.total_spend, 0) AS {TOTAL_TYPE}) AS total_spend",
            "new.min_processed_at",
            "new.max_processed_at",
            "old.total_orders AS old_total_orders",
            "old.total_spend AS old_total_spend",
        )
    )


def _select_rows_to_upsert(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the latest source row for each order that is new or newer than its target row."""
    metadata_cols = ["file_id", "order_month"]
    value_cols = (
        select_table_columns(ORDERS, source_df).drop(ORDERS.key, *metadata_cols).columns
    )
    arrival_order = ["file_key", "order_pos"]
    latest_first = [
        isnull("updated_at"),
        negative(unix_micros("updated_at")),
        *arrival_order,
    ]
    latest_df = source_df.groupBy(ORDERS.key).agg(
        min_by(struct(*value_cols), struct(*latest_first)).alias("newest"),
        min_by(struct(*metadata_cols), struct(*arrival_order)).alias("first_filing"),
    )
    current_df = target_df.select(
        ORDERS.key, "updated_at", struct(*metadata_cols).alias("filing")
    )
    is_newer = "coalesce(newest.updated_at > updated_at, newest.updated_at IS NOT NULL)"
    return (
        latest_df.join(current_df, ORDERS.key, "left")
        .where(f"filing IS NULL OR {is_newer}")
        .selectExpr(
            ORDERS.key,
            *(
                f"coalesce(filing, first_filing).{name} AS {name}"
                for name in metadata_cols
            ),
            "newest.*",
            "IF(filing IS NULL, 'inserted', 'updated') AS action",
        )
    )
