"""Standalone load steps for pipelines that maintain only some of the tables.

Steps after quarantine expect deduplicated orders, as returned by ``deduplicate_valid_orders``, and
skip those already in the order table. When running several steps on one batch, append orders last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.loading.incremental import upsert_users
from ordermill.operators.joins import drop_existing_keys
from ordermill.operators.normalize import select_table_columns, extract_distinct_lines
from ordermill.operators.users import split_new_and_existing_users, summarize_users
from ordermill.operators.validation import build_quarantine_rows, filter_valid_orders
from ordermill.session import run_concurrently
from ordermill.storage.scratch import cached
from ordermill.storage.store import Snapshot, Store, Transaction
from ordermill.storage.tables import (
    LINE_ITEMS,
    ORDERS,
    QUARANTINE,
    USER_STAGING,
    USERS,
    Table,
)

# Valid orders from the latest validated batch, before deduplication and with all columns retained.
ACCEPTED = Table("accepted", {"order_id": "bigint"})


def quarantine_invalid(store: Store, validated_df: DataFrame) -> Snapshot:
    """Quarantine full invalid records with their errors, and write valid ones to ``ACCEPTED``."""
    transaction = store.begin()
    run_concurrently(
        store.spark,
        lambda: transaction.append(
            QUARANTINE, build_quarantine_rows(validated_df).hint("rebalance")
        ),
        lambda: transaction.replace(ACCEPTED, filter_valid_orders(validated_df)),
    )
    return transaction.commit()


def append_orders(store: Store, orders: DataFrame) -> Snapshot:
    """Append new orders without modifying existing files."""
    transaction = store.begin()
    transaction.append(
        ORDERS, select_table_columns(ORDERS, _filter_new_orders(transaction, orders))
    )
    return transaction.commit()


def append_lines(store: Store, orders: DataFrame) -> Snapshot:
    """Append the line items of new orders, skipping ids that already exist under any order."""
    transaction = store.begin()
    lines_df = extract_distinct_lines(_filter_new_orders(transaction, orders))
    lines_df = drop_existing_keys(
        lines_df, transaction.base.read(LINE_ITEMS), LINE_ITEMS.key
    )
    transaction.append(LINE_ITEMS, select_table_columns(LINE_ITEMS, lines_df))
    return transaction.commit()


def stage_users(store: Store, orders: DataFrame) -> Snapshot:
    """Append new users to the user table and write existing users' deltas to the staging table."""
    transaction = store.begin()
    with cached(summarize_users(_filter_new_orders(transaction, orders))) as summary_df:
        new_df, existing_df = split_new_and_existing_users(
            summary_df, transaction.base.read(USERS)
        )
        run_concurrently(
            store.spark,
            lambda: transaction.append(USERS, new_df),
            lambda: transaction.replace(USER_STAGING, existing_df),
        )
    return transaction.commit()


def merge_into_users(store: Store, orders: DataFrame) -> Snapshot:
    """Aggregate new orders by user and upsert into the user table. Other users are unchanged."""
    transaction = store.begin()
    upsert_users(transaction, summarize_users(_filter_new_orders(transaction, orders)))
    return transaction.commit()


def _filter_new_orders(transaction: Transaction, orders: DataFrame) -> DataFrame:
    return drop_existing_keys(orders, transaction.base.read(ORDERS), ORDERS.key)
