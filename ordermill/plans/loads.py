"""Jobs that load the order feed into all tables or one table at a time."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.analytics import audits, deliveries
from ordermill.loading import steps
from ordermill.loading.incremental import OrderLoad, load_history, load_orders
from ordermill.operators.extra_columns import (
    MIXED,
    discover_extra_fields,
    with_extra_columns,
)
from ordermill.plans.workspace import (
    create_empty_store,
    clone_store,
    create_work_folder,
)
from ordermill.schema import TIME_FIELDS, make_names_unique
from ordermill.sources.dataset import Dataset
from ordermill.sources.feed import batch_numbers, validate_feed, split_off_last_batch
from ordermill.storage.store import Store
from ordermill.storage.tables import LINE_ITEMS, ORDERS, QUARANTINE
from ordermill.storage.text_export import read_text, write_text


def load_batches_in_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each batch into the stored tables; return the per-batch load reports."""
    data = Dataset(spark, data_dir)
    store = clone_store(data)
    validated = validate_feed(data.spread_feed())
    for batch_no in batch_numbers(data.feed()):
        load_orders(
            store, validated.where(col("batch_no") == batch_no), delivery=batch_no
        )
    return load_history(store).selectExpr(
        *("CAST(delivery AS int) AS batch_no", "rows_read", "rows_invalid"),
        *(
            "orders_added",
            "lines_added",
            "users_inserted",
            "users_updated",
            "spend_after",
        ),
    )


def load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed twice to demonstrate idempotency; return each run's control totals."""
    store = create_empty_store(spark)
    feed = Dataset(spark, data_dir).spread_feed()

    def run_load(run_no: int) -> DataFrame:
        load_orders(store, validate_feed(feed), delivery=run_no)
        totals = audits.control_totals(store.snapshot().read)
        return totals.selectExpr(
            f"{run_no} AS run_no", "table_name", "row_count", "control_total"
        )

    return run_load(1).union(run_load(2))


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: abort the last batch's load after its first write, then rerun it.

    Returns each user's running totals alongside their totals from the order and line item tables.
    """
    store = create_empty_store(spark)
    earlier_batches, last_batch = split_off_last_batch(
        Dataset(spark, data_dir).spread_feed()
    )
    load_orders(store, validate_feed(earlier_batches))
    with OrderLoad.prepare(store.begin(), validate_feed(last_batch)) as partial_load:
        if partial_load is not None:
            partial_load.write_orders()

    reopened_store = Store(spark, str(store.root))
    load_orders(reopened_store, validate_feed(last_batch))
    return audits.reconcile_users(reopened_store.snapshot()).select(
        "user_id",
        "total_orders",
        "total_spend",
        "stored_orders",
        "stored_spend",
        "stored_lines",
    )


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed's invalid rows and pass valid rows through; return all validation errors."""
    validated = validate_feed(Dataset(spark, data_dir).spread_feed())
    snapshot = steps.quarantine_invalid(create_empty_store(spark), validated)
    return deliveries.list_validation_errors(snapshot.read(QUARANTINE))


def orders_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to the typed order table, partitioned by file month; return the table."""
    snapshot = steps.append_orders(
        create_empty_store(spark), Dataset(spark, data_dir).kept_feed_orders()
    )
    return snapshot.read(ORDERS).drop("file_id")


def orders_with_discovered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's order table with a typed column for each undeclared field.

    For tools that don't support VARIANT or quoted identifiers, mixed-type fields are cast to
    string and special characters in column names are replaced with ``_``.
    """
    orders = orders_monthly_table(spark, data_dir)
    fields = discover_extra_fields(orders)
    wide = with_extra_columns(
        orders, {f: "string" if t == MIXED else t for f, t in fields.items()}
    )
    return wide.toDF(
        *make_names_unique(re.sub(r"\W", "_", name) or "_" for name in wide.columns)
    )


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new orders to the order table; return the updated table."""
    data = Dataset(spark, data_dir)
    snapshot = steps.append_orders(clone_store(data), data.kept_feed_orders())
    return snapshot.read(ORDERS).select(
        *("order_id", "file_id", "order_month", "user_id"),
        *("processed_at", "total_price", "line_item_total", "note"),
    )


def append_new_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new line items from the feed's new orders; return the inserted rows."""
    data = Dataset(spark, data_dir)
    store = clone_store(data)
    before = store.snapshot()
    after = steps.append_lines(store, data.kept_feed_orders())
    return after.added_since(before).read(LINE_ITEMS).drop("file_id", "extra")


def orders_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's orders as delimited text for a bulk loader; return the exported rows."""
    column_types = {
        "order_id": "bigint",
        "user_id": "bigint",
        **dict.fromkeys(("email", "total_price", *TIME_FIELDS, "note"), "string"),
    }
    path = f"{create_work_folder(spark, 'export')}/orders"
    write_text(Dataset(spark, data_dir).kept_feed_orders().select(*column_types), path)
    return read_text(spark, path, column_types)
