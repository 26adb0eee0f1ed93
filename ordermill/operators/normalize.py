"""Normalize nested orders into rows for the order and line item tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ordermill.operators.dedup import deduplicate_across_files
from ordermill.operators.joins import (
    MAX_BROADCAST_KEYS,
    drop_existing_keys,
    prune_by_key_ranges,
)
from ordermill.operators.validation import filter_valid_orders
from ordermill.storage.scratch import Materializer, cached
from ordermill.storage.tables import Table


def deduplicate_valid_orders(validated: DataFrame) -> DataFrame:
    """Filter to valid orders and deduplicate them by ``order_id``."""
    return deduplicate_across_files(filter_valid_orders(validated), "order_id")


def select_new_orders(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate a batch of valid orders and drop those already in ``existing``."""
    deduplicated = deduplicate_across_files(incoming, "order_id")
    return drop_existing_keys(
        deduplicated, prune_by_key_ranges(existing, incoming, "order_id"), "order_id"
    )


@contextmanager
def unseen_orders_at_hand(
    incoming: DataFrame, existing: DataFrame, materializer: Materializer
) -> Iterator[DataFrame | None]:
    """Yield the new orders, materialized for the ``with`` block, or None if there are none.

    Like :func:`select_new_orders`, but optimized for wide rows. New IDs are computed from the key
    column alone. If they can be broadcast, existing orders are filtered out map-side, without being
    sorted or shuffled.
    """
    ids = incoming.select("order_id")
    new_ids = drop_existing_keys(
        ids.distinct(), prune_by_key_ranges(existing, ids, "order_id"), "order_id"
    )
    with cached(new_ids) as new_ids:
        new_count = new_ids.count()
        if new_count <= MAX_BROADCAST_KEYS:
            new_records = incoming.join(broadcast(new_ids), "order_id", "left_semi")
            orders = deduplicate_across_files(new_records, "order_id")
        else:
            orders = deduplicate_across_files(incoming, "order_id").join(
                new_ids, "order_id"
            )
        with materializer(orders) if new_count else nullcontext() as new_orders:
            yield new_orders


def extract_distinct_lines(orders: DataFrame) -> DataFrame:
    """Explode the orders' line items and deduplicate them by ``line_item_id``."""
    return deduplicate_across_files(explode_lines(orders), "line_item_id")


def explode_lines(orders: DataFrame) -> DataFrame:
    """Return one row per line item, with its order ID and arrival position."""
    order_cols = ["order_id", "file_id", "file_key", "order_pos"]
    return (
        orders.selectExpr(*order_cols, "posexplode(line_items) AS (line_pos, line)")
        .selectExpr(*order_cols, "line_pos", "line.*")
        .withColumnRenamed("id", "line_item_id")
    )


def select_table_columns(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's declared columns, skipping any that are missing from ``df``."""
    available_cols = set(df.columns)
    return df.selectExpr(*(name for name in table.columns if name in available_cols))
