"""Alerts for duplicate orders: those already stored or seen earlier in the stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.joins import prune_by_key_ranges
from ordermill.operators.ordered import OrderedGroups, first, running_sum
from ordermill.operators.validation import filter_valid_orders
from ordermill.sources.feed import validate_feed
from ordermill.storage.store import Store, Transaction
from ordermill.storage.tables import Table
from ordermill.streaming.deliveries import start_transactional_stream

_POSITION_COLUMNS = {"file_id": "bigint", "order_pos": "int", "order_id": "bigint"}
REPEAT_ALERTS = Table(
    "repeat_alerts",
    {
        **_POSITION_COLUMNS,
        "reason": "string",
        "copy_no": "bigint",
        "first_file_id": "bigint",
    },
)
_SEEN_COPIES = Table("seen_copies", _POSITION_COLUMNS)


def stream_repeat_alerts(
    store: Store, feed: DataFrame, stored_orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append an alert to ``REPEAT_ALERTS`` for each duplicate, in the micro-batch it arrives in."""
    copies = filter_valid_orders(validate_feed(feed)).select(*_POSITION_COLUMNS)
    handler = partial(_emit_alerts, stored_orders=stored_orders)
    return start_transactional_stream(store, "repeat_alerts", copies, handler, every)


def _emit_alerts(
    transaction: Transaction, copies: DataFrame, stored_orders: DataFrame
) -> None:
    """Record a micro-batch's valid order records and emit an alert for each duplicate.

    A single order ID may have very many records, so its prior state is not joined to them. It is
    unioned in as a seed row that sorts first and initializes the running count.
    """
    copies = transaction.append(_SEEN_COPIES, copies)

    seen_orders = transaction.base.read(_SEEN_COPIES).selectExpr(
        "order_id", "file_id", "1 AS copies"
    )
    known_orders = seen_orders.unionByName(
        stored_orders.selectExpr("order_id", "true AS is_stored"),
        allowMissingColumns=True,
    )
    seed_rows = (
        prune_by_key_ranges(known_orders, copies, "order_id")
        .unionByName(copies.drop("order_pos"), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            count("copies").alias("copies"),
            F.max("is_stored").alias("is_stored"),
            F.min("file_id").alias("first_file_id"),
        )
        .where("copies > 0 OR is_stored")
    )
    events = copies.selectExpr(
        "*", "1 AS copies", "file_id AS first_file_id"
    ).unionByName(seed_rows, allowMissingColumns=True)
    ordered_events = OrderedGroups.of(
        events, by=["order_id"], order=["file_id", "order_pos"]
    )
    alerts = (
        ordered_events.with_columns(
            copy_no=running_sum("copies"),
            opening=first(struct("is_stored", "first_file_id")),
        )
        .rows.where("order_pos IS NOT NULL AND (copy_no > 1 OR opening.is_stored)")
        .selectExpr(
            *_POSITION_COLUMNS,
            "IF(opening.is_stored, 'stored', 'seen') AS reason",
            "copy_no",
            "opening.first_file_id",
        )
    )
    transaction.append(REPEAT_ALERTS, alerts)
