"""Ingest a folder of daily files for exploration, keeping the first record for each id."""

from __future__ import annotations

from functools import partial

from ordermill.operators.dedup import keep_first_arrival
from ordermill.operators.normalize import select_table_columns, explode_lines
from ordermill.operators.repeats import find_duplicate_ids
from ordermill.operators.users import summarize_user_items
from ordermill.operators.validation import build_quarantine_rows, filter_valid_orders
from ordermill.schema import PROFILE_FIELDS
from ordermill.session import run_concurrently, small_shuffles
from ordermill.sources.documents import validate_documents, parse_json_documents
from ordermill.sources.files import read_folder
from ordermill.storage.scratch import cached
from ordermill.storage.store import Snapshot, Store
from ordermill.storage.tables import LINE_ITEMS, ORDERS, QUARANTINE, Table

# Each task sorts its entire shuffle partition, which takes many times its compressed size.
ORDERS_PER_PARTITION = 25_000
SHUFFLE_BYTES_PER_TASK = 8 << 20

USER_ITEMS = Table(
    "user_items",
    {
        "user_id": "bigint",
        **PROFILE_FIELDS,
        "total_orders": "bigint",
        "total_line_items": "bigint",
        "total_items": "bigint",
        "min_processed_at": "timestamp",
        "max_processed_at": "timestamp",
        "total_days": "bigint",
    },
    key="user_id",
)
REPEATED_IDS = Table(
    "repeated_ids",
    {
        "file_id": "bigint",
        "order_pos": "int",
        "line_pos": "int",
        "kind": "string",
        "order_id": "bigint",
        "line_item_id": "bigint",
        "first_file_id": "bigint",
        "first_order_id": "bigint",
    },
)


def ingest_folder(store: Store, path: str) -> Snapshot:
    """Build the order, line item and user item tables from a folder, overwriting existing data.

    Malformed or invalid records are quarantined. Skipped duplicates of an order id or line item id
    are recorded in ``REPEATED_IDS``.
    """
    spark, transaction = store.spark, store.begin()
    with (
        cached(
            validate_documents(parse_json_documents(read_folder(spark, path)))
        ) as validated_df,
        small_shuffles(
            spark, validated_df.count() // ORDERS_PER_PARTITION, SHUFFLE_BYTES_PER_TASK
        ),
    ):
        valid_orders_df = filter_valid_orders(validated_df)
        orders_df = keep_first_arrival(valid_orders_df, ORDERS.key)
        lines_df = keep_first_arrival(explode_lines(orders_df), LINE_ITEMS.key)
        outputs = {
            QUARANTINE: build_quarantine_rows(validated_df).hint("rebalance"),
            ORDERS: select_table_columns(ORDERS, orders_df),
            LINE_ITEMS: select_table_columns(LINE_ITEMS, lines_df),
            USER_ITEMS: summarize_user_items(orders_df),
        }
        run_concurrently(
            spark,
            lambda: transaction.replace(
                REPEATED_IDS, find_duplicate_ids(valid_orders_df)
            ),
            *(partial(transaction.replace, table, df) for table, df in outputs.items()),
        )
    return transaction.commit()
