"""Tests for incremental loads from raw archives and files into the store and its SQL views."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from ordermill.loading import steps
from ordermill.loading.folder import REPEATED_IDS, ingest_folder
from ordermill.operators.normalize import deduplicate_valid_orders
from ordermill.plans import loads
from ordermill.sources.feed import validate_feed
from ordermill.sources.files import read_folder
from ordermill.storage import views
from ordermill.storage.store import Store
from ordermill.storage.tables import LINE_ITEMS, ORDERS, QUARANTINE, USERS
from tests.support import two_deliveries as story
from tests.support.compare import collect_records, collect_sorted_tuples
from tests.support.made_up import (
    make_orders_json,
    create_feed_df,
    make_line_item,
    order,
    make_zip_archive,
)


def _write_archive(path: Path, files: list[tuple[str, list[dict]]]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        make_zip_archive((name, make_orders_json(*orders)) for name, orders in files)
    )
    return str(path)


def _assert_both_deliveries_loaded(store: Store) -> None:
    assert (
        collect_sorted_tuples(store.read(USERS), *story.USER_COLUMNS)
        == story.USERS_AFTER_SECOND
    )
    assert (
        collect_sorted_tuples(store.read(ORDERS).groupBy("order_month").count())
        == story.ORDERS_PER_MONTH
    )
    assert (
        collect_sorted_tuples(store.read(LINE_ITEMS), "line_item_id", "order_id")
        == story.LINE_ITEM_ORDER_IDS
    )


def test_discovered_columns_match_extra_json_values(spark, shop_dir):
    rows = collect_records(loads.orders_with_discovered_columns(spark, shop_dir))
    for field in ("currency", "taxes_included", "gift_message"):
        assert all(
            row[field] == json.loads(row["extra"] or "{}").get(field) for row in rows
        )


def test_each_row_is_either_accepted_or_quarantined(spark, store):
    invalid_order = order(None, total_tax="", note="keep me", line_items=[None])
    feed = create_feed_df(
        spark, ("2024-01-05.json", [order(1), invalid_order]), ("notes.txt", [order(2)])
    )
    steps.quarantine_invalid(store, validate_feed(feed))
    assert collect_sorted_tuples(store.read(steps.ACCEPTED), "order_id") == [(1,)]

    first, second = collect_records(store.read(QUARANTINE).orderBy("file_id"))
    assert [error["field"] for error in first["faults"]] == [
        "id",
        "line_items.id",
        "total_tax",
    ]
    assert json.loads(first["record"])["note"] == "keep me"
    assert second["faults"] == [
        {"field": "source_file", "problem": "malformed", "raw_value": "notes.txt"}
    ]


def test_appending_delivery_is_idempotent(spark, store):
    orders = deduplicate_valid_orders(
        validate_feed(create_feed_df(spark, *story.FIRST_DELIVERY))
    )
    for step in 2 * [steps.append_lines] + 2 * [steps.append_orders]:
        step(store, orders)
    assert (store.read(ORDERS).count(), store.read(LINE_ITEMS).count()) == (6, 5)


def test_ingest_folder_loads_files_in_path_order(store, tmp_path):
    folder = tmp_path / "daily files"
    folder.mkdir()
    (folder / "2024-01-07.json").write_text(
        make_orders_json(order(1, 20), order(2, line_items=[make_line_item(5)]))
    )
    (folder / "2024-01-06.json").write_text(
        make_orders_json(order(1, 10, line_items=[make_line_item(5)]))
    )
    (folder / "2024-01-05.json").touch()
    loaded = ingest_folder(store, str(folder))
    assert collect_sorted_tuples(loaded.read(ORDERS), "order_id", "user_id") == [
        (1, 10),
        (2, 10),
    ]
    assert collect_sorted_tuples(
        loaded.read(LINE_ITEMS), "line_item_id", "order_id"
    ) == [(5, 1)]
    duplicates = collect_sorted_tuples(
        loaded.read(REPEATED_IDS), "kind", "order_id", "first_order_id"
    )
    assert duplicates == [("line", 2, 1), ("order", 1, 1)]
    assert collect_sorted_tuples(loaded.read(QUARANTINE), "source_file") == [
        ("2024-01-05.json",)
    ]
