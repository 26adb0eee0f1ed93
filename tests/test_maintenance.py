"""Tests that maintenance jobs are idempotent."""

from __future__ import annotations

import pytest

from ordermill.loading import maintenance
from ordermill.plans.workspace import clone_store
from ordermill.schema import PROFILE_FIELDS
from ordermill.sources.dataset import Dataset
from ordermill.storage.tables import LINE_ITEMS, ORDERS, USERS
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def test_compaction_preserves_earliest_rows(data):
    store = clone_store(data)
    for _ in range(2):
        compacted = maintenance.compact(store)
        assert_same_rows(compacted.read(ORDERS), collect_records(data.orders()))
        assert_same_rows(compacted.read(LINE_ITEMS), collect_records(data.lines()))


def test_upsert_orders_is_idempotent(data):
    store = clone_store(data)
    maintenance.compact(store, [ORDERS])
    assert not maintenance.upsert_orders(store, data.valid_feed_orders()).isEmpty()
    version = store.snapshot().version
    assert maintenance.upsert_orders(store, data.valid_feed_orders()).isEmpty()
    assert store.snapshot().version == version


def test_repair_users_preserves_profiles_and_is_idempotent(data):
    store = clone_store(data)
    profiles = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(store.read(USERS), "user_id", *PROFILE_FIELDS)
    }
    actions = collect_sorted_tuples(
        maintenance.repair_users(store).select("action").distinct()
    )
    assert actions == [("delete",), ("insert",), ("update",)]
    for user_id, *profile in collect_sorted_tuples(
        store.read(USERS), "user_id", *PROFILE_FIELDS
    ):
        assert tuple(profile) == profiles.get(user_id, (None,) * 4)
    assert maintenance.repair_users(store).isEmpty()


def test_recompute_total_days_is_idempotent(data):
    store = clone_store(data)
    first_run_rows = collect_records(
        maintenance.recompute_total_days(store).read(USERS)
    )
    assert_same_rows(
        maintenance.recompute_total_days(store).read(USERS), first_run_rows
    )
