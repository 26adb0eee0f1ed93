"""Tests for exactly-once stream processing, including crashes just before or after a commit."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermill.plans import streams
from ordermill.plans.sql import build_job_sql
from ordermill.storage.store import Transaction
from ordermill.storage.tables import LINE_ITEMS, QUARANTINE, USER_STAGING, USERS
from ordermill.streaming import alerts, daily_sales, loads, user_stats
from ordermill.streaming.deliveries import watch_feed
from tests.support import two_deliveries as story
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.made_up import make_orders_json, create_feed_df, order


@pytest.fixture(params=["before the commit", "after the commit"])
def with_a_crash(request, spark, tmp_path):
    """Return a runner that streams two deliveries, crashes on the second, then restarts."""
    inbox = tmp_path / "inbox"
    original_commit = Transaction.commit

    def failing_commit(transaction, report=None):
        if request.param == "after the commit":
            original_commit(transaction, report)
        raise OSError("the cluster went away")

    def run(run_stream):
        create_feed_df(spark, *story.FIRST_DELIVERY).write.parquet(str(inbox / "first"))
        run_stream(watch_feed(spark, str(inbox)))
        create_feed_df(spark, *story.SECOND_DELIVERY, first_file=10).write.parquet(
            str(inbox / "second")
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Transaction, "commit", failing_commit)
            run_stream(watch_feed(spark, str(inbox)))
        run_stream(watch_feed(spark, str(inbox)))

    return run


def test_feed_load_recovers_from_crash(store, with_a_crash):
    with_a_crash(lambda feed_df: loads.stream_feed_load(store, feed_df))
    assert (
        collect_sorted_tuples(store.read(USERS), *story.USER_COLUMNS)
        == story.USERS_AFTER_SECOND
    )
    assert (
        collect_sorted_tuples(store.read(LINE_ITEMS), "line_item_id", "order_id")
        == story.LINE_ITEM_ORDER_IDS
    )
    assert (
        collect_sorted_tuples(store.read(USER_STAGING), "user_id", "total_spend")
        == story.STAGED_SPEND
    )
    assert collect_sorted_tuples(store.read(QUARANTINE), "order_id") == [(11,)]


def test_user_state_recovers_from_crash(store, with_a_crash):
    def run_user_streams(feed_df):
        user_stats.stream_distinct_orders(store, feed_df)
        user_stats.stream_user_changes(store)

    with_a_crash(run_user_streams)
    assert (
        collect_sorted_tuples(
            user_stats.get_latest_user_stats(store), *story.USER_COLUMNS
        )
        == story.USERS_AFTER_SECOND
    )
    changes_df = store.read(user_stats.USER_CHANGES).where("version = 2")
    assert collect_sorted_tuples(changes_df, "user_id") == [
        (None,),
        (10,),
        (20,),
        (40,),
    ]


def test_daily_sales_recover_from_crash(store, with_a_crash):
    with_a_crash(lambda feed_df: daily_sales.stream_sales_by_day(store, feed_df))
    daily_sales_df = store.read(daily_sales.DAILY_SALES)
    totals_df = daily_sales_df.agg(
        F.sum("order_count"), F.sum("revenue"), F.sum("buyers")
    )
    assert tuple(totals_df.first()) == (10, Decimal("100.10"), 7)


def test_alerts_recover_from_crash(spark, store, with_a_crash):
    stored_ids_df = spark.sql("SELECT explode(array(7L, 7L)) AS order_id")
    with_a_crash(
        lambda feed_df: alerts.stream_repeat_alerts(store, feed_df, stored_ids_df)
    )
    assert collect_sorted_tuples(store.read(alerts.REPEAT_ALERTS)) == [
        (10, 1, 7, "stored", 1, 10),
        (12, 0, 4, "seen", 2, 2),
    ]


def test_intake_ingests_old_and_empty_files_exactly_once(store, tmp_path):
    inbox = Path(tmp_path, "inbox")
    inbox.mkdir()
    (inbox / "2024-01-05.json").write_text(make_orders_json(order(1), None))
    (inbox / "2024-01-06.json").touch()
    loads.stream_file_intake(store, str(inbox))

    (inbox / "2024-01-05.json").write_text("a finished file is not read again")
    (inbox / "2001-01-01.json").write_text(make_orders_json(order(1)))
    os.utime(inbox / "2001-01-01.json", (1e9, 1e9))
    for _ in range(2):
        loads.stream_file_intake(store, str(inbox))

    assert store.snapshot().version == 2
    log_df = store.read(loads.INTAKE_LOG)
    assert collect_sorted_tuples(
        log_df, "order_month", "status", "order_count", "valid_count"
    ) == [
        ("2001_01", "orders", 1, 1),
        ("2024_01", "orders", 2, 1),
        ("2024_01", "unreadable", 0, 0),
    ]
    assert store.read(loads.INTAKE_ORDERS).count() == 2


def test_running_stream_processes_new_deliveries(spark, store, tmp_path):
    create_feed_df(spark, *story.FIRST_DELIVERY).write.parquet(
        str(tmp_path / "inbox" / "first")
    )
    create_feed_df(spark, *story.SECOND_DELIVERY, first_file=10).write.parquet(
        str(tmp_path / "second")
    )
    query = loads.stream_feed_load(
        store, watch_feed(spark, tmp_path / "inbox"), every="1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "second").rename(tmp_path / "inbox" / "second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_sorted_tuples(store.read(USERS), *story.USER_COLUMNS)
        == story.USERS_AFTER_SECOND
    )


@pytest.mark.parametrize("deliveries", [1, 5])
def test_result_is_independent_of_delivery_boundaries(spark, awkward_dir, deliveries):
    expected = collect_records(run_sql(awkward_dir, build_job_sql("stream_daily_load")))
    assert_same_rows(
        streams.stream_daily_load(spark, awkward_dir, deliveries), expected
    )
