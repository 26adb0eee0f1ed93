"""End-to-end CLI tests, from the initial load to SQL queries."""

from __future__ import annotations

import re

import pytest

from ordermill import cli
from tests.support import two_deliveries as story
from tests.support.made_up import make_orders_json, make_zip_archive


@pytest.fixture
def ordermill(spark, capsys):
    """Yield a CLI runner that uses the test SparkSession, then restore the session time zone."""

    def run(*arguments) -> str:
        cli.main([str(argument) for argument in arguments])
        return re.sub(" +", " ", capsys.readouterr().out)

    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield run
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, files in {
        "export [1].zip": story.FIRST_DELIVERY,
        "export [2].zip": story.SECOND_DELIVERY,
    }.items():
        (inbox_dir / name).write_bytes(
            make_zip_archive(
                (file_name, make_orders_json(*orders)) for file_name, orders in files
            )
        )
    return inbox_dir


def test_load_watch_and_query(ordermill, inbox, tmp_path):
    store_args = ("--store", tmp_path / "store")
    assert "orders_added 6" in ordermill("load", inbox / "export [1].zip", *store_args)
    ordermill("watch", inbox, *store_args)
    assert "| 100.10|" in ordermill(
        "sql", "SELECT sum(total_spend) FROM user_stats", *store_args
    )
    assert "orders__2017_12| 3| 3| 44.00|" in ordermill("status", *store_args)


def test_missing_path_or_table_exits_with_error_message(ordermill, tmp_path):
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        ordermill("load", tmp_path / "nowhere", "--store", tmp_path)
    with pytest.raises(SystemExit, match="TABLE_OR_VIEW_NOT_FOUND"):
        ordermill("sql", "SELECT * FROM orders__1999_01", "--store", tmp_path)


def test_jdbc_load_and_import(ordermill, inbox, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    load_output = ordermill("load", inbox, "--jdbc-url", url)
    assert (
        "rows_added user_stats 5" in load_output
        and "rows_added quarantine 1" in load_output
    )
    import_output = ordermill(
        "import", "--jdbc-url", url, "--store", tmp_path / "store"
    )
    assert "orders__2017_12| 3| 3| 44.00|" in import_output


def test_failed_download_exits_with_error_after_loading_remaining_archives(
    ordermill, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "_URL_SCHEMES", ("file://",))
    store_args = ("--store", tmp_path / "store")
    with pytest.raises(SystemExit, match="1 of the downloads failed"):
        ordermill(
            "load",
            (inbox / "gone").as_uri(),
            (inbox / "export [1].zip").as_uri(),
            *store_args,
        )
    count_query = (
        "SELECT (SELECT count(*) FROM orders) o, (SELECT count(*) FROM quarantine) q"
    )
    assert "| 6| 1|" in ordermill("sql", count_query, *store_args)
    assert ordermill("unreferenced", *store_args) == ""


def test_run_job_by_name(ordermill, awkward_dir, tmp_path):
    assert "refresh_total_days Recompute" in ordermill("jobs")
    output_dir = tmp_path / "users"
    stdout = ordermill(
        "run", "refresh_total_days", "--data", awkward_dir, "--output", output_dir
    )
    assert stdout.startswith("Saved 80 rows")
