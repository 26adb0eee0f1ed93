"""Tests for the store: atomic commits, immutable files, and missing or corrupt data."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from ordermill.session import run_concurrently
from ordermill.sources.dataset import Dataset
from ordermill.storage.files import SharedPath
from ordermill.storage.scratch import materialize, create_scratch_folder, scratch_scope
from ordermill.storage.store import ConcurrentWriteError
from ordermill.storage.tables import Table
from tests.support.compare import collect_sorted_tuples

SALES = Table("sales", {"id": "int", "order_month": "string"}, key="id", by_month=True)
NAMES = Table("names", {"id": "int"}, key="id")


def _create_sales_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, order_month string")


def _run_in_transaction(store, method_name: str, *args):
    transaction = store.begin()
    getattr(transaction, method_name)(*args)
    return transaction.commit()


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(SALES).dtypes == list(SALES.columns.items())
    assert store.read(SALES).isEmpty()


def test_writes_are_not_visible_before_commit(spark, store):
    transaction = store.begin()
    transaction.append(SALES, _create_sales_df(spark, (1, "2024_01")))
    transaction.replace(NAMES, spark.sql("SELECT 5 AS id"))
    before_commit = store.snapshot()
    transaction.commit()
    assert (
        collect_sorted_tuples(before_commit.read(SALES)),
        collect_sorted_tuples(before_commit.read(NAMES)),
    ) == ([], [])
    assert (
        collect_sorted_tuples(store.read(SALES)),
        collect_sorted_tuples(store.read(NAMES)),
    ) == ([(1, "2024_01")], [(5,)])


def test_conflicting_commit_is_rejected(spark, store):
    stale_transaction = store.begin()
    stale_transaction.append(NAMES, spark.sql("SELECT 1 AS id"))
    _run_in_transaction(store, "append", NAMES, spark.sql("SELECT 2 AS id"))
    with pytest.raises(ConcurrentWriteError):
        stale_transaction.commit()
    assert collect_sorted_tuples(store.read(NAMES)) == [(2,)]


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, store):
    _run_in_transaction(store, "append", NAMES, spark.sql("SELECT 1 AS id"))
    _run_in_transaction(
        store, "append", NAMES, spark.sql("SELECT 'b' AS note, 2 AS id")
    )
    assert collect_sorted_tuples(store.read(NAMES)) == [(1, None), (2, "b")]
    with pytest.raises(TypeError, match="names.note is string"):
        _run_in_transaction(store, "append", NAMES, spark.sql("SELECT 3 AS note"))


def test_replace_months_does_not_rewrite_other_partitions(spark, store):
    _run_in_transaction(
        store, "append", SALES, _create_sales_df(spark, (1, "2024_01"), (2, "2024_02"))
    )
    january_files = store.read(SALES, ["2024_01"]).inputFiles()
    assert january_files and all("2024_01" in path for path in january_files)

    snapshot = _run_in_transaction(
        store,
        "replace_months",
        SALES,
        ["2024_02"],
        _create_sales_df(spark, (3, "2024_02")),
    )
    assert collect_sorted_tuples(snapshot.read(SALES)) == [
        (1, "2024_01"),
        (3, "2024_02"),
    ]
    assert snapshot.read(SALES, ["2024_01"]).inputFiles() == january_files
    assert snapshot.months(SALES) == ["2024_01", "2024_02"]


def test_linked_data_is_readable_and_never_modified(spark, store, tmp_path):
    external_dir = tmp_path / "outside"
    _create_sales_df(spark, (1, "2023_12")).write.parquet(str(external_dir))
    original_contents = {path: path.read_bytes() for path in external_dir.iterdir()}

    _run_in_transaction(store, "link", SALES, str(external_dir))
    snapshot = _run_in_transaction(
        store, "append", SALES, _create_sales_df(spark, (2, "2024_01"))
    )
    assert snapshot.months(SALES) == ["2023_12", "2024_01"]
    assert collect_sorted_tuples(snapshot.read(SALES, ["2023_12"])) == [(1, "2023_12")]
    _run_in_transaction(store, "replace", SALES, snapshot.read(SALES).where("id = 2"))
    assert collect_sorted_tuples(store.read(SALES)) == [(2, "2024_01")]
    assert {
        path: path.read_bytes() for path in external_dir.iterdir()
    } == original_contents


def test_unreferenced_folders_are_safe_to_delete(spark, store, tmp_path):
    _create_sales_df(spark, (0, "2023_12")).write.parquet(str(tmp_path / "outside"))
    _run_in_transaction(store, "link", NAMES, str(tmp_path / "outside"))
    _run_in_transaction(
        store, "append", SALES, _create_sales_df(spark, (1, "2024_01"), (2, "2024_02"))
    )
    _run_in_transaction(
        store,
        "replace_months",
        SALES,
        ["2024_02"],
        _create_sales_df(spark, (3, "2024_02")),
    )
    store.begin().append(NAMES, spark.sql("SELECT 9 AS id"))
    assert [Path(path).parent.name for path in store.unreferenced(keep_versions=2)] == [
        "names"
    ]

    uncommitted_dir, replaced_dir = store.unreferenced()
    assert replaced_dir.endswith("order_month=2024_02")
    active_files = store.read(SALES).inputFiles() + store.read(NAMES).inputFiles()
    for folder in uncommitted_dir, replaced_dir:
        assert not any(folder.removeprefix("file:") in file for file in active_files)


def test_snapshot_resolves_latest_version(store):
    for version in range(1, 20):
        _run_in_transaction(store, "clear", NAMES)
        assert store.snapshot().version == version


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "passing")
        )
        assert SharedPath(spark, scoped_dir).exists()
    assert not SharedPath(spark, scoped_dir).exists()
    assert unscoped_df.count() == 3


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, store, tmp_path):
    _run_in_transaction(store, "append", NAMES, spark.sql("SELECT 1 AS id"))
    for path in [
        *Path(tmp_path).rglob("part-*.parquet"),
        tmp_path / "user_staging.parquet",
    ]:
        path.write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read(NAMES).collect()
    with pytest.raises(Py4JJavaError):
        Dataset(spark, str(tmp_path)).key_column("user_staging", "user_id").collect()
    assert Dataset(spark, str(tmp_path)).key_column("absent", "user_id").isEmpty()
