"""Tests that data per task stays bounded as the input grows. All files and orders are synthetic."""

from __future__ import annotations

import tracemalloc
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit, spark_partition_id

from ordermill.functions import json_orders
from ordermill.loading import folder as folder_load
from ordermill.sources import feed, files, splitting
from ordermill.sources.dataset import Dataset
from ordermill.sources.documents import validate_documents, parse_json_documents
from ordermill.storage import scratch
from ordermill.storage import store as stores
from ordermill.storage.scratch import cached
from ordermill.storage.tables import LINE_ITEMS
from ordermill.streaming import deliveries
from tests.support.made_up import make_orders_json, order

TASK_BYTES = 50_000
# A few files account for most of the bytes, as in real deliveries.
SKEWED_FILE_SIZES = [20_000] * 40 + [10] * 400


def _sum_per_partition(df: DataFrame, value_expr: str = "1") -> list[int]:
    totals_df = df.groupBy(spark_partition_id()).agg(F.sum(expr(value_expr)))
    return [total for _, total in totals_df.collect()]


def _write_input_files(folder, sizes: list[int]) -> str:
    folder.mkdir()
    for index, size in enumerate(sizes):
        (folder / f"{index}~2024-01-05.json").write_bytes(b" " * size)
    return str(folder)


def _write_feed(folder, file_count: int, rows_per_file: int) -> int:
    """Write single-row-group Parquet files, eight per batch, and return the largest file size."""
    folder.mkdir()
    for file_id in range(file_count):
        columns = {
            "file_id": pa.array([file_id] * rows_per_file, pa.int64()),
            "order_pos": pa.array(range(rows_per_file), pa.int32()),
            "batch_no": pa.array([file_id // 8] * rows_per_file, pa.int32()),
            "note": ["x" * 20 * file_id] * rows_per_file,
        }
        pq.write_table(pa.table(columns), folder / f"{file_id:03d}.parquet")
    return max(file.stat().st_size for file in folder.iterdir())


@pytest.fixture
def long_feed(spark, tmp_path, monkeypatch) -> Dataset:
    """Return a feed of 64 files, each containing 2,000 rows and occupying one input split."""
    monkeypatch.setattr(
        feed, "SPLIT_BYTES", _write_feed(tmp_path / "order_feed.parquet", 64, 2000)
    )
    return Dataset(spark, str(tmp_path))


def test_read_folder_bounds_partition_size_with_skewed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "BYTES_PER_TASK", TASK_BYTES)
    original_conf = spark.conf.getAll
    input_files = files.read_folder(
        spark, _write_input_files(tmp_path / "inbox", SKEWED_FILE_SIZES)
    )
    partition_bytes = _sum_per_partition(input_files.small, "length(content)")
    assert (
        sum(partition_bytes) == sum(SKEWED_FILE_SIZES)
        and max(partition_bytes) <= TASK_BYTES
    )
    assert (
        input_files.small.sparkSession is spark and spark.conf.getAll == original_conf
    )


def test_files_are_landed_in_small_batches(spark, tmp_path, monkeypatch):
    def measure_batches(batches):
        for batch in batches:
            yield batch.from_pydict({"bytes": [batch.nbytes]})

    def record_batch_sizes(df, *_):
        sizes_df = df.mapInArrow(measure_batches, "bytes bigint")
        batch_sizes.extend(row.bytes for row in sizes_df.collect())
        return sizes_df

    batch_sizes = []
    monkeypatch.setattr(files, "expand_rows", record_batch_sizes)
    files_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS file_id", "'a.zip' AS name", "binary(repeat('x', 100000)) AS content"
    )
    files.land(files_df, str(tmp_path))
    assert sum(batch_sizes) > 30_000_000 and max(batch_sizes) < 8_000_000


def test_stream_bounds_partition_size_with_skewed_files(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "BYTES_PER_TASK", TASK_BYTES)
    inbox = _write_input_files(tmp_path / "inbox", SKEWED_FILE_SIZES)
    partition_bytes = []

    def record_partition_bytes(_, batch_df):
        partition_bytes.extend(
            _sum_per_partition(
                files.files_from_micro_batch(batch_df, inbox)[0].small,
                "length(content)",
            )
        )

    deliveries.start_transactional_stream(
        store, "sizes", files.watch_folder(spark, inbox), record_partition_bytes
    )
    assert (
        sum(partition_bytes) == sum(SKEWED_FILE_SIZES)
        and max(partition_bytes) <= TASK_BYTES
    )


def test_file_rows_are_partitioned_by_byte_size(spark):
    cores = spark.sparkContext.defaultParallelism
    files_df = spark.range(500 * cores, numPartitions=cores).selectExpr(
        "id AS file_id", "'2024-01-05.json' AS file_path", "repeat(' ', 50000) AS body"
    )
    partition_bytes = _sum_per_partition(
        files.files_from_rows(files.loose_file_rows(files_df)).small, "size_bytes"
    )
    assert (
        sum(partition_bytes) == 25_000_000 * cores and max(partition_bytes) < 12_000_000
    )


def test_empty_file_detection_uses_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_files = files.read_folder(
        session, _write_input_files(tmp_path / "inbox", [0, 10] * 50)
    )
    empty_file_counts = [
        count
        for count in _sum_per_partition(input_files.small, "int(size_bytes = 0)")
        if count
    ]
    assert sum(empty_file_counts) == 50 and len(empty_file_counts) > 1


def test_map_texts_does_not_materialize_full_batch_as_python_objects():
    texts = pa.array([f"{n:x<10000}" if n % 3 else None for n in range(3_000)])
    tracemalloc.start()
    try:
        mapped = json_orders._map_texts(str.upper, texts, pa.string())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert mapped.to_pylist() == [text and text.upper() for text in texts.to_pylist()]
    assert peak_bytes < texts.nbytes / 4


def test_folder_parsing_bounds_orders_per_partition(spark, tmp_path, monkeypatch):
    large_document = make_orders_json(*map(order, range(50)))
    empty_document = make_orders_json()
    monkeypatch.setattr(files, "BYTES_PER_TASK", 2 * len(large_document))
    for index, body in enumerate([large_document] * 40 + [empty_document] * 200):
        (tmp_path / f"{index}~2024-01-05.json").write_text(body)
    validated_df = validate_documents(
        parse_json_documents(files.read_folder(spark, str(tmp_path)))
    )
    order_counts = _sum_per_partition(validated_df, "int(is_valid)")
    assert sum(order_counts) == 2_000 and max(order_counts) <= 100


@pytest.mark.parametrize("count", [1_000, 4_000])
def test_sort_partition_count_scales_with_folder_size(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(folder_load, "ORDERS_PER_PARTITION", 100)
    monkeypatch.setattr(folder_load, "SHUFFLE_BYTES_PER_TASK", 4_000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    original_conf = session.conf.getAll
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for start in range(0, count, 500):
        orders = (order(n, line_items=[{"id": n}]) for n in range(start, start + 500))
        (inbox / f"{start}~2024-01-05.json").write_text(make_orders_json(*orders))
    snapshot = folder_load.ingest_folder(
        stores.Store(session, str(tmp_path / "store")), str(inbox)
    )
    counts_by_file_df = snapshot.read(LINE_ITEMS).groupBy(input_file_name()).count()
    rows_per_file = [row_count for _, row_count in counts_by_file_df.collect()]
    assert sum(rows_per_file) == count and max(rows_per_file) < 400
    assert session.conf.getAll == original_conf


def test_large_file_parsing_bounds_orders_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LARGE_FILE_BYTES", 10_000)
    monkeypatch.setattr(splitting, "PIECE_BYTES", 10_000)
    monkeypatch.setattr(scratch, "SORTED_SPLIT_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    (tmp_path / "2024-01-05.json").write_text(
        make_orders_json(*map(order, range(3_000)))
    )
    order_counts = _sum_per_partition(
        parse_json_documents(files.read_folder(session, str(tmp_path))), "size(orders)"
    )
    assert sum(order_counts) == 3_000 and max(order_counts) < 1_000


def test_extra_field_discovery_uses_small_splits(spark, store, monkeypatch):
    def discover_spy(df):
        row_counts.extend(_sum_per_partition(df))
        return original_discover(df)

    row_counts = []
    original_discover = stores.discover_extra_fields
    monkeypatch.setattr(stores, "discover_extra_fields", discover_spy)
    monkeypatch.setattr(scratch, "SORTED_SPLIT_BYTES", 12_000)
    line_items_df = spark.range(128_000, numPartitions=64).select(
        col("id").alias("line_item_id"), lit('{"gift":true}').alias("extra")
    )
    transaction = store.begin()
    transaction.replace(LINE_ITEMS, line_items_df)
    assert row_counts == [2_000] * 64
    assert transaction.commit().contents(LINE_ITEMS).fields == {"gift": "boolean"}


def test_read_partition_count_scales_with_feed_size(long_feed):
    assert _sum_per_partition(long_feed.spread_feed()) == [2_000] * 64


def test_stream_partition_count_scales_with_delivery_size(spark, store, long_feed):
    stream_df = deliveries.watch_feed(spark, long_feed.path("order_feed"))
    row_counts = []
    deliveries.start_transactional_stream(
        store,
        "sizes",
        stream_df,
        lambda _, batch_df: row_counts.extend(_sum_per_partition(batch_df)),
    )
    assert row_counts == [2_000] * 64


def test_large_row_groups_in_backlog_are_repartitioned(spark, tmp_path):
    _write_feed(tmp_path / "order_feed.parquet", 9, 450_000)
    backlog_df, last_batch_df = feed.split_off_last_batch(
        Dataset(spark, str(tmp_path)).spread_feed()
    )
    row_counts = _sum_per_partition(backlog_df)
    assert sum(row_counts) == 8 * 450_000 and max(row_counts) < 200_000
    assert last_batch_df.count() == 450_000


def test_single_batch_of_large_feed_spans_multiple_partitions(long_feed):
    batch_df = feed.validate_feed(long_feed.spread_feed()).where("batch_no = 3")
    assert _sum_per_partition(batch_df) == [2_000] * 8


def test_cache_is_materialized_eagerly(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def track_row(value):
        rows_computed.add(1)
        return (value,)

    with cached(
        spark.sparkContext.parallelize(range(5), 1).map(track_row).toDF("id bigint")
    ):
        assert rows_computed.value == 5


def test_cache_is_materialized_when_input_is_unpersisted_concurrently(
    spark, monkeypatch
):
    rows_computed = spark.sparkContext.accumulator(0)

    def track_row(value):
        rows_computed.add(1)
        return (value,)

    def count_with_concurrent_unpersist(df):
        count_df = df.groupBy().count()
        count_df.explain()
        other_job.close()
        return count_df.collect()[0][0]

    source_df = (
        spark.sparkContext.parallelize(range(5), 1).map(track_row).toDF("id bigint")
    )
    with ExitStack() as other_job:
        other_job.enter_context(cached(source_df))
        monkeypatch.setattr(type(source_df), "count", count_with_concurrent_unpersist)
        with cached(source_df.selectExpr("2 * id AS id")) as doubled_df:
            count_after_caching = rows_computed.value
            assert [row.id for row in doubled_df.collect()] == [0, 2, 4, 6, 8]
            assert rows_computed.value == count_after_caching
