"""Jobs that process the downloaded ZIP archives."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermill.analytics import analyst_sql, audits, deliveries
from ordermill.functions.money import sum_amounts
from ordermill.loading.archives import (
    ARCHIVE_OUTCOMES,
    TRIAL_ORDERS,
    bulk_append_archives,
    check_archives,
    load_archives,
    load_whole_archives,
    trial_load,
)
from ordermill.loading.incremental import load_orders
from ordermill.operators.validation import build_quarantine_rows
from ordermill.plans.workspace import create_empty_store, stage_archives, clone_store
from ordermill.sources.archives import archive_documents
from ordermill.sources.dataset import Dataset
from ordermill.sources.downloads import download_rows
from ordermill.sources.files import DeliveredFiles, read_folder, files_from_rows
from ordermill.storage import views
from ordermill.storage.tables import LINE_ITEMS, ORDERS, USERS


def load_archives_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives into an empty store; return its users with their line item counts."""
    store = create_empty_store(spark)
    load_archives(store, stage_archives(Dataset(spark, data_dir)))
    return audits.reconcile_users(store.snapshot()).select(
        *USERS.columns, "stored_lines"
    )


def load_archives_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load all archives into the stored tables; return the updated user table."""
    data = Dataset(spark, data_dir)
    store = clone_store(data)
    load_archives(store, stage_archives(data))
    return store.read(USERS).select(*USERS.columns)


def load_with_growing_schema(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Load archives in two runs with schema evolution; summarize each undeclared column's values."""
    store = create_empty_store(spark)
    archives = Dataset(spark, data_dir).archives()
    in_first_run = col("fetched_at") < lit(second_run_from)
    for batch in archives.where(in_first_run), archives.where(~in_first_run):
        load_orders(store, check_archives(files_from_rows(download_rows(batch))))
        views.register_tables(store.snapshot())
        views.register_months(store.snapshot())
    return analyst_sql.summarize_undeclared_fields(store.snapshot())


def load_archives_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive atomically; return its outcome and the orders, lines and spend added."""
    store = create_empty_store(spark)
    load_whole_archives(
        store, check_archives(_read_archive_files(Dataset(spark, data_dir)))
    )
    snapshot = store.snapshot()
    orders = snapshot.read(ORDERS).selectExpr("file_id AS archive_id", "total_price")
    line_items = snapshot.read(LINE_ITEMS).selectExpr(
        "file_id AS archive_id", "line_item_id"
    )
    return (
        snapshot.read(ARCHIVE_OUTCOMES)
        .unionByName(orders, allowMissingColumns=True)
        .unionByName(line_items, allowMissingColumns=True)
        .groupBy("archive_id")
        .agg(
            F.max("outcome").alias("outcome"),
            count("total_price").alias("orders_added"),
            count("line_item_id").alias("lines_added"),
            sum_amounts("total_price").alias("spend_added"),
        )
    )


def load_archives_append_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load all archives without key checks; return the written tables' control totals."""
    snapshot = bulk_append_archives(
        create_empty_store(spark), stage_archives(Dataset(spark, data_dir))
    )
    return audits.control_totals(snapshot.read).where("row_count > 0")


def load_leading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial-load each archive up to the first file of its second month; return the orders."""
    snapshot = trial_load(
        create_empty_store(spark), _read_archive_files(Dataset(spark, data_dir))
    )
    return snapshot.read(TRIAL_ORDERS).selectExpr(
        *("file_id AS archive_id", "member_pos", "order_pos"),
        *("order_id", "order_month", "processed_at", "total_price"),
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's members and the load target of each daily file."""
    archives = read_folder(spark, stage_archives(Dataset(spark, data_dir)))
    return deliveries.list_archive_members(archive_documents(archives))


def archive_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors, from failed downloads to invalid fields, without loading.

    File-level errors have a null ``order_pos``; archive-level errors also have a null ``member_pos``.
    """
    rejected = build_quarantine_rows(
        check_archives(_read_archive_files(Dataset(spark, data_dir)))
    )
    return rejected.selectExpr(
        *("file_id AS archive_id", "member_pos", "source_file AS member_name"),
        *("order_pos", "order_id", "inline(faults)"),
    )


def archive_month_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many consecutive files of each archive go to each monthly table."""
    return deliveries.find_consecutive_month_runs(
        archive_documents(_read_archive_files(Dataset(spark, data_dir)))
    )


def daily_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates whose daily file is missing, corrupt or empty."""
    data = Dataset(spark, data_dir)
    return deliveries.coverage_by_day(
        archive_documents(_read_archive_files(data)), data.archives()
    )


def _read_archive_files(data: Dataset) -> DeliveredFiles:
    return files_from_rows(download_rows(data.archives()))
