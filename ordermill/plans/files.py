"""Jobs that process the standalone daily JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import profiling
from ordermill.functions.file_names import file_date
from ordermill.loading.folder import USER_ITEMS, ingest_folder
from ordermill.operators.validation import filter_valid_orders
from ordermill.plans.workspace import create_empty_store, stage_files
from ordermill.sources.dataset import Dataset
from ordermill.sources.documents import validate_documents, parse_json_documents
from ordermill.sources.files import read_folder, files_from_rows, loose_file_rows


def files_to_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the files into typed orders with their source file and position.

    Invalid orders are retained with null values.
    """
    files = read_folder(spark, stage_files(Dataset(spark, data_dir)))
    orders = validate_documents(parse_json_documents(files)).where(
        "order_pos IS NOT NULL"
    )
    value_columns = (
        "order_id",
        "user_id",
        "checkout_id",
        "processed_at",
        "total_price",
        "note",
    )
    return orders.withColumn("file_date", file_date("source_file")).selectExpr(
        *("file_id", "order_pos", "file_date", "is_valid"),
        *(
            f"IF(is_valid, {name}, NULL) AS {name}"
            for name in (*value_columns, "line_item_total")
        ),
    )


def load_json_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files, keeping the first record per key; return per-user line and unit totals."""
    folder = stage_files(Dataset(spark, data_dir))
    return ingest_folder(create_empty_store(spark), folder).read(USER_ITEMS)


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order and line item fields, their JSON types, and when they were seen."""
    return profiling.field_inventory(_read_documents(Dataset(spark, data_dir)))


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of all fields that are not in the declared schema."""
    orders = filter_valid_orders(
        validate_documents(_read_documents(Dataset(spark, data_dir)))
    )
    return profiling.explode_extra_fields(orders)


def _read_documents(data: Dataset) -> DataFrame:
    return parse_json_documents(files_from_rows(loose_file_rows(data.files())))
