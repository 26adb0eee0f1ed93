"""Parse daily JSON files, ``{"orders": [...]}``, into document rows and validate their orders.

A *document row* contains file metadata (``file_id``, ``origin``, ``member_pos``, ``source_file``,
``size_bytes``, ``file_key``, ``file_status``) and an ``orders`` array. A large file spans several
rows, each holding a chunk of orders starting at ``first_pos``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    try_validate_utf8,
    when,
)

from ordermill.functions.evaluation import pushdown_barrier
from ordermill.functions.exact_json import EXACT_RECORD
from ordermill.functions.file_names import (
    file_date,
    file_month,
    is_daily_file,
    month_of_name,
)
from ordermill.functions.json_orders import (
    line_fields,
    mistyped_fields,
    top_level_fields,
    parse_orders,
    raw_columns,
    parse_orders_exact,
)
from ordermill.operators.dedup import keep_first
from ordermill.operators.validation import FileStatus, validate_orders
from ordermill.sources.files import DeliveredFiles
from ordermill.sources.splitting import split_document
from ordermill.sources.task_io import Record, TaskFiles, expand_rows
from ordermill.storage.scratch import materialize

# Unparsed chunks. ``file_status`` is set only when it is known without inspecting the content.
CHUNK_SCHEMA = (
    "file_id bigint, origin string, member_pos int, source_file string, size_bytes bigint, "
    "file_status string, first_pos int, array_no int, is_last boolean, content binary"
)
_FILE_COLUMNS = (
    "file_id",
    "origin",
    "member_pos",
    "source_file",
    "file_key",
    "file_status",
)


def parse_json_documents(files: DeliveredFiles) -> DataFrame:
    """Parse standalone JSON files into document rows."""
    small_files_df = files.small.selectExpr(
        "*",
        "CAST(NULL AS int) AS member_pos",
        "name AS source_file",
        "CAST(NULL AS string) AS file_status",
        "0 AS first_pos",
        "0 AS array_no",
        "true AS is_last",
    )
    documents_df = parse_whole_files(small_files_df)
    if files.large is None:
        return documents_df
    chunks_df = expand_rows(
        force_repartition(files.large, "path"), _read_in_chunks, CHUNK_SCHEMA
    )
    return documents_df.unionByName(parse_split_files(chunks_df))


def parse_whole_files(chunks_df: DataFrame) -> DataFrame:
    """Parse each ``CHUNK_SCHEMA`` row independently, without a shuffle."""
    is_daily = is_daily_file("source_file")
    text = when(is_daily, try_validate_utf8(col("content").cast("string")))
    parsed_df = chunks_df.withColumn("text", text)
    parsed_df = parsed_df.select(
        "*", pushdown_barrier(parse_orders(col("text"))).alias("parsed")
    )
    orders = coalesce("parsed", parse_orders_exact(when(isnull("parsed"), col("text"))))
    status = (
        when(~is_daily, FileStatus.SKIPPED)
        .when(isnull("orders"), FileStatus.UNREADABLE)
        .when(size("orders") == 0, FileStatus.EMPTY)
        .otherwise(FileStatus.ORDERS)
    )
    return parsed_df.select("*", pushdown_barrier(orders).alias("orders")).select(
        *("file_id", "origin", "member_pos", "source_file", "size_bytes"),
        struct(delivery_key().alias("delivery"), "member_pos").alias("file_key"),
        coalesce("file_status", status).alias("file_status"),
        *("first_pos", "array_no", "is_last", "orders"),
    )


def parse_split_files(chunks_df: DataFrame) -> DataFrame:
    """Parse chunks of large files in parallel. One malformed chunk marks its file unreadable."""
    repartitioned_df = force_repartition(
        chunks_df, "file_id", "origin", "member_pos", "first_pos"
    )
    parsed_df = materialize(parse_whole_files(repartitioned_df), for_sorting=True)
    documents_df = propagate_failure_status(
        parsed_df, col("file_key"), FileStatus.UNREADABLE
    )
    last_array_df = parsed_df.where("is_last AND array_no > 0").selectExpr(
        "file_key", "array_no AS last"
    )
    if last_array_df.isEmpty():
        return documents_df
    documents_df = documents_df.join(last_array_df, "file_key", "left")
    return documents_df.where("is_last OR last IS NULL OR array_no = last").drop("last")


def propagate_failure_status(
    documents_df: DataFrame, group_key: Column, status: str
) -> DataFrame:
    """Collapse each group containing a row with ``status`` to a single row with that status."""
    keyed_df = documents_df.withColumn("_unit", group_key)
    failures_df = keyed_df.where(col("file_status") == status).drop("orders")
    failed_groups_df = materialize(keep_first(failures_df, ["_unit"], ["first_pos"]))
    if failed_groups_df.isEmpty():
        return documents_df
    return (
        keyed_df.join(failed_groups_df, "_unit", "left_anti")
        .unionByName(
            failed_groups_df.withColumn("is_last", lit(True)), allowMissingColumns=True
        )
        .drop("_unit")
    )


def force_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition with an explicit count so AQE cannot coalesce small but expensive partitions."""
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(num_partitions, 2 * spark.sparkContext.defaultParallelism), *columns
    )


def delivery_key() -> Column:
    """Build a file or archive key that sorts by arrival: ``file_id``, falling back to the path."""
    return struct("file_id", when(isnull("file_id"), col("origin")).alias("path"))


def summarize_files(documents_df: DataFrame) -> DataFrame:
    """Return one row per file with its date, month and, if readable, its order count."""
    return documents_df.where("is_last").select(
        *_FILE_COLUMNS,
        "size_bytes",
        file_date("source_file").alias("file_date"),
        file_month("source_file").alias("order_month"),
        (col("first_pos").cast("bigint") + array_size("orders")).alias("order_count"),
    )


def explode_orders(documents_df: DataFrame) -> DataFrame:
    """Explode orders to one row per ``element``. Files without orders keep one row with nulls."""
    exploded_df = documents_df.select(
        "*", posexplode_outer("orders").alias("offset", "element")
    )
    return exploded_df.selectExpr(
        *_FILE_COLUMNS, "first_pos + offset AS order_pos", "element"
    )


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Return validation results for every order and for every file without orders."""
    raw_df = (
        explode_orders(documents_df)
        .withColumn("fields", top_level_fields(col("element")))
        .withColumn("lines", line_fields(col("fields")))
        .select(*_FILE_COLUMNS, "order_pos", *_raw_columns())
    )
    invalid_record = when(~col("is_valid"), coalesce("exact_record", "record"))
    return (
        validate_orders(raw_df)
        .withColumn("record", invalid_record)
        .drop("exact_record")
    )


@cache
def _raw_columns() -> list[Column]:
    fields, lines = col("fields"), col("lines")
    return [
        *raw_columns(fields, lines),
        mistyped_fields(fields, lines).alias("mistyped"),
        col("element").alias("record"),
        fields[EXACT_RECORD].cast("string").alias("exact_record"),
    ]


def _read_in_chunks(row: Record, files: TaskFiles) -> Iterator[Record]:
    metadata = {**row, "source_file": row["name"]}
    if month_of_name(row["name"]) is None:
        yield {**metadata, "first_pos": 0, "is_last": True}
        return
    with files.open(row["path"]) as stream:
        for chunk in split_document(stream):
            yield {**metadata, **chunk}
