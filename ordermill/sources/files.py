"""Read input files from a folder, a stream or a table.

A *file row* has ``file_id``, ``origin``, ``name``, ``size_bytes`` and ``content``. In a folder, a
file named ``<number>~<name>`` uses the prefix as its ``file_id``, which increases in arrival order.
Files without a numeric prefix are ordered by path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    spark_partition_id,
    url_decode,
    when,
)

from ordermill.functions.file_names import base_name
from ordermill.session import default_settings, read_in_splits
from ordermill.sources.task_io import Record, TaskFiles, expand_rows
from ordermill.storage.files import SharedPath
from ordermill.storage.scratch import create_scratch_folder

# Files above this size are never loaded into a single row. Tasks read them from storage in chunks.
LARGE_FILE_BYTES = 4 << 20
# A task holds all of its small files in memory while extracting and parsing them.
BYTES_PER_TASK = 4 << 20

# By default, a file stream ignores files last modified more than a week before the newest one.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_FILES_PER_TASK = 500
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCAN_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_NUMBER_PREFIX = r"^(-?\d+)~"


@dataclass(frozen=True)
class DeliveredFiles:
    """File rows split by size. Large files, if there are any, have a ``path`` and no content."""

    small: DataFrame
    large: DataFrame | None = None


def read_folder(spark: SparkSession, location: str) -> DeliveredFiles:
    """Read a folder recursively, or a single file, skipping hidden files.

    Spark's scan omits zero-byte files, but an empty export is an error that must be reported.
    These files are recovered from the scan's input file listing.
    """

    def read_binary_files(session: SparkSession) -> DataFrame:
        reader = session.read.format("binaryFile").schema(_SCAN_SCHEMA)
        return reader.option("recursiveFileLookup", True).load(_escape_glob(location))

    scan_df = read_in_splits(spark, read_binary_files, BYTES_PER_TASK, _FILES_PER_TASK)
    size_stats = _sizes(scan_df)
    files = _split_by_size(_with_file_metadata(scan_df), size_stats)
    input_files = scan_df._jdf.inputFiles()
    if len(input_files) == size_stats.files:
        return files
    # Join the URIs in the JVM to fetch them in a single Py4J call.
    joined_uris = spark._jvm.org.apache.hadoop.util.StringUtils.join("\n", input_files)
    uris = pa.table({"uri": joined_uris.split("\n")})
    path = url_decode(replace("uri", lit("+"), lit("%2B")))
    path = regexp_replace(path, r"^(\w+):///", "$1:/").alias("path")
    empty_files_df = (
        spark.createDataFrame(uris).select(path).join(scan_df, "path", "left_anti")
    )
    return add_small_files(files, _empty_file_rows(empty_files_df))


def watch_folder(spark: SparkSession, location: str) -> DataFrame:
    """Stream new files under a folder. Pass each micro-batch to ``files_from_micro_batch``."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.format("binaryFile").schema(_SCAN_SCHEMA)
        return reader.options(**WATCH_OPTIONS).load(_escape_glob(location))

    return _file_rows(
        read_in_splits(spark, read_stream, BYTES_PER_TASK, _FILES_PER_TASK)
    )


def files_from_micro_batch(
    batch_df: DataFrame, location: str
) -> tuple[DeliveredFiles, DataFrame]:
    """Return the micro-batch's files and rows for all zero-byte files, which streams never emit."""
    empty_files_df = _list_files(batch_df.sparkSession, location).where("length = 0")
    return _split_by_size(batch_df, _sizes(batch_df, "size_bytes")), _empty_file_rows(
        empty_files_df
    )


def add_small_files(files: DeliveredFiles, small_df: DataFrame) -> DeliveredFiles:
    """Return ``files`` with ``small_df`` appended to its small files."""
    return DeliveredFiles(files.small.unionByName(small_df), files.large)


def files_from_rows(rows: DataFrame) -> DeliveredFiles:
    """Build ``DeliveredFiles`` from file rows stored in a table.

    A few compressed Parquet row groups can contain a lot of JSON, so the rows are repartitioned
    when they would overload a task or leave most cores idle. Large files are staged in shared
    storage to be read in chunks.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    is_large = col("size_bytes") > LARGE_FILE_BYTES
    cost = when(is_large, 0).otherwise(
        col("size_bytes") + BYTES_PER_TASK // _FILES_PER_TASK
    )
    split_stats_df = rows.groupBy(spark_partition_id()).agg(
        F.max("size_bytes").alias("largest"), F.sum(cost).alias("weight")
    )
    num_splits, max_file_bytes, max_split_cost, total_cost = split_stats_df.selectExpr(
        "count(*)", "max(largest)", "ifnull(max(weight), 0)", "ifnull(sum(weight), 0)"
    ).first()

    small_df = rows.where(~is_large)
    if 2 * num_splits <= parallelism or max_split_cost > BYTES_PER_TASK:
        small_df = small_df.repartition(
            max(parallelism, 1 + total_cost // BYTES_PER_TASK), "file_id"
        )
    if max_file_bytes is None or max_file_bytes <= LARGE_FILE_BYTES:
        return DeliveredFiles(small_df)
    folder = create_scratch_folder(spark, "large-files")
    land(rows.where(is_large), folder)
    origins_df = rows.select("file_id", "origin", "name")
    large_df = (
        read_folder(spark, folder)
        .large.drop("origin", "name")
        .join(origins_df, "file_id")
    )
    return DeliveredFiles(small_df, large_df)


def loose_file_rows(files_df: DataFrame) -> DataFrame:
    """Convert a table of landed files (``file_id``, ``file_path``, ``body``) to file rows."""
    return files_df.selectExpr(
        "file_id",
        "file_path AS origin",
        "file_path AS name",
        "CAST(coalesce(octet_length(body), 0) AS bigint) AS size_bytes",
        "CAST(body AS binary) AS content",
    )


def land(rows: DataFrame, folder: str) -> None:
    """Write each file row to a file in ``folder``, prefixed with its ID to avoid collisions."""
    target_folder = str(SharedPath(rows.sparkSession, folder).ensure_folder())

    def write_file(row: Record, files: TaskFiles) -> Iterator[Record]:
        with files.create(
            target_folder, numbered_name(row["file_id"], row["name"])
        ) as stream:
            stream.write(row["content"] or b"")
        yield {"file_id": row["file_id"]}

    name = regexp_replace(base_name("name"), "[^A-Za-z0-9.-]", "+")
    portable_name = when(length(name) <= 200, name).otherwise(md5(name))
    output_df = rows.select("file_id", portable_name.alias("name"), "content")
    with default_settings(
        rows.sparkSession, {_ARROW_BATCH_SETTING: str(BYTES_PER_TASK // 2)}
    ):
        expand_rows(output_df, write_file, "file_id bigint").write.format("noop").mode(
            "append"
        ).save()


def numbered_name(file_id: int, name: str) -> str:
    """Prefix a file name with its ``file_id`` to preserve arrival order."""
    return f"{file_id}~{name}"


def _escape_glob(location: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


def _sizes(files_df: DataFrame, size: str = "length") -> Row:
    return files_df.selectExpr(
        "count(*) AS files", f"ifnull(max({size}), 0) AS most"
    ).first()


def _split_by_size(rows: DataFrame, size_stats: Row) -> DeliveredFiles:
    is_large = col("size_bytes") > LARGE_FILE_BYTES
    small_df = rows.where(~is_large)
    if size_stats.most <= LARGE_FILE_BYTES:
        return DeliveredFiles(small_df)
    large_df = rows.where(is_large).drop("content").withColumn("path", col("origin"))
    return DeliveredFiles(small_df, large_df)


def _empty_file_rows(paths_df: DataFrame) -> DataFrame:
    return _with_file_metadata(
        paths_df.selectExpr("path", "0L AS length", "X'' AS content")
    )


def _file_rows(scan_df: DataFrame) -> DataFrame:
    """Build file rows. The length filter is pushed down, so large file content is never loaded."""
    is_large = col("length") > LARGE_FILE_BYTES
    large_df = scan_df.where(is_large).drop("content")
    return _with_file_metadata(
        scan_df.where(~is_large).unionByName(large_df, allowMissingColumns=True)
    )


def _with_file_metadata(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(
        regexp_extract(base_name("path"), _NUMBER_PREFIX, 1)
        .try_cast("bigint")
        .alias("file_id"),
        col("path").alias("origin"),
        regexp_replace(base_name("path"), _NUMBER_PREFIX, "").alias("name"),
        col("length").alias("size_bytes"),
        "content",
    )


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    """List file paths and lengths, using one task for the root and parallel tasks for subfolders."""

    def list_entries(
        row: Record, files: TaskFiles, recursive: bool
    ) -> Iterator[Record]:
        if row["length"] is not None:
            yield row
        else:
            yield from (
                {"path": p, "length": n}
                for p, n in files.entries(row["path"], recursive)
            )

    schema = "path string, length bigint"
    root_df = spark.sql(
        "SELECT ? AS path, bigint(NULL) AS length", [str(SharedPath(spark, location))]
    )
    top_level_df = expand_rows(root_df, partial(list_entries, recursive=False), schema)
    top_level_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return expand_rows(
        top_level_df, partial(list_entries, recursive=True), schema
    ).where("length IS NOT NULL")
