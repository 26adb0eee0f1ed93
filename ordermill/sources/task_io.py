"""File access and output batching for the Python steps that run inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

# Map Hadoop object store URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4_096


class TaskFiles:
    """Opens fully qualified Spark paths, caching one connection per file system."""

    def __init__(self) -> None:
        self._systems: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        filesystem, path = self._resolve(location)
        return filesystem.open_input_file(path)

    def own_folder(self, folder: str) -> str:
        """Return this task's output subfolder. Using one per partition keeps folders small."""
        return f"{folder}/{TaskContext.get().partitionId():05d}"

    @contextmanager
    def create(self, folder: str, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically to this task's output subfolder.

        A retried task overwrites the same path, so retries do not create duplicate files.
        """
        filesystem, path = self._resolve(self.own_folder(folder))
        filesystem.create_dir(path)
        temp_path = f"{path}/_draft-{uuid4().hex}"
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except Exception:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, f"{path}/{name}")

    def entries(
        self, location: str, recursive: bool
    ) -> Iterator[tuple[str, int | None]]:
        """Yield (path, size) for a file or a folder's non-hidden entries. Folders have no size."""
        filesystem, path = self._resolve(location)
        file_infos = [filesystem.get_file_info(path)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, recursive=recursive)
            )
        for entry in file_infos:
            relative_path = entry.path[len(path) :]
            if "/_" not in relative_path and "/." not in relative_path:
                yield location + relative_path, entry.size if entry.is_file else None

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, host, path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", location
        ).groups("")
        if (scheme, host) not in self._systems:
            root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
            self._systems[scheme, host] = fs.FileSystem.from_uri(root_uri)
        filesystem, prefix = self._systems[scheme, host]
        return filesystem, prefix.rstrip("/") + path


def expand_rows(
    df: DataFrame,
    expand_fn: Callable[[Record, TaskFiles], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Flat-map rows with ``expand_fn``, emitting the records in Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def expand_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TaskFiles()
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for record in expand_fn(row, files):
                buffer.append(record)
                buffered_bytes += len(record.get("content") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(expand_partition, spark_schema)
