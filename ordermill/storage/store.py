"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<table>/write=<id>``, and nothing is ever overwritten. A
numbered JSON file in ``commits/`` then lists the directories that make up each table. Readers use
the latest commit, so uncommitted output from an interrupted job is invisible. The store never
deletes data; ``Store.unreferenced`` lists the directories that can be cleaned up.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from ordermill.operators.extra_columns import discover_extra_fields, merge_fields
from ordermill.operators.joins import estimated_bytes
from ordermill.schema import to_ddl, quote_name
from ordermill.session import run_concurrently
from ordermill.storage.files import SharedPath
from ordermill.storage.scratch import read_for_sorting
from ordermill.storage.tables import Table

BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 4_096

_MONTH, _BUCKET = "order_month", "key_bucket"
_WRITERS_PER_MONTH = 8
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed; retry the job."""


@dataclass(frozen=True)
class _TableManifest:
    """A table's metadata in one commit: its schema, managed directories and linked Parquet paths.

    ``fields`` maps the undeclared fields seen so far to their types. If ``buckets`` is above 1,
    each directory holds one hash bucket.
    """

    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    fields: dict[str, str] = field(default_factory=dict)
    buckets: int = 1


class Store:
    """Versioned tables under ``root``. A store that does not exist yet reads as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._commits = self.root / "commits"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest), isolated from later commits."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        commit = json.loads(self._commit_file(version).read_text())
        tables = {
            name: _TableManifest(**manifest)
            for name, manifest in commit["tables"].items()
        }
        return Snapshot(self, version, tables, commit["progress"])

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of a table; see :meth:`Snapshot.read`."""
        return self.snapshot().read(table, months)

    def begin(self) -> Transaction:
        """Start a transaction based on the latest commit."""
        return Transaction(self.snapshot())

    def history(self, report_columns: Mapping[str, str]) -> DataFrame:
        """Return the version and report fields of each commit that has a report."""
        schema = f"version bigint, report struct<{to_ddl(report_columns)}>"
        commits = self.spark.read.schema(schema).json(
            str(self._commits.ensure_folder())
        )
        return commits.where("report IS NOT NULL").select("version", "report.*")

    def unreferenced(self, keep_versions: int = 1) -> list[str]:
        """List the managed directories not referenced by the last ``keep_versions`` commits.

        They are safe to delete while no job is writing. Linked data is never included.
        """
        latest = self._latest_version()
        versions = range(max(latest - max(keep_versions, 1), 0) + 1, latest + 1)
        referenced = {
            path
            for version in versions
            for name, manifest in self.snapshot(version).tables.items()
            for path in [
                *(f"{self.root}/{name}/{f}" for f in manifest.folders),
                *manifest.linked,
            ]
        }
        ancestors = {
            path.rsplit("/", depth)[0] for path in referenced for depth in (1, 2)
        } - referenced

        def find_unreferenced(folder: SharedPath) -> list[str]:
            if str(folder) not in ancestors:
                return [] if str(folder) in referenced else [str(folder)]
            return [
                path
                for name in folder.names()
                for path in find_unreferenced(folder / name)
            ]

        table_dirs = [self.root / name for name in self.root.names()]
        write_dirs = [
            t / name
            for t in table_dirs
            for name in t.names()
            if name.startswith("write=")
        ]
        return [
            path for write_dir in write_dirs for path in find_unreferenced(write_dir)
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on gapless commit numbers."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{version:010d}.json"

    def _record(self, commit: dict[str, Any]) -> None:
        try:
            self._commit_file(commit["version"]).create_with_text(
                json.dumps(commit, default=str)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed during this job"
            ) from error


@dataclass(frozen=True)
class Snapshot:
    """All tables at one version. ``progress`` maps each stream to its last committed batch ID."""

    store: Store
    version: int
    tables: Mapping[str, _TableManifest]
    progress: Mapping[str, int]

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a table, pruning partitions to ``months`` if given.

        A table that was never written reads as empty, with its declared schema. Missing or
        corrupt files raise an error. Columns added later are null in older rows.
        """
        spark = self.store.spark
        manifest = self.contents(table)
        schema, dfs = to_ddl(manifest.columns), []
        folders = [
            f
            for f in manifest.folders
            if months is None or _parse_partition_month(f) in months
        ]
        if folders:
            base_path = f"{self.store.root}/{table.name}"
            reader = spark.read.schema(schema)
            if table.by_month:
                reader = reader.schema(f"{schema}, write string").option(
                    "basePath", base_path
                )
            managed_df = reader.parquet(
                *(f"{base_path}/{folder}" for folder in folders)
            )
            # Spark reads an empty-string partition value back as null.
            overrides = (
                {_MONTH: f"coalesce({_MONTH}, '') AS {_MONTH}"}
                if table.by_month
                else {}
            )
            dfs.append(
                managed_df.selectExpr(
                    *(overrides.get(n, quote_name(n)) for n in manifest.columns)
                )
            )
        for path in manifest.linked:
            linked_df = spark.read.schema(schema).parquet(path)
            dfs.append(
                linked_df
                if months is None
                else linked_df.where(linked_df[_MONTH].isin(*months))
            )
        if dfs:
            return reduce(DataFrame.unionByName, dfs)
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS {quote_name(n)}"
            for n, sql_type in manifest.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def months(self, table: Table) -> list[str]:
        """List the non-empty months of a month-partitioned table. Only linked data is scanned."""
        manifest = self.contents(table)
        months = {_parse_partition_month(folder) for folder in manifest.folders}
        for path in manifest.linked:
            linked_df = self.store.spark.read.schema(f"{_MONTH} string").parquet(path)
            months.update(
                row[_MONTH] for row in linked_df.select(_MONTH).distinct().collect()
            )
        return sorted(months)

    def added_since(self, earlier: Snapshot) -> Snapshot:
        """Return an incremental snapshot containing only the rows written after ``earlier``."""
        tables = {}
        for name, manifest in self.tables.items():
            old_folders = (
                set(earlier.tables[name].folders) if name in earlier.tables else set()
            )
            new_folders = [
                folder for folder in manifest.folders if folder not in old_folders
            ]
            tables[name] = _TableManifest(manifest.columns, new_folders)
        return Snapshot(self.store, self.version, tables, self.progress)

    def contents(self, table: Table) -> _TableManifest:
        """Return the table's manifest, or an empty one if the table was never written."""
        return self.tables.get(table.name, _TableManifest(table.columns))


class Transaction:
    """Writes that stay invisible until :meth:`commit`. Different tables can be written in parallel.

    Each write returns a DataFrame over the written files, for counting or further processing.
    """

    def __init__(self, base: Snapshot) -> None:
        self.base = base
        self.spark = base.store.spark
        self._tables = dict(base.tables)
        self._progress = dict(base.progress)

    def append(
        self, table: Table, df: DataFrame, origin: DataFrame | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name. New columns are added to the table's schema.

        If ``df`` was selected from an ``origin`` that is cheap to read, undeclared fields are
        discovered from ``origin`` concurrently with the write, rather than afterwards.
        """
        return self._write(table, df, self.pending().contents(table), origin=origin)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``, which may be derived from that table."""
        fields = self.pending().contents(table).fields
        return self._write(table, df, _TableManifest(table.columns, fields=fields))

    def clear(self, table: Table) -> None:
        """Truncate a table as a metadata-only operation."""
        self._tables[table.name] = _TableManifest(table.columns)

    def update(
        self,
        table: Table,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the hash buckets for the given keys by applying ``transform`` to their rows.

        Files in other buckets are untouched. A table that is not yet bucketed, or has outgrown
        its bucket count, is fully rewritten with enough buckets for its size.
        """
        manifest = self.pending().contents(table)
        current_df = self.pending().read(table)
        target_buckets = min(
            1 << (estimated_bytes(current_df) // BUCKET_BYTES).bit_length(), MAX_BUCKETS
        )
        if manifest.buckets == 1 or target_buckets > 2 * manifest.buckets:
            base_manifest = _TableManifest(table.columns, fields=manifest.fields)
            return self._write(
                table, transform(current_df), base_manifest, target_buckets
            )
        bucket_rows = (
            keys_df.select(_bucket_id(table, manifest.buckets)).distinct().collect()
        )
        bucket_names = {f"{_BUCKET}={row[0]}" for row in bucket_rows}
        affected_folders = [
            folder
            for folder in manifest.folders
            if folder.rpartition("/")[2] in bucket_names
        ]
        pruned_snapshot = replace(
            self.pending(),
            tables={table.name: replace(manifest, folders=affected_folders)},
        )
        base_manifest = replace(
            manifest, folders=sorted({*manifest.folders} - {*affected_folders})
        )
        return self._write(
            table,
            transform(pruned_snapshot.read(table)),
            base_manifest,
            manifest.buckets,
        )

    def replace_months(
        self, table: Table, months: Collection[str], df: DataFrame
    ) -> DataFrame:
        """Overwrite the given month partitions with ``df``, leaving other partitions untouched."""
        manifest = self.pending().contents(table)
        if manifest.linked:
            raise ValueError(
                f"{table.name} has linked data, which is not laid out by month"
            )
        retained_folders = [
            folder
            for folder in manifest.folders
            if _parse_partition_month(folder) not in months
        ]
        return self._write(table, df, replace(manifest, folders=retained_folders))

    def link(self, table: Table, path: str) -> None:
        """Add existing Parquet data to a table without copying it. The data is never modified."""
        manifest = self.pending().contents(table)
        linked_paths = [*manifest.linked, str(SharedPath(self.spark, path))]
        self._tables[table.name] = replace(manifest, linked=linked_paths, buckets=1)

    def mark_progress(self, stream_name: str, delivery: int) -> None:
        """Record ``delivery`` as the stream's last processed batch ID in this commit."""
        self._progress[stream_name] = delivery

    def pending(self) -> Snapshot:
        """Return a snapshot that includes this transaction's uncommitted changes."""
        version = self.base.version + 1
        return Snapshot(
            self.base.store, version, dict(self._tables), dict(self._progress)
        )

    def commit(self, report: Mapping[str, Any] | None = None) -> Snapshot:
        """Commit all writes atomically and record ``report`` in the store's history."""
        snapshot = self.pending()
        tables = {name: asdict(manifest) for name, manifest in snapshot.tables.items()}
        snapshot.store._record(
            dict(
                version=snapshot.version,
                report=report,
                progress=snapshot.progress,
                tables=tables,
            )
        )
        return snapshot

    def _write(
        self,
        table: Table,
        df: DataFrame,
        base_manifest: _TableManifest,
        buckets: int = 1,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        columns = _evolve_schema(table, base_manifest.columns, dict(df.dtypes))
        write_dir = f"write={uuid4().hex}"
        path = self.base.store.root / f"{table.name}/{write_dir}"

        def write_parquet() -> DataFrame:
            _writer(table, df, buckets).parquet(str(path))
            return self.spark.read.schema(df.schema).parquet(str(path)).drop(_BUCKET)

        if not table.open_schema or "extra" not in df.columns:
            written_df, extra_fields = write_parquet(), {}
        elif origin is None:
            written_df = write_parquet()
            extra_fields = discover_extra_fields(
                read_for_sorting(self.spark, str(path), df.schema)
            )
        else:
            written_df, extra_fields = run_concurrently(
                self.spark, write_parquet, lambda: discover_extra_fields(origin)
            )

        is_partitioned = table.by_month or buckets > 1
        folders = base_manifest.folders + (
            [f"{write_dir}/{n}" for n in path.names()]
            if is_partitioned
            else [write_dir]
        )
        fields = merge_fields(base_manifest.fields, extra_fields)
        self._tables[table.name] = _TableManifest(
            columns, folders, base_manifest.linked, fields, buckets
        )
        return written_df


def _writer(table: Table, df: DataFrame, buckets: int) -> DataFrameWriter:
    if table.by_month:
        return _rebalance_by_month(df, table.key).write.partitionBy(_MONTH)
    if buckets > 1:
        bucketed_df = df.withColumn(_BUCKET, _bucket_id(table, buckets))
        return bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET)
    return df.write


def _bucket_id(table: Table, buckets: int) -> Column:
    return pmod(xxhash64(table.key), lit(buckets))


def _rebalance_by_month(df: DataFrame, key: str) -> DataFrame:
    """Salt each month across writers. Rebalancing merges small partitions and splits large ones."""
    salted_df = df.withColumn("_writer", pmod(xxhash64(key), lit(_WRITERS_PER_MONTH)))
    return salted_df.hint("rebalance", _MONTH, "_writer").drop("_writer")


def _evolve_schema(
    table: Table, columns: dict[str, str], incoming: dict[str, str]
) -> dict[str, str]:
    for name, sql_type in incoming.items():
        if columns.get(name, sql_type) != sql_type:
            raise TypeError(f"{table.name}.{name} is {columns[name]}, not {sql_type}")
    return {**columns, **incoming}


def _parse_partition_month(folder: str) -> str:
    month = unquote(folder.rpartition("=")[2])
    return "" if month == _DEFAULT_PARTITION else month
