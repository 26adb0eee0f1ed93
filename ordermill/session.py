"""Create and configure Spark sessions, and run independent Spark jobs concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and display. Results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def small_shuffles(
    spark: SparkSession, min_partitions: int, max_bytes: int
) -> Iterator[None]:
    """Temporarily enforce a minimum initial partition count and a maximum advisory size for AQE.

    Unlike ``repartition``, this lets partial aggregations and group limits reduce the rows of a
    skewed key before the shuffle.
    """
    previous = {
        k: spark.conf.get(k, None)
        for k in (_INITIAL_PARTITIONS_SETTING, _ADVISORY_SIZE_SETTING)
    }
    num_partitions = int(
        previous[_INITIAL_PARTITIONS_SETTING]
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    spark.conf.set(_INITIAL_PARTITIONS_SETTING, max(min_partitions, num_partitions))
    spark.conf.set(
        _ADVISORY_SIZE_SETTING,
        min(max_bytes, _get_setting_bytes(spark, _ADVISORY_SIZE_SETTING)),
    )
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_in_splits(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    max_bytes: int,
    max_files: int,
) -> DataFrame:
    """Create a batch or streaming file scan limited to ``max_bytes`` and ``max_files`` per task.

    Split sizes come from the session that created the scan, regardless of when it runs.
    ``read_fn`` therefore gets an isolated session, leaving the caller's other scans unaffected.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # A streaming session also lists application-level settings, which cannot be set at runtime.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    split_bytes = min(max_bytes, _get_setting_bytes(spark, _SPLIT_SETTING))
    scan_session.conf.set(_SPLIT_SETTING, split_bytes)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes", max(split_bytes // max_files, 1)
    )
    if scan_session.conf.get(LISTING_TASKS_SETTING, None) is None:
        scan_session.conf.set(
            LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
        )

    view_name = f"scan_{uuid4().hex}"
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps the cluster busy while a job waits on straggler tasks. All actions have finished by
    the time this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_setting_bytes(spark: SparkSession, key: str) -> int:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return parse_bytes(spark.conf.get(key))
