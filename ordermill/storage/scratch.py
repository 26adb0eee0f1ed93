"""Intermediate tables, stored in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ordermill.session import default_settings, is_single_process, read_in_splits
from ordermill.storage.files import TemporaryFolder

# Materializes a DataFrame for the duration of a ``with`` block.
Materializer = Callable[[DataFrame], AbstractContextManager[DataFrame]]

# Sorting orders requires many times their Parquet size in task memory.
SORTED_SPLIT_BYTES = 4 << 20

_FILES_PER_SPLIT = 16
# Cached data is read only a few times, so compression isn't worth the cost. Let AQE coalesce cached
# partitions so that a small batch is not written as hundreds of tiny files.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_folders_in_scope: ContextVar[list[TemporaryFolder]] = ContextVar("folders_in_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_process(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    folder = TemporaryFolder(spark, root, f"ordermill-{label}")
    _folders_in_scope.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so they don't accumulate in streaming jobs."""
    folders: list[TemporaryFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, for_sorting: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back to avoid recomputation and make counts cheap."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    if for_sorting:
        return read_for_sorting(spark, path, df.schema)
    return spark.read.schema(df.schema).parquet(path)


def read_for_sorting(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data in splits small enough for each task to sort its entire partition."""

    def read_parquet(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).parquet(path)

    return read_in_splits(spark, read_parquet, SORTED_SPLIT_BYTES, _FILES_PER_SPLIT)


@contextmanager
def stashed(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but use a scratch table for data too large to cache on executors."""
    with scratch_scope():
        yield materialize(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly, because a job that starts while another is populating it may
    treat it as empty. Only the yielded DataFrame reads from the cache; the input does not.
    """
    # Spark shares a cache entry between identical plans, and unpersisting it resets dependent
    # caches still being populated. A unique, always-true filter isolates this one from other jobs.
    df = df.where(lit(uuid4().hex).isNotNull())
    with default_settings(df.sparkSession, _CACHE_SETTINGS):
        df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
