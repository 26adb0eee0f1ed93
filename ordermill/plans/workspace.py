"""Work folders for the built-in jobs' stores, staged files, exports and models."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from ordermill.sources.dataset import STORED_NAMES, Dataset
from ordermill.sources.downloads import download_rows
from ordermill.sources.files import land, loose_file_rows
from ordermill.storage.files import SharedPath
from ordermill.storage.scratch import create_scratch_folder
from ordermill.storage.store import Store
from ordermill.storage.tables import Table

WORK_DIR_SETTING = "spark.ordermill.workDir"


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a work folder: persistent if ``spark.ordermill.workDir`` is set, otherwise temporary."""
    root = spark.conf.get(WORK_DIR_SETTING, None)
    if not root:
        return create_scratch_folder(spark, label)
    return str(SharedPath(spark, f"{root}/{label}-{uuid4().hex}").ensure_folder())


def create_empty_store(spark: SparkSession) -> Store:
    """Create a store with no tables."""
    return Store(spark, create_work_folder(spark, "store"))


def clone_store(data: Dataset, *tables: Table) -> Store:
    """Create a shallow clone of the dataset's stored tables, or only the given tables.

    The clone references the dataset's files until a table is rewritten, and never modifies them.
    """
    store = create_empty_store(data.spark)
    transaction = store.begin()
    for table in tables or STORED_NAMES:
        transaction.link(table, data.path(STORED_NAMES[table]))
    transaction.commit()
    return store


def stage_archives(data: Dataset) -> str:
    """Write the dataset's downloads to a new folder as ZIP files; return its path."""
    folder = create_work_folder(data.spark, "archives")
    land(download_rows(data.archives()), folder)
    return folder


def stage_files(data: Dataset) -> str:
    """Write the dataset's standalone files to a new folder; return its path."""
    folder = create_work_folder(data.spark, "files")
    land(loose_file_rows(data.files()), folder)
    return folder
