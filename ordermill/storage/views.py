"""Expose a store's tables as SQL views with analyst-facing names."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from ordermill.functions.file_names import MONTHLY_TABLE_PREFIX
from ordermill.operators.extra_columns import with_extra_columns
from ordermill.schema import make_names_unique
from ordermill.storage.store import Snapshot
from ordermill.storage.tables import (
    ANALYST_KEY,
    ANALYST_TABLES,
    ORDERS,
    QUARANTINE,
    Table,
)

_MONTH_PATTERN = r"[0-9]{4}_[0-9]{2}"


def register_tables(snapshot: Snapshot) -> None:
    """Create the views ``orders``, ``order_line_item_mapping``, ``user_stats``, ``user_staging``.

    Each view's key column is renamed to ``index``. Rejected records are in ``quarantine``. Every
    undeclared field seen by a load becomes a column. All views read from the same snapshot.
    """
    for table in ANALYST_TABLES:
        build_analyst_view(snapshot, table).createOrReplaceTempView(table.name)
    snapshot.read(QUARANTINE).createOrReplaceTempView(QUARANTINE.name)


def register_months(snapshot: Snapshot) -> dict[str, str]:
    """Create an ``orders__YYYY_MM`` view for each month and return the view names by month.

    Queries on these views scan only that month's partition.
    """
    orders = build_analyst_view(snapshot, ORDERS)
    months = [
        month
        for month in snapshot.months(ORDERS)
        if re.fullmatch(_MONTH_PATTERN, month)
    ]
    view_names = {month: MONTHLY_TABLE_PREFIX + month for month in months}
    for month, name in view_names.items():
        orders.where(f"order_month = '{month}'").createOrReplaceTempView(name)
    return view_names


def build_analyst_view(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a table with its key renamed and its undeclared fields appended as columns, in order."""
    df = snapshot.read(table).withColumnRenamed(table.key, ANALYST_KEY)
    return with_extra_columns(df, snapshot.contents(table).fields)


def run_query(
    snapshot: Snapshot, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query against the snapshot's analyst views. Use ``:name`` for named parameters."""
    register_tables(snapshot)
    register_months(snapshot)
    return snapshot.store.spark.sql(sql, args=dict(parameters or {}))


def save_query_result(result_df: DataFrame, path: str) -> DataFrame:
    """Write a query result to a new Parquet directory and read it back.

    Joins often produce duplicate column names, which cannot be written, so duplicates are numbered.
    """
    result_df = result_df.toDF(*make_names_unique(result_df.columns))
    result_df.write.parquet(path)
    return result_df.sparkSession.read.schema(result_df.schema).parquet(path)
