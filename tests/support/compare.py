"""Compare results as multisets of rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    df = df.select(*columns or df.columns)
    return [tuple(row.values()) for row in collect_records(df.orderBy(*df.columns))]


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the dataset as dicts, without Spark."""
    return collect_records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the dataset's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets. Extra fields in ``expected`` are ignored."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_rows = collect_records(table)
    columns = table.column_names
    actual_counts, expected_counts = (
        Counter(
            tuple(_normalize_for_comparison(row[name]) for name in columns)
            for row in rows
        )
        for rows in (actual_rows, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{columns}\nsurplus: {extra[:5]}\nlacking: {missing[:5]}"


def _to_naive_utc(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _normalize_for_comparison(value: Any) -> Any:
    return float(f"{value:.12g}") if isinstance(value, float) else value
