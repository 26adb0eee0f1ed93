"""Track duplicate records in arrival order, for any number of duplicates per ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, struct

from ordermill.operators.dedup import arrival_order_columns
from ordermill.operators.normalize import explode_lines
from ordermill.operators.ordered import (
    WindowMeasure,
    OrderedGroups,
    first,
    row_number,
    lag,
)

ORDER_POSITION_COLUMNS = ("order_id", "file_id", "file_key", "order_pos")

# A resent order counts as an update if any of these fields changed.
COMPARED_FIELDS = (
    "cancelled_at",
    "closed_at",
    "financial_status",
    "fulfillment_status",
    "line_items",
    "processed_at",
    "total_price",
    "updated_at",
    "user_id",
)


def with_copy_number(df: DataFrame, key: str, **measures: WindowMeasure) -> DataFrame:
    """Add ``copy_no``, the 1-based arrival number per key, and any measures over the same window."""
    groups = OrderedGroups.of(df, by=[key], order=arrival_order_columns(df))
    return groups.with_columns(copy_no=row_number(), **measures).rows


def find_duplicate_ids(orders: DataFrame) -> DataFrame:
    """Return the duplicate orders and line items that a first-record-wins load skips.

    Each row references its ID's first occurrence. Line items of duplicate orders are not checked.
    Rows of kind ``order`` have ``line_pos`` -1.
    """
    first_occurrence = first(struct("file_id", "order_id"))
    line_ids = arrays_zip(col("line_items.id").alias("id")).alias("line_items")
    orders = with_copy_number(
        orders.select(*ORDER_POSITION_COLUMNS, line_ids),
        "order_id",
        original=first_occurrence,
    )
    lines = explode_lines(orders.where("copy_no = 1"))
    lines = with_copy_number(lines, "line_item_id", original=first_occurrence)

    def select_duplicates(
        df: DataFrame, kind: str, line_pos_sql: str, line_item_id_sql: str
    ) -> DataFrame:
        return df.where("copy_no > 1").selectExpr(
            "file_id",
            "order_pos",
            f"{line_pos_sql} AS line_pos",
            f"'{kind}' AS kind",
            "order_id",
            f"CAST({line_item_id_sql} AS bigint) AS line_item_id",
            "original.file_id AS first_file_id",
            "original.order_id AS first_order_id",
        )

    return select_duplicates(orders, "order", "-1", "NULL").unionByName(
        select_duplicates(lines, "line", "line_pos", "line_item_id")
    )


def diff_consecutive_copies(orders: DataFrame) -> DataFrame:
    """Return the fields that changed between each resent order and its previous version."""
    versions = orders.select(*ORDER_POSITION_COLUMNS, *COMPARED_FIELDS)
    previous_version = lag(struct("file_id", *COMPARED_FIELDS))
    change_exprs = [
        f"IF({name} <=> before.{name}, NULL, '{name}')" for name in COMPARED_FIELDS
    ]
    return (
        with_copy_number(versions, "order_id", before=previous_version)
        .where("copy_no > 1")
        .selectExpr(
            "file_id",
            "order_pos",
            "order_id",
            "copy_no",
            f"concat_ws(',', {', '.join(change_exprs)}) AS changed_fields",
            "file_id <=> before.file_id AS same_file",
        )
    )
