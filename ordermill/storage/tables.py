"""Definitions of the tables maintained by the load jobs."""

from __future__ import annotations

from dataclasses import dataclass

from ordermill.schema import (
    AMOUNT_TYPE,
    MONEY_FIELDS,
    PLAIN_FIELDS,
    PROFILE_FIELDS,
    TIME_FIELDS,
    TOTAL_TYPE,
)

# Alias for each table's key column in the analyst views.
ANALYST_KEY = "index"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, declared schema and key. Tables with a key can be partitioned by month.

    With ``open_schema``, the store tracks the undeclared fields in the ``extra`` column.
    """

    name: str
    columns: dict[str, str]
    key: str | None = None
    by_month: bool = False
    open_schema: bool = False


ORDERS = Table(
    "orders",
    {
        "order_id": "bigint",
        "file_id": "bigint",
        "order_month": "string",
        **PLAIN_FIELDS,
        **dict.fromkeys(MONEY_FIELDS, AMOUNT_TYPE),
        **dict.fromkeys(TIME_FIELDS, "timestamp"),
        "note": "string",
        "extra": "string",
        "line_item_total": "bigint",
    },
    key="order_id",
    by_month=True,
    open_schema=True,
)

LINE_ITEMS = Table(
    "order_line_item_mapping",
    {
        "line_item_id": "bigint",
        "file_id": "bigint",
        "order_id": "bigint",
        "variant_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "extra": "string",
    },
    key="line_item_id",
    open_schema=True,
)

USERS = Table(
    "user_stats",
    {
        "user_id": "bigint",
        **PROFILE_FIELDS,
        "total_orders": "bigint",
        "total_spend": TOTAL_TYPE,
        "min_processed_at": "timestamp",
        "max_processed_at": "timestamp",
        "total_days": "bigint",
    },
    key="user_id",
)

# The latest load's deltas for users who already existed before that load.
USER_STAGING = Table("user_staging", USERS.columns, key="user_id")

# Rejected orders with their full record. Rejected files and archives have a null order_pos.
QUARANTINE = Table(
    "quarantine",
    {
        "file_id": "bigint",
        "origin": "string",
        "member_pos": "int",
        "source_file": "string",
        "order_pos": "int",
        "order_id": "bigint",
        "faults": "array<struct<field:string,problem:string,raw_value:string>>",
        "record": "string",
    },
)

ANALYST_TABLES = (ORDERS, LINE_ITEMS, USERS, USER_STAGING)
