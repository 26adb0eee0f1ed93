"""Predefined analyst reports, written in SQL against a store's views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.functions.file_names import MONTHLY_TABLE_PREFIX
from ordermill.schema import quote_name
from ordermill.storage.store import Snapshot
from ordermill.storage.tables import LINE_ITEMS, ORDERS, Table
from ordermill.storage.views import register_months, register_tables

SALES_BY_LOCALE_SQL = """
WITH ranked_orders AS (
    SELECT *, row_number() OVER (PARTITION BY index ORDER BY file_id) AS copy_no FROM orders
), ranked_lines AS (
    SELECT *, row_number() OVER (PARTITION BY index ORDER BY file_id) AS copy_no
    FROM order_line_item_mapping
), order_units AS (
    SELECT order_id, sum(quantity) AS units FROM ranked_lines WHERE copy_no = 1 GROUP BY order_id
), buyer_months AS (
    -- Summed up before the join with the users, where a busy account would otherwise pile up.
    SELECT o.order_month, o.user_id,
           count(*) AS order_count, sum(o.total_price) AS revenue, sum(l.units) AS units
    FROM ranked_orders o LEFT JOIN order_units l ON l.order_id = o.index
    WHERE o.copy_no = 1
    GROUP BY o.order_month, o.user_id
), locales AS (
    SELECT index, translate(
        trim(customer_locale), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_', 'abcdefghijklmnopqrstuvwxyz-'
    ) AS tag
    FROM user_stats
)
SELECT b.order_month,
       IF(u.tag <> '', u.tag, 'unknown') AS locale,
       sum(b.order_count) AS order_count,
       count(b.user_id) AS buyers,
       CAST(sum(b.revenue) AS decimal(28,2)) AS revenue,
       coalesce(sum(b.units), 0) AS units
FROM buyer_months b LEFT JOIN locales u ON u.index = b.user_id
GROUP BY ALL
"""

_BUYERS_BY_TABLE_SQL = """
SELECT table_name,
       count(DISTINCT user_id) AS distinct_buyers,
       count(DISTINCT index) AS distinct_orders,
       count(DISTINCT index) FILTER (WHERE user_id IS NULL) AS guest_orders
FROM ({monthly_rows})
GROUP BY table_name
"""

_UNDECLARED_FIELD_VALUES_SQL = """
WITH entries AS (
    SELECT {table_name} AS table_name, {amount} AS amount,
           posexplode(array({columns})) AS (place, entry)
    FROM {view}
)
SELECT table_name, place,
       CASE WHEN schema_of_variant(entry) IN ('STRING', 'BOOLEAN', 'BIGINT')
            THEN entry::string END AS value,
       count(*) AS row_count,
       CAST(coalesce(sum(amount), 0) AS decimal(28,2)) AS control_total
FROM entries
WHERE entry IS NOT NULL
GROUP BY ALL
"""


def summarize_undeclared_fields(snapshot: Snapshot) -> DataFrame:
    """Compute row counts and control totals per table, undeclared field column and value.

    Non-integer numbers, arrays and objects are grouped under a null value.
    """
    register_tables(snapshot)

    def summarize_table(table: Table, name_expr: str, amount_expr: str) -> DataFrame:
        fields = list(snapshot.contents(table).fields)
        names = snapshot.store.spark.table(table.name).columns[
            len(snapshot.read(table).columns) :
        ]
        columns = [
            f"CAST({name} AS variant)" for name in [*map(quote_name, names), "NULL"]
        ]
        sql = _UNDECLARED_FIELD_VALUES_SQL.format(
            table_name=name_expr,
            amount=amount_expr,
            columns=", ".join(columns),
            view=table.name,
        )
        field = lit(fields).cast("array<string>")[col("place")].alias("field")
        summary = snapshot.store.spark.sql(sql)
        return summary.select(
            "table_name", field, "value", "row_count", "control_total"
        )

    orders = summarize_table(
        ORDERS, f"'{MONTHLY_TABLE_PREFIX}' || order_month", "total_price"
    )
    return orders.union(
        summarize_table(LINE_ITEMS, f"'{LINE_ITEMS.name}'", "quantity::decimal(28,2)")
    )


def sales_by_locale(snapshot: Snapshot) -> DataFrame:
    """Aggregate monthly orders, buyers, revenue and units by the locale on the buyer's record."""
    register_tables(snapshot)
    return snapshot.store.spark.sql(SALES_BY_LOCALE_SQL)


def buyers_by_month(snapshot: Snapshot) -> DataFrame:
    """Compute exact distinct counts of buyers, orders and guest orders for each monthly table.

    Rows whose ``order_month`` is not ``YYYY_MM`` have no monthly view and are read from ``orders``.
    """
    register_tables(snapshot)
    views = register_months(snapshot)
    fallback_filter = " AND ".join(
        ["true", *(f"order_month <> '{month}'" for month in views)]
    )
    columns = f"'{MONTHLY_TABLE_PREFIX}' || order_month AS table_name, index, user_id"
    sources = [*views.values(), f"orders WHERE {fallback_filter}"]
    selects = [f"SELECT {columns} FROM {source}" for source in sources]
    sql = _BUYERS_BY_TABLE_SQL.format(monthly_rows=" UNION ALL ".join(selects))
    return snapshot.store.spark.sql(sql)
