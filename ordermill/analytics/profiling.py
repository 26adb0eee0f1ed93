"""Data profiling for an export: fields, types, null counts and value distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    explode_outer,
    expr,
    grouping,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from ordermill.functions.exact_json import EXACT_EXTRA, EXACT_RECORD
from ordermill.functions.file_names import file_date
from ordermill.functions.json_orders import (
    json_lines,
    json_members,
    json_string,
    json_type,
    top_level_fields,
)
from ordermill.functions.line_items import unit_count
from ordermill.functions.times import (
    inclusive_day_span,
    format_utc,
    is_time,
    time_of_day,
    to_instant,
    to_local_time,
    utc_wall_time,
)
from ordermill.schema import TIME_FIELDS
from ordermill.sources.documents import explode_orders
from ordermill.sources.feed import FEED_FIELDS

_ARRIVAL_ORDER_COLUMNS = ("batch_no", "file_id", "order_pos")


def preview(feed: DataFrame, head: int = 100, nth: int = 10) -> DataFrame:
    """Return the first ``head`` rows, row ``nth`` and the first multi-line order, by arrival order.

    Each row has a ``pick`` label and a zero-based ``row_no``. Avoids a global sort of the feed.
    """
    first_rows = feed.orderBy(*_ARRIVAL_ORDER_COLUMNS).limit(max(head, nth + 1))
    row_no = (
        row_number().over(Window.orderBy(*_ARRIVAL_ORDER_COLUMNS)).cast("bigint") - 1
    )
    labels_expr = (
        f"array(IF(row_no < {head}, 'head', NULL), IF(row_no = {nth}, 'nth', NULL))"
    )
    preview_rows = first_rows.withColumn("row_no", row_no).selectExpr(
        f"explode(array_compact({labels_expr})) AS pick", "*"
    )

    multi_line_key = (
        feed.where("array_size(line_items) > 1")
        .select(*_ARRIVAL_ORDER_COLUMNS)
        .orderBy(*_ARRIVAL_ORDER_COLUMNS)
        .first()
    )
    if multi_line_key is None:
        return preview_rows
    is_earlier = struct(*_ARRIVAL_ORDER_COLUMNS) < struct(
        *(lit(multi_line_key[n]).alias(n) for n in _ARRIVAL_ORDER_COLUMNS)
    )
    multi_line_order = feed.where(
        f"file_id = {multi_line_key.file_id} AND order_pos = {multi_line_key.order_pos}"
    ).withColumns(
        {"pick": lit("first_multi_line"), "row_no": lit(feed.where(is_earlier).count())}
    )
    return preview_rows.unionByName(multi_line_order)


def null_profile(feed: DataFrame) -> DataFrame:
    """Count null and empty values per batch and field in a single pass."""

    def count_missing(name: str, sql_type: str) -> Column:
        empty_predicates = {
            "string": f"{name} = ''",
            "array": f"array_size({name}) = 0",
        }
        return expr(
            f"struct('{name}' AS field, count_if({name} IS NULL) AS null_count, "
            f"count_if({empty_predicates.get(sql_type.partition('<')[0], 'false')}) AS empty_count)"
        )

    field_stats = array(
        *(count_missing(name, sql_type) for name, sql_type in FEED_FIELDS.items())
    )
    return (
        feed.groupBy("batch_no")
        .agg(count("*").alias("row_count"), field_stats.alias("fields"))
        .select("*", inline("fields"))
        .selectExpr(
            *("batch_no", "field", "row_count", "null_count", "empty_count"),
            "null_count / row_count AS null_share",
            "2 * null_count > row_count AS mostly_null",
        )
    )


def local_and_utc_times(feed: DataFrame) -> DataFrame:
    """Parse each feed timestamp to UTC and the buyer's local time. Malformed values become null."""
    text = col("text")
    return (
        feed.unpivot(["file_id", "order_pos"], list(TIME_FIELDS), "field", "text")
        .where("text IS NOT NULL")
        .withColumn("text", when(is_time(text), text))
        .withColumns({"utc_time": to_instant(text), "local_time": to_local_time(text)})
        .withColumn("utc_wall", utc_wall_time("utc_time"))
        .select(
            *("file_id", "order_pos", "field", "utc_time", "local_time"),
            expr(
                "CAST((local_time - utc_wall) div INTERVAL 1 MINUTE AS int) AS offset_minutes"
            ),
            time_of_day(col("local_time")).alias("local_clock"),
            time_of_day(col("utc_wall")).alias("utc_clock"),
        )
    )


def frequency_tables(orders: DataFrame) -> DataFrame:
    """Compute value counts for cancellation time and for each user's day span and total units."""
    aggregates = (
        orders.withColumn("units", unit_count(col("line_items")))
        .groupingSets([["user_id"], ["cancelled_at"]], "user_id", "cancelled_at")
        .agg(
            (grouping("user_id") == 0).alias("is_user"),
            count("*").alias("orders"),
            inclusive_day_span(F.min("processed_at"), F.max("processed_at"))
            .cast("string")
            .alias("days"),
            F.sum("units").cast("string").alias("items"),
        )
    )
    measures = when(
        col("is_user"),
        create_map(lit("total_days"), "days", lit("total_items"), "items"),
    ).otherwise(create_map(lit("cancelled_at"), format_utc("cancelled_at")))
    return (
        aggregates.select("*", explode(measures).alias("measure", "value"))
        .groupBy("measure", "value")
        .agg(expr("sum(IF(is_user, 1, orders)) AS frequency"))
    )


def field_inventory(documents: DataFrame) -> DataFrame:
    """List every order and line item field by JSON type, with its first and last file date."""
    order = col("element")
    objects = coalesce(array_prepend(json_lines(order), order), array(order))
    return (
        explode_orders(documents)
        .select(
            file_date("source_file").alias("day"),
            posexplode(objects).alias("at", "object"),
        )
        .select("*", explode(top_level_fields(col("object"))).alias("field", "value"))
        .where(~col("field").isin(EXACT_EXTRA, EXACT_RECORD))
        .groupBy(
            expr("IF(at = 0, 'order', 'line') AS level"),
            "field",
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("occurrences"),
            F.min("day").alias("first_file_date"),
            F.max("day").alias("last_file_date"),
        )
    )


def explode_extra_fields(orders: DataFrame) -> DataFrame:
    """Return one row per undeclared field preserved from a JSON order or its line items.

    Order-level fields have ``line_pos`` -1.
    """
    extras = concat(array("extra"), "line_items.extra")
    return (
        orders.select("file_id", "order_pos", posexplode(extras).alias("at", "extra"))
        .where("extra IS NOT NULL")
        .withColumn("members", json_members(col("extra")))
        .select("*", explode_outer("members").alias("field", "json_value"))
        .where("field IS NOT NULL")
        .select(
            "file_id",
            "order_pos",
            expr("at - 1 AS line_pos"),
            "field",
            expr("json_value = 'null' AS is_null"),
            json_string(col("json_value")).alias("text_value"),
            "json_value",
        )
    )
