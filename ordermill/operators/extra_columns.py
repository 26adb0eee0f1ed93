"""Promote undeclared fields, which loads store as JSON in ``extra``, to typed columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode_outer,
    lit,
    nullif,
    schema_of_variant,
    to_variant_object,
    try_element_at,
    try_parse_json,
    when,
)

from ordermill.functions.json_orders import json_members, json_string
from ordermill.schema import make_names_unique

logger = logging.getLogger(__name__)

# Spark cannot plan queries with more columns than this. Additional fields remain only in ``extra``.
MAX_FIELDS = 10_000
# UNKNOWN: only nulls observed so far. MIXED: nested values or conflicting types.
UNKNOWN, MIXED = "void", "variant"


def discover_extra_fields(rows: DataFrame) -> dict[str, str]:
    """Infer a type compatible with all values of each undeclared field, including rare fields.

    Fields are ordered by descending frequency. Only one row per distinct JSON schema is exploded.
    """
    raw = col("raw")
    is_short_decimal = raw.contains(".") & raw.rlike(r"^-?[0-9.]{1,16}$")
    sql_type = (
        when(raw.startswith('"'), "string")
        .when(raw.isin("true", "false"), "boolean")
        .when(raw == "null", None)
        .when(is_short_decimal, "double")
        .when(raw.rlike("^-?[0-9]+$") & raw.try_cast("bigint").isNotNull(), "bigint")
        .otherwise(MIXED)
    )
    field_stats = (
        rows.where("extra IS NOT NULL")
        .groupBy(coalesce(schema_of_variant(try_parse_json("extra")), "extra"))
        .agg(F.min("extra").alias("extra"), count("*").alias("rows"))
        .select("rows", json_members(col("extra")).alias("members"))
        .select("rows", explode_outer("members").alias("field", "raw"))
        .where("field IS NOT NULL")
        .groupBy("field")
        .agg(collect_set(sql_type).alias("types"), F.sum("rows").alias("rows"))
        .orderBy(desc("rows"), "field")
    )
    return {
        row.field: _common_type(*row.types) for row in field_stats.take(MAX_FIELDS + 1)
    }


def merge_fields(
    existing: Mapping[str, str], discovered: Mapping[str, str]
) -> dict[str, str]:
    """Merge two field schemas, preserving existing field order so column names stay stable."""
    fields = list({**existing, **discovered})
    if len(fields) > MAX_FIELDS:
        logger.warning(
            "Only %d undeclared fields get columns; see extra for the rest.", MAX_FIELDS
        )
    return {
        field: _common_type(
            existing.get(field, UNKNOWN), discovered.get(field, UNKNOWN)
        )
        for field in fields[:MAX_FIELDS]
    }


def with_extra_columns(rows: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a typed column for each entry in ``fields``; pass a subset for a narrower table.

    Columns are named after their fields, with a numeric suffix on name collisions. Missing keys and
    JSON nulls become SQL nulls. ``extra`` is left unchanged.
    """
    if not fields:
        return rows
    *column_names, members_col = make_names_unique([*rows.columns, *fields, "members"])[
        len(rows.columns) :
    ]
    typed_cols = [
        _cast_raw_value(
            nullif(try_element_at(members_col, lit(field)), lit("null")), sql_type
        ).alias(name)
        for name, (field, sql_type) in zip(column_names, fields.items())
    ]
    return (
        rows.withColumn(members_col, json_members(col("extra")))
        .select("*", *typed_cols)
        .drop(members_col)
    )


def _cast_raw_value(raw: Column, sql_type: str) -> Column:
    """Cast raw JSON text to ``sql_type``. If VARIANT parsing fails, wrap the text in an array."""
    if sql_type == MIXED:
        text_fallback = when(raw.isNotNull(), to_variant_object(array(raw)))
        return coalesce(try_parse_json(raw), text_fallback)
    if sql_type in ("string", UNKNOWN):
        return coalesce(json_string(raw), raw)
    return raw.try_cast(sql_type)


def _common_type(*types: str) -> str:
    distinct_types = set(types) - {UNKNOWN} or {UNKNOWN}
    return distinct_types.pop() if len(distinct_types) == 1 else MIXED
