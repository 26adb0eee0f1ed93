"""Cast and validate raw orders, separating valid rows from those to quarantine.

Every source ends in :func:`validate_orders`. Its output, the *validated rows* (or checked rows),
is the input to loads and reports. In addition to the order's typed fields, each row has:

``file_id``, ``origin``, ``member_pos``, ``source_file``, ``order_pos``
    lineage columns. A file or archive without orders has one row with a null ``order_pos``.
``file_key``
    identifies the file, and sorts files by arrival.
``file_status``
    see :class:`FileStatus`.
``order_month``
    derived from the file name, regardless of the order's timestamps.
``is_valid``, ``faults``, ``record``
    the validation result. An invalid order has all its validation errors and the raw record as
    JSON; its typed fields must not be relied on.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from ordermill.functions.evaluation import pushdown_barrier
from ordermill.functions.file_names import base_name, is_daily_file
from ordermill.functions.money import is_amount, to_amount
from ordermill.functions.times import is_time, month_label, to_instant
from ordermill.schema import MONEY_FIELDS, REQUIRED_FIELDS, TIME_FIELDS, quote_name
from ordermill.storage.tables import QUARANTINE


class FileStatus:
    """Ingestion status of a delivered file or archive."""

    ORDERS = "orders"
    EMPTY = "empty"
    SKIPPED = "skipped"
    UNREADABLE = "unreadable"
    BAD_ARCHIVE = "bad_archive"
    FETCH_FAILED = "fetch_failed"

    REFUSED = (UNREADABLE, BAD_ARCHIVE, FETCH_FAILED)


def validate_orders(raw: DataFrame) -> DataFrame:
    """Validate raw rows and cast their fields. Columns added by the caller pass through.

    Raw rows have the declared fields and lineage columns, along with ``mistyped``, the fields in
    which the source found a type mismatch, and ``record``, the original order.
    """
    replaced = {"id", "mistyped", "record", *MONEY_FIELDS, *TIME_FIELDS}
    passthrough = [quote_name(name) for name in raw.columns if name not in replaced]
    return raw.select("*", _is_valid_column()).select(
        *passthrough, "is_valid", *_derived_columns()
    )


def filter_valid_orders(validated: DataFrame) -> DataFrame:
    """Return the valid orders, including duplicates."""
    return validated.where("is_valid").drop(
        "is_valid", "faults", "record", "file_status", "origin"
    )


def build_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Return quarantine table rows for invalid orders and rejected files and archives."""
    is_rejected = col("file_status").isin(*FileStatus.REFUSED)
    is_invalid = expr("order_pos IS NOT NULL AND NOT is_valid")
    return validated.where(is_rejected | is_invalid).selectExpr(*QUARANTINE.columns)


class _ValidationRule(NamedTuple):
    field: str
    problem: str
    is_broken: Column


# Cache these expressions because building them takes thousands of JVM calls.
@cache
def _validation_rules() -> list[_ValidationRule]:
    def build_format_rule(
        name: str, is_well_formed: Callable[[Column], Column]
    ) -> _ValidationRule:
        return _ValidationRule(
            name, "malformed", isnotnull(name) & ~is_well_formed(col(name))
        )

    null_id_array = array(lit(None).cast("bigint"))
    has_null_line_id = array_size(
        array_except(null_id_array, "line_items.id")
    ).eqNullSafe(0)
    return [
        *(_ValidationRule(name, "missing", isnull(name)) for name in REQUIRED_FIELDS),
        # Reference only the ids so nested column pruning can skip the other line item fields.
        _ValidationRule("line_items", "missing", array_size("line_items.id").isNull()),
        _ValidationRule("line_items.id", "missing", has_null_line_id),
        build_format_rule("source_file", is_daily_file),
        *(build_format_rule(name, is_amount) for name in MONEY_FIELDS),
        *(build_format_rule(name, is_time) for name in TIME_FIELDS),
    ]


@cache
def _is_valid_column() -> Column:
    any_violated = reduce(
        operator.or_, (rule.is_broken for rule in _validation_rules())
    )
    return pushdown_barrier(~any_violated & (size("mistyped") == 0)).alias("is_valid")


@cache
def _derived_columns() -> list[Column]:
    is_invalid = ~col("is_valid")
    return [
        col("id").alias("order_id"),
        month_label(base_name("source_file")).alias("order_month"),
        *(to_amount(col(name)).alias(name) for name in MONEY_FIELDS),
        *(to_instant(col(name)).alias(name) for name in TIME_FIELDS),
        array_size("line_items").cast("bigint").alias("line_item_total"),
        when(is_invalid, _validation_errors()).alias("faults"),
        when(is_invalid, to_json("record")).alias("record"),
    ]


def _validation_errors() -> Column:
    def build_error(
        field: Column, problem: Column, value_column: str | None = None
    ) -> Column:
        value = col(value_column) if value_column else lit(None).cast("string")
        return struct(
            field.alias("field"), problem.alias("problem"), value.alias("raw_value")
        )

    rule_errors = [
        when(
            is_violated & ~array_contains("mistyped", field),
            build_error(
                lit(field), lit(problem), field if problem == "malformed" else None
            ),
        )
        for field, problem, is_violated in _validation_rules()
    ]
    type_errors = transform(
        "mistyped", lambda field: build_error(field, lit("wrong_type"))
    )
    return when(
        isnull("order_pos"), array(build_error(lit("file"), col("file_status")))
    ).otherwise(concat(array_compact(array(*rule_errors)), type_errors))
