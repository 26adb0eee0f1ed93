"""Read export documents and their orders.

A document is parsed once, into one VARIANT per order. A VARIANT keeps each value's JSON type and
all its digits. That is what lets one wrongly typed order be refused without harming its neighbours,
and lets fields outside the declared schema be kept. The few texts for which that doesn't hold are
passed to ``exact_json``; no other text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    map_filter,
    nvl2,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ordermill.functions.evaluation import evaluate_once
from ordermill.functions.exact_json import (
    EXACT_EXTRA,
    EXACT_RECORD,
    NEEDS_EXACT_PARSE_PATTERN,
    raw_members,
    tamed_orders,
)
from ordermill.schema import LINE_FIELDS, MONEY_FIELDS, RAW_ORDER_FIELDS, TIME_FIELDS

# A key that no delivered file can know.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} array<struct<orders: array<variant>, {_SENTINEL_FIELD}: boolean>>, broken string"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}
_TEXT_BATCH_SIZE = 32


def parse_orders(text: Column) -> Column:
    """The ``orders`` array of a document, or null if :func:`reparse_orders` has to decide.

    ``from_json`` ignores whatever follows the first JSON value. The text is therefore parsed as
    the first of two array elements. The second is a seal, which trailing content would break.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )

    def orders_of(parsed: Column) -> Column:
        whole = (
            parsed["broken"].isNull() & get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        )
        return when(whole, parsed[_SENTINEL_FIELD][0]["orders"])

    parsed = from_json(envelope, _ENVELOPE_SCHEMA, _JSON_OPTIONS)
    return when(
        ~text.rlike(NEEDS_EXACT_PARSE_PATTERN), evaluate_once(parsed, orders_of)
    )


def parse_orders_exact(text: Column) -> Column:
    """The ``orders`` array by the exact way; null unless the text is a JSON object that has one."""
    return transform(
        _apply_python_udf(tamed_orders, text, pa.list_(pa.string())), try_parse_json
    )


def json_members(text: Column) -> Column:
    """A JSON object's keys with their values as exact JSON text. The last of a key wins."""
    fields = when(
        ~text.rlike(NEEDS_EXACT_PARSE_PATTERN), top_level_fields(try_parse_json(text))
    )
    troubled = when(fields.isNull(), try_validate_utf8(text))
    exact = _apply_python_udf(raw_members, troubled, pa.map_(pa.string(), pa.string()))
    return coalesce(exact, transform_values(fields, lambda _, value: to_json(value)))


def json_string(raw: Column) -> Column:
    """The content of a JSON string; null for the text of any other value."""
    decoded = from_json(
        concat(lit("["), raw, lit("]")), "array<string>", _JSON_OPTIONS
    )[0]
    plain = when(raw.contains("\\"), decoded).otherwise(
        raw.substr(lit(2), length(raw) - 2)
    )
    return when(raw.startswith('"'), plain)


def json_type(value: Column) -> Column:
    """A VARIANT's JSON type: null, boolean, number, string, array or object."""
    kind = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(kind.isin("boolean", "string", "array", "object"), kind)
        .when(kind == "void", "null")
        .otherwise("number")
    )


def top_level_fields(value: Column) -> Column:
    """A JSON object's own keys with their VARIANT values; null for anything but an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_lines(order: Column) -> Column:
    """An order's lines as VARIANTs; null unless ``line_items`` is an array."""
    return try_variant_get(order, "$.line_items", "array<variant>")


def line_fields(order_fields: Column) -> Column:
    """:func:`own_fields` for each of an order's lines; null unless ``line_items`` is an array."""
    return try_variant_get(
        order_fields["line_items"], "$", "array<map<string,variant>>"
    )


def raw_columns(order_fields: Column, lines: Column) -> list[Column]:
    """The declared fields of an order and its lines, with the rest as JSON text in ``extra``."""

    def columns(
        fields: Column, types: dict[str, str], declared: Iterable[str]
    ) -> list[Column]:
        typed = [
            try_variant_get(fields[name], "$", types[name]).alias(name)
            for name in types
        ]
        others = map_filter(fields, lambda key, _: ~key.isin(*declared, EXACT_RECORD))
        extra = evaluate_once(
            others, lambda found: when(size(found) > 0, to_json(found))
        )
        return [
            *typed,
            coalesce(fields[EXACT_EXTRA].cast("string"), extra).alias("extra"),
        ]

    line_items = transform(
        lines, lambda line: struct(*columns(line, LINE_FIELDS, LINE_FIELDS))
    )
    return [
        *columns(order_fields, RAW_ORDER_FIELDS, [*RAW_ORDER_FIELDS, "line_items"]),
        line_items.alias("line_items"),
    ]


def mistyped_fields(order_fields: Column, lines: Column) -> Column:
    """The names of the declared fields whose JSON type is not the declared one.

    Money and times are left out. They are judged by their text, which no wrong type can pass.
    """

    def has_mistyped_field(line: Column) -> Column:
        return greatest(
            *(_is_type_mismatch(line[name], "BIGINT") for name in LINE_FIELDS)
        )

    wrong = {
        name: _is_type_mismatch(order_fields[name], sql_type.upper())
        for name, sql_type in RAW_ORDER_FIELDS.items()
        if name not in MONEY_FIELDS + TIME_FIELDS
    }
    wrong["line_items"] = nvl2(
        lines,
        exists(lines, has_mistyped_field),
        _is_type_mismatch(order_fields["line_items"]),
    )
    names = array(*(when(found, name).otherwise("") for name, found in wrong.items()))
    return array_remove(names, "")


def _apply_python_udf(
    function: Callable[[str], object], text: Column, returns: pa.DataType
) -> Column:
    """Apply a function to the texts that are not null, which should be few."""

    @arrow_udf(from_arrow_type(returns))
    def apply(texts: pa.Array) -> pa.Array:
        return _map_texts(function, texts, returns)

    return apply(text)


def _map_texts(
    function: Callable[[str], object], texts: pa.Array, returns: pa.DataType
) -> pa.Array:
    """Work through a few texts at a time, since as Python objects they take several times more."""
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), returns)
    parts = (
        texts.slice(start, _TEXT_BATCH_SIZE)
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
    results = (
        [function(text) if text else None for text in part.to_pylist()]
        for part in parts
    )
    return pa.concat_arrays([pa.array(result, returns) for result in results])


def _is_type_mismatch(value: Column, *allowed: str) -> Column:
    return ~schema_of_variant(value).isin(*allowed, "VOID")
