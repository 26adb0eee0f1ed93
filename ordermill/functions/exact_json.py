"""Slow but lossless fallback parser for the rare JSON that Spark would round or reject.

Spark reads a number with an exponent or more than 38 digits as a double. It rejects duplicate
keys, very long numbers, very long keys and very deep nesting. This module splits such input with
the standard library, without converting any values, so no precision is lost.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from contextlib import suppress
from decimal import ROUND_HALF_UP, Decimal, DecimalException

from ordermill.schema import LINE_FIELDS, MONEY_FIELDS, RAW_ORDER_FIELDS

# Reserved keys in a sanitized order for the raw JSON of its undeclared fields and the full record.
EXACT_EXTRA, EXACT_RECORD = "\0extra", "\0record"
# Matches any number that a double might round, and any key that might collide with a reserved key.
NEEDS_EXACT_PARSE_PATTERN = r"[0-9](?:[eE][-+]?[0-9]++\s*+[,}\]]|[0-9.]{37})|\\u0000"

_MAX_NUMBER_CHARS, _MAX_KEY_CHARS = 100, 50_000
_SEPARATOR_RE = re.compile(r"[ \t\r\n,:]*")


def tamed_orders(document: str) -> list[str] | None:
    """Return each order as JSON sanitized for Spark, or None if there is no orders array."""
    orders = (raw_members(document) or {}).get("orders", "")
    return (
        [_sanitize_order(order) for order in _iter_raw_items(orders)]
        if orders.startswith("[")
        else None
    )


def raw_members(text: str) -> dict[str, str] | None:
    """Map an object's keys to their raw JSON values, keeping the last value of a duplicate key.

    Return None if the text is not a valid JSON object.
    """
    try:
        is_object = isinstance(_get_decoder().decode(text), dict)
    except (ValueError, RecursionError):
        return None
    return _parse_members(text.strip()) if is_object else None


def _sanitize_order(raw: str) -> str:
    if not raw.startswith("{"):
        return _sanitize_value(raw)
    members = _parse_members(raw)
    sanitized = _sanitize_members(members, {*RAW_ORDER_FIELDS, "line_items"})
    for name in members.keys() & MONEY_FIELDS:
        with suppress(DecimalException):
            sanitized[name] = str(
                Decimal(members[name]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
    if members.get("line_items", "").startswith("["):
        sanitized["line_items"] = (
            f"[{','.join(map(_sanitize_line, _iter_raw_items(members['line_items'])))}]"
        )
    return _serialize_object({**sanitized, EXACT_RECORD: json.dumps(raw)})


def _sanitize_line(raw: str) -> str:
    is_object = raw.startswith("{")
    return (
        _serialize_object(_sanitize_members(_parse_members(raw), LINE_FIELDS))
        if is_object
        else _sanitize_value(raw)
    )


def _sanitize_members(
    members: dict[str, str], declared: Collection[str]
) -> dict[str, str]:
    sanitized = {
        key: _sanitize_value(raw)
        for key, raw in members.items()
        if len(key) <= _MAX_KEY_CHARS // 2
    }
    if undeclared := {key: raw for key, raw in members.items() if key not in declared}:
        sanitized[EXACT_EXTRA] = json.dumps(_serialize_object(undeclared))
    return sanitized


def _sanitize_value(raw: str) -> str:
    """Return the value if Spark is sure to accept it, else a placeholder of the same JSON type."""
    if raw[0] in "[{":
        return raw[0] + raw[-1]
    return raw if raw[0] == '"' or len(raw) <= _MAX_NUMBER_CHARS else "1e99"


def _parse_members(raw: str) -> dict[str, str]:
    items = _iter_raw_items(raw)
    return {json.loads(key): value for key, value in zip(items, items)}


def _iter_raw_items(raw: str) -> Iterator[str]:
    """Yield the raw array elements, or alternating object keys and values, of well-formed JSON."""
    decoder, end = _get_decoder(), 1
    while raw[start := _SEPARATOR_RE.match(raw, end).end()] not in "]}":
        _, end = decoder.raw_decode(raw, start)
        yield raw[start:end]


def _serialize_object(members: dict[str, str]) -> str:
    return (
        "{" + ",".join(f"{json.dumps(key)}:{raw}" for key, raw in members.items()) + "}"
    )


def _get_decoder() -> json.JSONDecoder:
    """Return a decoder that keeps numbers as strings and rejects NaN and Infinity via ``int``."""
    return json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=int)
