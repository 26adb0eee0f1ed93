"""Record-at-a-time reference parser for the export format, using only the standard library."""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from functools import cached_property

from ordermill.schema import (
    LINE_FIELDS,
    MONEY_FIELDS,
    PROFILE_FIELDS,
    RAW_ORDER_FIELDS,
    REQUIRED_FIELDS,
    TIME_FIELDS,
)
from tests.support.compare import read_table_records

_PYTHON_TYPES = {"bigint": int, "string": str, "boolean": bool}


@dataclass
class File:
    file_id: int
    member_pos: int | None
    name: str
    content: bytes

    @cached_property
    def day(self) -> date | None:
        match = re.fullmatch(
            r"(\d{4}-\d\d-\d\d)\.json", self.name.split("/")[-1], re.ASCII
        )
        try:
            return match and date.fromisoformat(match[1])
        except ValueError:
            return None

    @property
    def month(self) -> str | None:
        return self.day and f"{self.day.year:04}_{self.day.month:02}"

    @cached_property
    def elements(self) -> list | None:
        try:
            payload = json.loads(self.content.decode(), parse_float=Decimal)
        except ValueError:
            return None
        is_export = (
            self.day
            and isinstance(payload, dict)
            and isinstance(payload.get("orders"), list)
        )
        return payload["orders"] if is_export else None

    @property
    def status(self) -> str:
        if self.elements is None:
            return "unreadable" if self.day else "skipped"
        return "orders" if self.elements else "empty"

    @cached_property
    def valid(self) -> list[dict]:
        lineage = {
            "file_id": self.file_id,
            "archive_id": self.file_id,
            "member_pos": self.member_pos,
        }
        return [
            {**order, **lineage, "order_pos": position, "order_month": self.month}
            for position, order in enumerate(map(typed, self.elements or []))
            if order
        ]


def read_loose_files(data_dir: str) -> list[File]:
    rows = sorted(
        read_table_records(data_dir, "order_files"), key=lambda row: row["file_id"]
    )
    return [
        File(r["file_id"], None, r["file_path"], (r["body"] or "").encode())
        for r in rows
    ]


def read_downloads(data_dir: str) -> list[dict]:
    """Return downloads in arrival order, each with its ``members`` (None if unreadable)."""
    rows = sorted(
        read_table_records(data_dir, "order_archives"),
        key=lambda row: row["archive_id"],
    )
    return [{**row, "members": _read_archive_members(row)} for row in rows]


def read_archived_files(data_dir: str) -> list[File]:
    return [
        member
        for download in read_downloads(data_dir)
        for member in download["members"] or []
    ]


def instant(text: str) -> datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)", text, re.ASCII
    ):
        raise ValueError(text)
    local_time = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
    if abs(local_time.utcoffset()) > timedelta(hours=18):
        raise ValueError(text)
    return local_time.astimezone(UTC).replace(tzinfo=None)


def amount(text: str) -> Decimal:
    if not re.fullmatch(r" *[0-9eE.+-]+ *", text):
        raise ValueError(text)
    rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if abs(rounded) >= 10**16:
        raise ValueError(text)
    return rounded


def typed(element: object) -> dict | None:
    """Parse a JSON order into typed fields, or return None if it is invalid."""
    try:
        order = {name: element.get(name) for name in RAW_ORDER_FIELDS}
        for name, value in order.items():
            if name in MONEY_FIELDS and value is not None:
                order[name] = amount(str(value))
            elif (
                _require_type(value, RAW_ORDER_FIELDS[name]) is not None
                and name in TIME_FIELDS
            ):
                order[name] = instant(value)
        if not isinstance(element.get("line_items"), list):
            return None
        lines = [
            {
                name: _require_type(line.get(name), kind)
                for name, kind in LINE_FIELDS.items()
            }
            for line in element["line_items"]
        ]
    except (AttributeError, ValueError, InvalidOperation):
        return None
    required = [
        order["id"],
        order["processed_at"],
        order["total_price"],
        *(x["id"] for x in lines),
    ]
    derived = {
        "order_id": order["id"],
        "line_items": lines,
        "line_item_total": len(lines),
    }
    return None if None in required else {**order, **derived, "element": element}


def find_validation_errors(element: object) -> list[tuple[str, str, str | None]]:
    """Return (field, error type, raw value) for each validation error in a JSON order."""
    order = element if isinstance(element, dict) else {}
    errors = []
    for name, kind in RAW_ORDER_FIELDS.items():
        value = order.get(name)
        if value is None:
            errors += [(name, "missing", None)] * (name in REQUIRED_FIELDS)
        elif name in MONEY_FIELDS + TIME_FIELDS:
            is_str_or_decimal = isinstance(value, (str, Decimal))
            text = (
                str(value)
                if is_str_or_decimal
                else json.dumps(value, separators=(",", ":"))
            )
            if _raises_error(amount if name in MONEY_FIELDS else instant, text):
                errors.append((name, "malformed", text))
        elif _raises_error(_require_type, value, kind):
            errors.append((name, "wrong_type", None))

    lines = order.get("line_items")
    if lines is None:
        return [*errors, ("line_items", "missing", None)]
    if not isinstance(lines, list):
        return [*errors, ("line_items", "wrong_type", None)]
    lines = [line if isinstance(line, dict) else {} for line in lines]
    if any(
        _raises_error(_require_type, line.get(name), "bigint")
        for line in lines
        for name in LINE_FIELDS
    ):
        errors.append(("line_items", "wrong_type", None))
    if any(line.get("id") is None for line in lines):
        errors.append(("line_items.id", "missing", None))
    return errors


def valid_copies(files: Iterable[File]) -> list[dict]:
    return [order for file in files for order in file.valid]


def flatten_lines(orders: list[dict]) -> list[dict]:
    return [{**order, **line} for order in orders for line in order["line_items"]]


def keep(orders: list[dict]) -> list[dict]:
    """Deduplicate orders sorted by arrival, keeping each id's last record in its first file."""
    index_by_id = {}
    for index, order in enumerate(orders):
        existing = orders[index_by_id.get(order["id"], index)]
        if (existing["file_id"], existing["member_pos"]) == (
            order["file_id"],
            order["member_pos"],
        ):
            index_by_id[order["id"]] = index
    return [orders[index] for index in sorted(index_by_id.values())]


def group_by_key(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def total(rows: Iterable[dict], field: str) -> Decimal | int:
    return sum(row[field] or 0 for row in rows)


def build_expected_users(
    orders: list[dict], existing_users: Iterable[dict] = ()
) -> list[dict]:
    """Return the expected user table after upserting each order as a single-order user row."""
    user_updates = [
        {
            **order,
            **dict(total_orders=1, total_spend=order["total_price"]),
            **dict.fromkeys(
                ("min_processed_at", "max_processed_at"), order["processed_at"]
            ),
        }
        for order in orders
    ]
    users = []
    for user_id, rows in group_by_key(
        [*existing_users, *user_updates], "user_id"
    ).items():
        latest = max(rows, key=lambda row: row["max_processed_at"] or datetime.min)
        first = min(
            filter(None, (row["min_processed_at"] for row in rows)), default=None
        )
        last = latest["max_processed_at"]
        users.append(
            {
                "user_id": user_id,
                **{name: latest[name] for name in PROFILE_FIELDS},
                **{name: total(rows, name) for name in ("total_orders", "total_spend")},
                **dict(min_processed_at=first, max_processed_at=last),
                "total_days": first
                and last
                and (last - first) // timedelta(hours=24) + 1,
            }
        )
    return users


def _raises_error(validator: Callable, *args: object) -> bool:
    try:
        validator(*args)
    except (ValueError, InvalidOperation):
        return True
    return False


def _require_type(value: object, kind: str) -> object:
    overflows_bigint = type(value) is int and not -(2**63) <= value < 2**63
    if overflows_bigint or type(value) not in (_PYTHON_TYPES[kind], type(None)):
        raise ValueError(value)
    return value


def _read_archive_members(download: dict) -> list[File] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(download["zip_bytes"] or b"")) as archive:
            members = [
                File(
                    download["archive_id"],
                    position,
                    entry.filename,
                    archive.read(entry),
                )
                for position, entry in enumerate(archive.infolist())
            ]
    except zipfile.BadZipFile:
        return None
    return members if download["http_status"] == 200 else None
