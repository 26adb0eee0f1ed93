"""Test data builders. All users, addresses, numbers and corrupt files here are synthetic."""

from __future__ import annotations

import io
import json
import random
import warnings
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import (
    LINE_FIELDS,
    MONEY_FIELDS,
    PLAIN_FIELDS,
    PROFILE_FIELDS,
    RAW_ORDER_FIELDS,
    TIME_FIELDS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "instant": pa.timestamp("us", "UTC"),
    "amount": pa.decimal128(18, 2),
    "total": pa.decimal128(28, 2),
    "lines": pa.list_(pa.struct(dict.fromkeys(LINE_FIELDS, pa.int64()))),
}


def _schema(**columns: str) -> pa.Schema:
    return pa.schema(
        {name: _ARROW_TYPES[type_name] for name, type_name in columns.items()}
    )


SCHEMAS = {
    "order_feed": _schema(
        **dict(file_id="bigint", order_pos="int", batch_no="int", source_file="string"),
        **RAW_ORDER_FIELDS,
        **dict(extra="string", line_items="lines"),
    ),
    "order_files": _schema(
        file_id="bigint", file_path="string", landed_at="instant", body="string"
    ),
    "order_archives": _schema(
        **dict(archive_id="bigint", url="string", fetched_at="instant"),
        **dict(http_status="int", zip_bytes="binary"),
    ),
    "stored_orders": _schema(
        **dict(order_id="bigint", file_id="bigint", order_month="string"),
        **PLAIN_FIELDS,
        **dict.fromkeys(MONEY_FIELDS, "amount"),
        **dict.fromkeys(TIME_FIELDS, "instant"),
        line_item_total="bigint",
    ),
    "stored_line_items": _schema(
        **dict.fromkeys(("line_item_id", "file_id", "order_id"), "bigint"),
        **dict.fromkeys(("variant_id", "product_id", "quantity"), "bigint"),
    ),
    "stored_users": _schema(
        user_id="bigint",
        **PROFILE_FIELDS,
        **dict(total_orders="bigint", total_spend="total"),
        **dict(min_processed_at="instant", max_processed_at="instant"),
    ),
}

VALID_TIMESTAMPS = (
    "2024-03-10T02:30:00-05:00",
    "2024-03-10T07:30:00Z",
    "2024-03-10T02:30:00+0000",
    "2024-03-31T02:30:00-00:00",
    "2023-10-29T00:30:00Z",
    "2023-10-29T01:30:00Z",
    "2023-11-05T01:30:00-0400",
    "2023-11-05T01:30:00-05:00",
    "2024-02-29T23:59:59-18:00",
    "2024-03-01T00:00:00+18:00",
    "2024-03-11T12:59:59+05:30",
    "1969-12-31T23:59:59Z",
    "1500-02-28T12:00:00Z",
)
INVALID_TIMESTAMPS = (
    "",
    "2024-03-05",
    "2024-03-05T10:15:00",
    "2024-03-05 10:15:00Z",
    "2024-03-05T10:15:00.250-05:00",
    "2024-03-05T10:15:00Z\n",
    " 2024-03-05T10:15:00Z",
    "2024-03-05T10:15:00z",
    "2024-03-05T10:15:00-05",
    "2024-03-05T10:15:00+18:01",
    "2024-03-05T10:15:00+01:60",
    "2024-03-05T24:00:00Z",
    "2024-03-05T23:59:60Z",
    "2023-02-29T10:15:00Z",
    "0000-01-01T10:15:00Z",
    "2024-3-5T10:15:00Z",
)
VALID_AMOUNTS = (
    "61.20",
    "7",
    " 3.5 ",
    "-25.00",
    "+.5",
    "2.",
    "1.005",
    "-1.005",
    "1.2e2",
    "4E-3",
)
INVALID_AMOUNTS = (
    "",
    " ",
    "n/a",
    "1,299.00",
    "$5",
    "1e16",
    "NaN",
    "5d",
    "1\t",
    "1_0",
    "٣",
    "- 1",
    "0x1",
)
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " padded ",
        'say "hi", ok',
        "tab\there",
        "two\r\nlines\n",
        "\\N",
        "back\\slash\\",
    ),
    *("#first", "nul\0", "贈り物 ✨", '],{"orders":[', "\\134t"),
)
EDGE_CASE_KEYS = ("ID", "a.b", "risk score", "extra", "ü'", "")
EDGE_CASE_URLS = (
    "",
    "HTTPS://WWW.Shop.example:8/x",
    "http://www.www.a#b",
    "a.example/x",
    "app://?q",
)
DAILY_FILE_NAMES = (
    *("2024-01-31.json", "a/b/2024-02-01.json", "2024-02-29.json"),
    *("_hidden/2024-03-04.json", "früher: 100%/2024-01-28.json"),
)
NON_DAILY_FILE_NAMES = (
    *("2023-02-29.json", "2024-01-05.json.bak", "2024-01-05.JSON", "._2024-01-05.json"),
    *("data/", "notes.txt", "2024-01-05.json\n", "7~2024-01-05.json", "x" * 300),
)
UNREADABLE_BODIES = (
    *("", " ", "null", "[]", '[{"orders":[]}]', '{"orders":null}', '{"orders":{}}'),
    *(
        '{"Orders":[]}',
        '{"errors":"timed out"}',
        '{"orders":[{"id":1}',
        "{'orders':[]}",
    ),
    *(
        '{"orders":[]} x',
        '{"orders":[]}{"orders":[]}',
        '{"orders":[]},{}',
        '{"orders":[1,]}',
    ),
)


def make_line_item(
    line_item_id: int | None, quantity: int | None = 1, variant_id: int | None = 900
) -> dict:
    return {
        "id": line_item_id,
        "variant_id": variant_id,
        "product_id": 90,
        "quantity": quantity,
    }


def order(order_id: int | None, user_id: int | None = 10, **fields) -> dict:
    """Build an exported order with valid defaults, which ``fields`` can override."""
    defaults = {
        "processed_at": "2024-01-05T12:00:00Z",
        "total_price": "10.00",
        "line_items": [],
    }
    return {"id": order_id, "user_id": user_id, **defaults, **fields}


def make_orders_json(*orders: dict | None) -> str:
    return json.dumps({"orders": orders})


def make_zip_archive(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of a dataset table. Omitted fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def create_feed_df(
    spark: SparkSession, *files: tuple[str, list[dict]], first_file: int = 1
) -> DataFrame:
    """Create an order feed DataFrame from (file name, orders) pairs given in arrival order."""
    rows = [
        {
            "file_id": file_id,
            "order_pos": position,
            "batch_no": 1,
            "source_file": name,
            **fields,
        }
        for file_id, (name, orders) in enumerate(files, first_file)
        for position, fields in enumerate(orders)
    ]
    return create_table_df(spark, "order_feed", rows)


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write all six tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write a small dataset with duplicates, ties, nulls, corrupt data and skewed keys."""
    generator = _EdgeCaseDataGenerator(seed)
    return write_dataset(
        output_dir,
        order_feed=generator.feed(),
        order_files=generator.files(),
        order_archives=generator.archives(),
        stored_orders=generator.stored_orders(),
        stored_line_items=generator.stored_lines(),
        stored_users=generator.stored_users(),
    )


class _EdgeCaseDataGenerator(random.Random):
    START = datetime(2023, 3, 1, tzinfo=UTC)

    def feed(self) -> list[dict]:
        rows = []
        for file_id in range(1, 25):
            metadata = {
                "file_id": file_id * 10,
                "batch_no": (2, 3, 7)[(file_id - 1) // 8],
            }
            metadata["source_file"] = self._name()
            for position in range(200 if file_id == 11 else self.randrange(40)):
                extra = self.choice((None, "", '{"a":1}'))
                rows.append(
                    {**metadata, "order_pos": position, **self._order(), "extra": extra}
                )
        self.shuffle(rows)
        return rows

    def files(self) -> list[dict]:
        entries = [(self._name(), self._body()) for _ in range(30)]
        entries += [
            (self.choice(DAILY_FILE_NAMES), body) for body in (None, *UNREADABLE_BODIES)
        ]
        entries += [(name, self._body()) for name in NON_DAILY_FILE_NAMES]
        entries.append(
            (
                DAILY_FILE_NAMES[0],
                make_orders_json(order(1)).replace('"id"', '"id": 2, "\\u0069d"'),
            )
        )
        self.shuffle(entries)
        return [
            {
                "file_id": file_id,
                "file_path": name,
                "landed_at": self.START,
                "body": body,
            }
            for file_id, (name, body) in enumerate(entries, -3)
        ]

    def archives(self) -> list[dict]:
        def make_archive(clean: bool, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
            file_count = self.randrange(1, 8)
            members = [
                (self._name(), self._body(clean).encode()) for _ in range(file_count)
            ]
            return make_zip_archive(
                [*members, ("notes.txt", b"the very end")], compression
            )

        valid_zips = [make_archive(clean=i % 2 == 0) for i in range(14)]
        responses = [
            *(
                (200, body)
                for body in (
                    *valid_zips,
                    valid_zips[0],
                    None,
                    b"",
                    b"<error/>",
                    make_zip_archive([]),
                )
            ),
            *(
                (status, make_archive(True, zipfile.ZIP_STORED))
                for status in (None, 206, 404)
            ),
            (200, valid_zips[2][:-30]),
            (
                200,
                make_archive(True, zipfile.ZIP_STORED).replace(
                    b"very end", b"very odd"
                ),
            ),
            (
                200,
                make_zip_archive([("notes.txt", "abc")], zipfile.ZIP_STORED).replace(
                    b"abc", b"abd"
                ),
            ),
            (200, make_zip_archive([("2024-03-07.json", b'{"orders":["\xff"]}')])),
            (200, make_zip_archive([("2024-03-09.json", make_orders_json())])),
        ]
        self.shuffle(responses)
        return [
            {
                **dict(archive_id=archive_id, url="https://shop.example/orders.zip"),
                **dict(fetched_at=self._instant(), http_status=status, zip_bytes=body),
            }
            for archive_id, (status, body) in enumerate(responses, 95)
        ]

    def stored_orders(self) -> list[dict]:
        rows = []
        for file_id in range(600):
            processed_at = self._or_null(self._instant())
            rows += self.choice((1, 1, 1, 2)) * [
                {
                    **self._plain_fields(),
                    "order_id": self._key(1_200, 3),
                    "file_id": file_id * 7 % 600,
                    "order_month": self.choice(
                        4 * ["2023_03", "2023_04"] + ["2023_13", "a/b", ""]
                    ),
                    **{name: self._or_null(self._amount()) for name in MONEY_FIELDS},
                    "total_price": self._amount(),
                    **{
                        name: self.choice((None, self._instant()))
                        for name in TIME_FIELDS
                    },
                    "processed_at": processed_at,
                    "updated_at": self._or_null(
                        datetime.fromisoformat(self.choice(VALID_TIMESTAMPS))
                    ),
                    "line_item_total": self.randrange(4),
                }
            ]
        return rows

    def stored_lines(self) -> list[dict]:
        rows = []
        for file_id in range(1_500):
            variant_id = self._or_null(self._key(60))
            rows += self.choice((1, 1, 1, 2)) * [
                {
                    "line_item_id": self.randrange(0, 9_000, 3),
                    "file_id": file_id,
                    "order_id": self._key(1_200, 3),
                    "variant_id": variant_id,
                    "product_id": variant_id and variant_id // 3,
                    "quantity": self._or_null(self.randrange(4)),
                }
            ]
        return rows

    def stored_users(self) -> list[dict]:
        recent_timestamps = [
            datetime.fromisoformat(text) for text in VALID_TIMESTAMPS[:9]
        ]
        return [
            {
                "user_id": user_id,
                **self._profile(),
                "total_orders": self.choice((0, 1, 1, 1, 2, 9, -1)),
                "total_spend": self._amount(),
                "min_processed_at": self._or_null(
                    self._instant() - timedelta(days=300)
                ),
                "max_processed_at": self._or_null(self.choice(recent_timestamps)),
            }
            for user_id in range(0, 160, 2)
        ]

    def _order(self, clean: bool = False) -> dict:
        fields = {
            "id": self._key(400),
            **self._plain_fields(),
            **{
                name: self._or_null(self.choice(VALID_AMOUNTS)) for name in MONEY_FIELDS
            },
            **{
                name: self._or_null(self.choice(VALID_TIMESTAMPS))
                for name in TIME_FIELDS
            },
            "total_price": self.choice(VALID_AMOUNTS),
            "processed_at": self.choice(
                (self.choice(VALID_TIMESTAMPS), f"{self._instant():%FT%T}-0700")
            ),
            **self._profile(),
            "note": self.choice(EDGE_CASE_TEXTS),
            "line_items": [
                make_line_item(
                    self._key(900),
                    self._or_null(self.randrange(4)),
                    self._or_null(self._key(30)),
                )
                for _ in range(self.randrange(4))
            ],
        }
        if not clean and self.random() < 0.25:
            invalid_overrides = (
                {self.choice(TIME_FIELDS): self.choice(INVALID_TIMESTAMPS)},
                {self.choice(MONEY_FIELDS): self.choice(INVALID_AMOUNTS)},
                {
                    self.choice(
                        ("id", "processed_at", "total_price", "line_items")
                    ): None
                },
                {
                    "line_items": [
                        make_line_item(5),
                        self.choice((None, make_line_item(None))),
                    ]
                },
            )
            for override in self.sample(invalid_overrides, self.choice((1, 1, 2))):
                fields.update(override)
        return fields

    def _json_order(self, clean: bool) -> object:
        fields = self._order(clean)
        fields = {
            k: v for k, v in fields.items() if v is not None or self.random() < 0.5
        }
        extra_values = (
            None,
            True,
            0,
            1.5,
            2**70,
            "12",
            "",
            'q"\\',
            [1, {"a": None}],
            {"b": []},
            {},
        )
        for record in (fields, *filter(None, fields.get("line_items") or [])):
            for key in self.sample(EDGE_CASE_KEYS, self.randrange(3)):
                record[key] = self.choice(extra_values)
        if self.random() < 0.3:
            fields[self.choice(MONEY_FIELDS)] = self.choice(
                (12, 2.675, -0.005, 1e-7, 1234567.5)
            )
        if clean or self.random() < 0.8:
            return dict(self.sample(list(fields.items()), len(fields)))
        type_mismatches = (
            *(
                {"id": "17"},
                {"id": 17.0},
                {"user_id": True},
                {"checkout_id": 2**63},
                {"note": 5},
            ),
            *(
                {"confirmed": 1},
                {"confirmed": "true"},
                {"phone": ["1"]},
                {"total_tax": False},
            ),
            *({"line_items": "omitted"}, {"line_items": {}}, {"line_items": [5]}),
            *(
                {"line_items": [make_line_item(1, "2")]},
                {"created_at": 20240105},
                {"total_price": {}},
            ),
        )
        return self.choice(
            (
                None,
                7,
                json.dumps(fields),
                [fields],
                *(fields | m for m in type_mismatches),
            )
        )

    def _body(self, clean: bool = False) -> str:
        orders = [
            self._json_order(clean) for _ in range(self.choice((0, 1, 2, 3, 9, 30)))
        ]
        fields = {
            "count": [1, 2, 3, 4],
            "meta": {"orders": [1, 2, 3, 4]},
            "orders": orders,
        }
        document = dict(self.sample(list(fields.items()), 3))
        text = json.dumps(
            document, indent=self.choice((None, 1)), ensure_ascii=self.random() < 0.5
        )
        return text if clean or self.random() < 0.85 else text[:-2]

    def _plain_fields(self) -> dict:
        number = self.randrange(-20, 900)
        return {
            "user_id": self._or_null(self._key(70)),
            "email": self.choice(EDGE_CASE_TEXTS),
            "number": self._or_null(number),
            "order_number": number + self.choice((1000, 1000, 999)),
            "checkout_id": self._or_null(2**63 - self.randrange(1, 9)),
            "confirmed": self.choice((True, False, None)),
            "financial_status": self.choice(
                ("paid", "paid", " Paid", "PÄID", "", None)
            ),
            "fulfillment_status": self.choice(("none", None, "\tsent")),
            "referring_site": self._or_null(self.choice(EDGE_CASE_URLS)),
        }

    def _profile(self) -> dict:
        person_id = self.randrange(60)
        phone_suffix = self.randrange(60)
        emails = (
            f"p{person_id}@example.com",
            f" P{person_id}@Example.com",
            "É@example.com",
            "",
            None,
        )
        return {
            "customer_locale": self.choice(("en", "en", " EN_us", "en-US", "", None)),
            "buyer_accepts_marketing": self.choice((True, True, False, None)),
            "contact_email": self.choice((*emails, f"555{phone_suffix}")),
            "phone": self.choice(
                (f"555-{phone_suffix}", f"(555) {phone_suffix}", "none", None, None)
            ),
        }

    def _name(self) -> str:
        return self.choice(
            NON_DAILY_FILE_NAMES if self.random() < 0.1 else DAILY_FILE_NAMES
        )

    def _key(self, limit: int, step: int = 1) -> int:
        return 6 if self.random() < 1 / 3 else self.randrange(0, limit, step)

    def _instant(self) -> datetime:
        hours = 12 * self.randrange(580)
        return self.START + timedelta(hours=hours, seconds=self.choice((0, 0.25)))

    def _amount(self) -> Decimal:
        return Decimal(self.randrange(-4, 40)) / 4

    def _or_null(self, value: object) -> object:
        return None if self.random() < 0.12 else value
