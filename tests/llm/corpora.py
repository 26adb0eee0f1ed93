"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(("text", "lang", "source"), pa.string())}
)
SYLLABLES = {
    "aa": "ka ki ku ta to na mi ra su yo".split(),
    "bb": "sch ber ung ein ach lich ö keit ver ge".split(),
    "cc": "ло ва ни ст ро ка ме да пр ть".split(),
}
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "slice",
        "group",
        "before",
        "digest",
        "node",
        "document",
        "count",
        "copy",
        "lines",
    ),
    *(
        "dropped",
        "suspects",
        "evidence",
        "verdict",
        "leader",
        "best",
        "carried_0",
        "original_row",
    ),
    *("_salt", "kind", "a.b `c`"),
)


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate seeded random words in a synthetic language."""
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build rows with nulls in every column, blank, unusual and very long text, and a duplicate."""
    duplicate_row = (first_id + 7, generate_text("repeated", 30), "aa", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "aa", "web"),
        (first_id + 2, " \t\r\n\x0b\x0c ", None, ""),
        (first_id + 3, "12 34 -- !!", "aa", None),
        (
            first_id + 4,
            "İ ß 😀 日本語\N{NO-BREAK SPACE}text\x00\x1c <|endoftext|>",
            None,
            "é",
        ),
        (first_id + 5, generate_text("long", 40_000), "aa", "web"),
        (first_id + 6, "x" * 100_000, None, "web"),
        duplicate_row,
        duplicate_row,
        (None, generate_text("unnamed", 30), "aa", "web"),
    ]


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    """Convert (doc_id, text, lang, source) tuples to an Arrow table. The last two are optional."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with an extra string column for each conflicting name."""
    docs = spark.createDataFrame(to_arrow_table(rows)).repartition(3)
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
