"""Lines are deduplicated across documents, regardless of Bloom filter false positives."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import array, expr, xxhash64

from ordermill.llm import queries
from ordermill.llm.bloom import build_duplicate_filter
from ordermill.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import ascii_lower, make_documents_df, generate_text

LINES = [
    "Subscribe to our newsletter",
    "  SUBSCRIBE to our newsletter\t\r",
    "Élan vital à la française",
    "élan vital à la française",
    "😀" * 19,
    "😀" * 20,
    "short",
    "",
    *(generate_text(n, 5) for n in range(60)),
]


def reference_line_dedup(
    rows: list[tuple], min_documents: int, select_canonical_id
) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(ids) < min_documents
            or doc_id == select_canonical_id(ids - {None})
        )

    results = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_job_matches_reference_sql(spark, shop_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{shop_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).fetchall()
    assert sorted(map(tuple, queries.dedup_lines(spark, shop_dir).collect())) == sorted(
        expected
    )


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(101_000, numPartitions=5).select(
        xxhash64(expr("id % 100000"))
    )
    bloom_filter = build_duplicate_filter(
        hashes_df.select(array(hashes_df[0])), 101_000, 1 << 20
    )
    values, counts = np.unique(hashes_df.toArrow()[0].to_numpy(), return_counts=True)
    assert bloom_filter.suspects(values[counts > 1]).all()
    assert bloom_filter.suspects(values[counts == 1]).mean() < 0.02
    assert bloom_filter.words.nbytes < 10_000


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []
