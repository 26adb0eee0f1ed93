"""Shards are balanced, cover every document, and are stratified by source."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ordermill.llm import queries
from ordermill.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import SCHEMA, make_documents_df, generate_text, read_rows


def assert_even_and_stratified(rows: list[dict], n_shards: int) -> None:
    sizes = Counter(row["shard"] for row in rows)
    assert (
        sizes.keys() == set(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    positions = sorted((row["shard"], row["slot"]) for row in rows)
    assert positions == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    counts = Counter((row["source"], row["shard"]) for row in rows)
    for source, total in Counter(row["source"] for row in rows).items():
        assert all(
            abs(counts[source, shard] - total / n_shards) <= 3
            for shard in range(n_shards)
        )


def test_job_shards_every_document_and_preserves_text(spark, shop_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(shop_dir, "documents")}
    assignments = queries.shard_documents(spark, shop_dir).collect()
    rows = [docs_by_id.pop(row.doc_id) | row.asDict() for row in assignments]
    assert not docs_by_id
    assert_even_and_stratified(rows, 8)
    for row in rows:
        content = row["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 3)) for n in range(50)]
    ).select(SCHEMA.names)
    write_shards(assign_shards(docs_df, 2, seed=3), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(25))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = assign_shards(
        make_documents_df(spark, [(n, "a") for n in range(count)]), 8
    ).collect()
    assert len({row.shard for row in assignments}) == count and all(
        row.slot == 0 for row in assignments
    )
