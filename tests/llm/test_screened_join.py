"""The Bloom filter drops most unmatched rows before the shuffle without changing join results."""

from __future__ import annotations

import pytest

from ordermill.llm import screened_join as screens
from ordermill.llm import tables
from ordermill.llm.screened_join import bloom_prefilter, bloom_filter_join


@pytest.mark.parametrize("filter_words", [1, 256])
def test_matches_plain_join_with_skewed_and_duplicate_keys(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(screens, "FILTER_WORDS", filter_words)
    probe_df = spark.range(6_000).selectExpr(
        "id", "xxhash64(IF(id % 3 = 0, 0, id)) AS key"
    )
    build_df = spark.range(1_000).selectExpr("id AS entry", "xxhash64(id div 2) AS key")
    joined_df = bloom_filter_join(probe_df, build_df, "key", spread_by="id").select(
        "id", "entry"
    )
    assert sorted(joined_df.collect()) == sorted(
        probe_df.join(build_df, "key").drop("key").collect()
    )


def test_false_positive_rate_is_low_at_five_keys_per_filter_word(spark, monkeypatch):
    monkeypatch.setattr(screens, "FILTER_WORDS", 1_000)
    df = spark.range(105_000).selectExpr("id", "xxhash64(id) AS key")
    candidate_ids = {
        row.id for row in bloom_prefilter(df, df.where("id < 5000"), "key").collect()
    }
    assert candidate_ids >= set(range(5_000)) and len(candidate_ids) - 5_000 < 1_500
