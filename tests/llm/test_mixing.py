"""Mixing reaches each source's target size with full epochs first, then weighted sampling."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from ordermill.llm import queries
from ordermill.llm.mixing import assign_round_robin_weights, plan_mix
from tests.llm.corpora import WORD, make_documents_df, read_rows


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    active_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            active_weights.values()
        )
        capped_sources = [
            source
            for source in active_weights
            if scale * active_weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in active_weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del active_weights[source]


def assert_valid_mix(rows: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(WORD.findall(row["text"] or ""))
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in group)
        assert (
            abs(sum(r["taken"] for r in group) - target)
            <= max(r["size"] for r in group) / 2
        )
        assert max(r["copies"] for r in group) - min(r["copies"] for r in group) <= 1


def test_job_meets_all_source_targets(spark, shop_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(shop_dir, "documents")}
    plan_rows = queries.mix_sources(spark, shop_dir).collect()
    assert sorted(row.doc_id for row in plan_rows) == sorted(docs_by_id)
    assert_valid_mix([docs_by_id[row.doc_id] | row.asDict() for row in plan_rows])


def test_small_budget_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    docs_df = docs_df.withColumn(
        "source", expr("IF(doc_id < 18000, source, 'unweighted')")
    )
    weights_df = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    quality = expr("array(NULL, 1.0, 4.0)[doc_id % 3]")
    plan_df = plan_mix(docs_df, weights_df, budget_ratio=0.05, quality=quality).where(
        "copies = 1"
    )
    sample_counts = Counter((row.source, row.doc_id % 3) for row in plan_df.collect())
    assert (
        sample_counts.keys() == {("web", 1), ("web", 2)}
        and sample_counts.total() == 1_000
    )
    assert 3 < sample_counts["web", 2] / sample_counts["web", 1] < 5


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_mix(docs_df, assign_round_robin_weights(docs_df, (1,))).count() == 0
