"""Predefined jobs that each apply one operator to a whole corpus with production settings.

A corpus is a directory with ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, toxic) and ``benchmark.parquet`` (item_id, text). Each job returns one row of metrics and
checksums per document, so two runs can be compared without the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from ordermill.llm.columns import text_or_empty
from ordermill.llm.decontamination import CONTAMINATION_COLUMNS, flag_contaminated
from ordermill.llm.jaccard_join import CLUSTER_COLUMNS, cluster_near_duplicates
from ordermill.llm.language_id import (
    LANGUAGE_COLUMNS,
    identify_languages,
    train_language_model,
)
from ordermill.llm.line_dedup import drop_repeated_lines
from ordermill.llm.mixing import MIX_COLUMNS, assign_round_robin_weights, plan_mix
from ordermill.llm.pii import detect_pii
from ordermill.llm.pii_labelers import BASE_KINDS
from ordermill.llm.quality import evaluate_quality
from ordermill.llm.sharding import assign_shards
from ordermill.llm.tables import read_table
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.toxicity import (
    TOXICITY_COLUMNS,
    score_toxicity,
    train_toxicity_model,
)
from ordermill.llm.word_tokens import read_tokenizer_file
from ordermill.plans.workspace import create_work_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = {"budget_ratio": 1.5, "max_epochs": 2}
NUM_SHARDS = 8
TOKENIZER, END_ID = "word_bpe_49k.json", 1

# DuckDB SQL equivalent of dedup_lines; expects a view named documents.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
        AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS
    )
    return plan.select("doc_id", *MIX_COLUMNS)


def dedup_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least three documents, keeping them in the highest doc_id."""
    docs = read_table(spark, sf_dir, "documents")
    deduplicated = drop_repeated_lines(docs, min_chars=20, min_documents=3, keep="last")
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, tokeniser fertility metrics and quality filter result."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select("doc_id", *CONTAMINATION_COLUMNS)


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, read them back and summarise each document."""
    path = f"{create_work_folder(spark, 'tokens')}/ids"
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(docs, path, read_tokenizer_file(TOKENIZER), END_ID)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by row count and source mix."""
    sharded = assign_shards(read_table(spark, sf_dir, "documents"), NUM_SHARDS)
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", *LANGUAGE_COLUMNS
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their five-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(docs, width=5, percent=80).select(
        "doc_id", *CLUSTER_COLUMNS
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *TOXICITY_COLUMNS)


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return detect_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
