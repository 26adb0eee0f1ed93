"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. All but
the last preserve the input columns and their values, including any extra columns. Empty input
produces empty output, and text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.jaccard_join import drop_near_duplicates
from ordermill.llm.language_id import filter_by_language_score, train_language_model
from ordermill.llm.mixing import assign_round_robin_weights, mix_documents
from ordermill.llm.queries import MIX_SETTINGS, NUM_SHARDS, SOURCE_WEIGHTS
from ordermill.llm.sharding import assign_shards
from ordermill.llm.tables import read_table
from ordermill.plans.workspace import create_work_folder
from ordermill.storage.scratch import scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language clearly.

    A null ``lang`` only excludes a row from training. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last. Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Each row appears zero to two times.

    A null source is treated as a separate source. Sources with no words produce no rows.
    """
    return mix_documents(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot`` with a unique pair per row, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = create_work_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
