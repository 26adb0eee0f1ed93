"""Split a corpus into equal-sized shards, stratified by source.

Rows are ranked within their source by a seeded hash. Sorting all rows by fractional rank interleaves
the sources proportionally, so any contiguous range matches the source mix of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    md5,
    sequence,
    struct,
    to_json,
    unhex,
)

from ordermill.llm.columns import PassthroughColumns, deterministic_uniform
from ordermill.llm.prefix_sums import compute_slice_offsets, with_exclusive_prefix_sum
from ordermill.llm.tables import get_shuffle_partitions, written

SHARD_COLUMNS = ("shard", "slot")
_SLICES_PER_PARTITION = 4
_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both numbered consecutively from 0.

    Shard row counts differ by at most one. Ranking shuffles only digests; the full rows are
    shuffled once, to join them to their assignments.

    A null source is treated as a separate source. Null ids and null, empty or long texts are
    assigned normally. Duplicate rows, such as the epochs of a mix, are all kept and assigned
    independently.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough = PassthroughColumns(docs, without=SHARD_COLUMNS)
    digest = unhex(md5(to_json(struct("*"), _FULL_PRECISION_OPTIONS)))
    df = docs.select(*passthrough.hidden()).withColumn(
        "digest", coalesce(digest, lit(b""))
    )

    digest_counts = df.groupBy(
        "digest", struct(passthrough["source"]).alias("group")
    ).count()
    copies = written(
        digest_counts.withColumn("copy", explode(sequence(lit(1), "count")))
    )
    source_ranks = _rank_within_groups(
        copies.withColumn("key", deterministic_uniform(seed, "digest", "copy"))
    )

    # Use a random offset per source; otherwise all single-row sources would cluster at the midpoint.
    fractional_rank = (col("before") + deterministic_uniform(seed, "group")) / col(
        "group_total"
    )
    sort_keys = written(
        source_ranks.select("digest", "copy", fractional_rank.alias("key"))
    )
    global_ranks = _rank_within_groups(sort_keys.withColumn("group", lit(0)))

    assignments = global_ranks.withColumn(
        "shard", expr(f"before * {num_shards} div group_total")
    )
    shard_start = expr(f"(shard * group_total + {num_shards - 1}) div {num_shards}")
    assignments = assignments.select(
        "digest", col("shard").cast("int"), (col("before") - shard_start).alias("slot")
    )
    sharded = df.dropDuplicates(["digest"]).join(assignments, "digest")
    return sharded.select(*passthrough.restored(), *SHARD_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange(*SHARD_COLUMNS).sortWithinPartitions(
        *SHARD_COLUMNS
    )
    ordered.write.partitionBy("shard").parquet(path)


def _rank_within_groups(df: DataFrame) -> DataFrame:
    """Add ``before``, the zero-based rank within each group by a ``key`` uniform on (0, 1)."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    df = df.withColumn("slice", floor(col("key") * num_slices))
    return with_exclusive_prefix_sum(
        df, compute_slice_offsets(df, lit(1)), ["key", "digest", "copy"], lit(1)
    )
