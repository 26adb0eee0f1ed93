"""Write and read a corpus as compressed token ids.

A tokenized corpus is a folder with two Parquet tables. ``blocks`` has one row per block of whole
documents, holding their ids, lengths and range-coded tokens (see ``range_coder``). It is sorted by
``doc_id`` within and across files. ``parts`` stores each file's starting token offset and is
written last. Spark's writer commits both, so a failed task leaves no partial or duplicate files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from ordermill.llm.batches import iter_chunk_slices, offsets, sanitized_text
from ordermill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from ordermill.llm.tables import broadcast_if_small, low_footprint_conf
from ordermill.llm.tokenising import build_text_encoder
from ordermill.operators.ordered import OrderedGroups, running_sum

BLOCK_TOKENS = 2_000_000
PART_BYTES = 64 << 20

_BLOCK_SCHEMA = "part long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"
# Each row is megabytes in size and already compressed, so flush row groups after very few rows.
_BLOCK_FILE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_json: bytes,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize each text without special tokens, append ``eos_id``, and write to a new folder.

    A block is flushed once it reaches ``block_tokens`` tokens, and each file covers about
    ``part_bytes`` of text. Null or empty text is encoded as just ``eos_id``. Null document ids sort
    first. Rows with duplicate ids are all written, ordered by text hash. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    df = docs_df.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    text_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        -(-text_bytes // part_bytes), spark.sparkContext.defaultParallelism
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = build_text_encoder(tokenizer_broadcast.value)
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(batch["text"])
        )
        documents = (
            document
            for chunk in chunks
            for document in zip(chunk["doc_id"].to_pylist(), tokenize(chunk["text"]))
        )
        return _iter_encoded_blocks(
            documents, np.array([eos_id], np.int32), block_tokens
        )

    sort_keys = ["doc_id", xxhash64("text")]
    df = df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks_df = df.mapInArrow(encode_partition, _BLOCK_SCHEMA)
    with low_footprint_conf(spark):
        blocks_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")

    sizes_df = (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_ends = OrderedGroups.of(sizes_df, [], ["part"]).with_columns(
        end=running_sum("n_tokens")
    )
    part_ends.rows.selectExpr("part", "end - n_tokens AS part_start").write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its corpus token offset) and ``ids``.

    Token ids are packed as little-endian unsigned 32-bit integers. Decoding a corrupt block raises
    ``CorruptBlockError``.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns):
                ids = decode_block(block.as_py())
                bounds = offsets(lengths.values.to_numpy())
                if len(ids) != bounds[-1]:
                    raise CorruptBlockError(
                        "A block's documents do not add up to its ids."
                    )
                buffers = [
                    None,
                    pa.py_buffer((4 * bounds).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                packed_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
                columns = [doc_ids.values, start.as_py() + bounds[:-1], packed_ids]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    parts_df = spark.read.schema("part long, part_start long").parquet(f"{path}/parts")
    blocks_df = _read_blocks(spark, path).join(broadcast_if_small(parts_df), "part")
    blocks_df = blocks_df.selectExpr(
        "part_start + offset AS start", "doc_ids", "lengths", "ids"
    )
    return blocks_df.mapInArrow(decode_partition, "doc_id long, start long, ids binary")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _iter_encoded_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]],
    eos_token: np.ndarray,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    while True:
        doc_ids = []
        lengths = []
        token_arrays = []
        num_tokens = 0
        for doc_id, token_ids in documents:
            doc_ids.append(doc_id)
            lengths.append(len(token_ids) + 1)
            token_arrays += token_ids, eos_token
            num_tokens += len(token_ids) + 1
            if num_tokens >= block_tokens:
                break
        if not num_tokens:
            return
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_tokens": [num_tokens],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [lengths],
                "ids": [encode_block(np.concatenate(token_arrays))],
            }
        )
        offset += num_tokens
