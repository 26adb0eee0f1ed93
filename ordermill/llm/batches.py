"""Helpers for processing Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ordermill.llm.columns import text_or_empty

CHUNK_BYTES = 8 << 20


def sanitized_text() -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty())


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_text_chunks(
    mapper_factory: Callable[[], Callable[[pa.Array], list]],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text, chunk by chunk, in an Arrow UDF.

    ``mapper_factory`` runs once per task and returns a function that maps a chunk to its values.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in batches:
            for chunk in iter_chunk_slices(texts, max_bytes):
                yield pa.array(mapper(texts[chunk]), arrow_type)
        # The worker outlives the task, and would hold on to this memory through later stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(map_batches, spark_type)(sanitized_text())


@dataclass(frozen=True)
class TokenizedChunk:
    """A chunk's words, dictionary-encoded so expensive work runs once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    ids: np.ndarray
    """The words of all texts, as indices into the vocabulary."""
    bounds: np.ndarray
    """Offsets into ``ids``: text ``i`` spans ``ids[bounds[i]:bounds[i + 1]]``."""

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedChunk:
        """Tokenize texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets(counts))

    def by_text(self) -> Iterator[np.ndarray]:
        """Yield the word IDs of each text."""
        return (self.ids[start:end] for start, end in pairwise(self.bounds.tolist()))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    digests = map(
        xxhash.xxh3_64_digest, strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(digests), "<i8")


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]
