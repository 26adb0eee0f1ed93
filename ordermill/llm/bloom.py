"""Detect duplicate hashes in a table with a pair of Bloom filters.

Both filters are hash-partitioned into segments, each built by one task. The seen-once filter grows
with the corpus and stays local to its task. Only the seen-twice filter is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.batches import offsets, value_counts
from ordermill.llm.tables import get_shuffle_partitions

BITS_PER_HASH = 16
HASHES_PER_SEGMENT = 1 << 23
_NUM_PROBES = 4
_MAX_FILL_RATIO = 0.25


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A Bloom filter of duplicate hashes, with some false positives but no false negatives."""

    words: np.ndarray
    bounds: np.ndarray
    """Offsets into ``words``: segment ``i`` spans ``words[bounds[i]:bounds[i + 1]]``."""

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be duplicates."""
        segment = _segment_index(hashes, len(self.bounds) - 1)
        start = self.bounds[segment]
        end = self.bounds[segment + 1]
        masks = _bit_mask(hashes)
        return self.words[start + _word_index(hashes, end - start)] & masks == masks


def build_duplicate_filter(
    hashes_df: DataFrame, expected_count: int, max_bytes: int
) -> DuplicateBloomFilter:
    """Build the filter from one column of 64-bit hash arrays, ``expected_count`` hashes in total.

    The result is capped at ``max_bytes``, or one word per segment if that is larger. The cap raises
    the false positive rate but never causes false negatives.
    """
    num_segments = max(
        get_shuffle_partitions(hashes_df), -(-expected_count // HASHES_PER_SEGMENT)
    )
    num_words = (
        1 << (expected_count * BITS_PER_HASH // (64 * num_segments)).bit_length()
    )

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct, counts = value_counts(batch.column(0).flatten().to_numpy())
            # Two occurrences are enough to detect a duplicate, however frequent the hash.
            capped_hashes = np.repeat(distinct, np.minimum(counts, 2))
            segment = _segment_index(capped_hashes, num_segments)
            segment_ids, lengths = value_counts(segment)
            hash_lists = pa.ListArray.from_arrays(
                offsets(lengths), capped_hashes[np.argsort(segment)]
            )
            yield pa.record_batch({"segment": segment_ids, "hashes": hash_lists})

    def build_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once = np.zeros(num_words, np.int64)
        seen_twice = np.zeros(num_words, np.int64)
        for batch in batches:
            distinct, counts = value_counts(batch["hashes"].flatten().to_numpy())
            word_indices = _word_index(distinct, num_words)
            masks = _bit_mask(distinct)
            is_duplicate = (counts > 1) | (seen_once[word_indices] & masks == masks)
            np.bitwise_or.at(
                seen_twice, word_indices[is_duplicate], masks[is_duplicate]
            )
            np.bitwise_or.at(seen_once, word_indices, masks)
        folded = _fold_segment(seen_twice, max_bytes // num_segments)
        yield pa.record_batch(
            {"segment": [key[0].as_py()], "words": [folded.tobytes()]}
        )

    partitioned_df = hashes_df.mapInArrow(
        partition_hashes, "segment long, hashes array<long>"
    )
    segments_df = partitioned_df.groupBy("segment").applyInArrow(
        build_segment, "segment long, words binary"
    )
    segment_arrays = [np.zeros(1, np.int64)] * num_segments
    for segment, words in segments_df.collect():
        segment_arrays[segment] = np.frombuffer(words, np.int64)
    return DuplicateBloomFilter(
        np.concatenate(segment_arrays),
        offsets(np.array([len(array) for array in segment_arrays])),
    )


def _fold_segment(words: np.ndarray, max_bytes: int) -> np.ndarray:
    """Halve a segment while it exceeds ``max_bytes`` or would stay within the fill ratio limit."""
    while len(words) > 1:
        halved = np.bitwise_or(*np.split(words, 2))
        fill_ratio = np.bitwise_count(halved.view(np.uint64)).mean() / 64
        if words.nbytes <= max_bytes and fill_ratio > _MAX_FILL_RATIO:
            break
        words = halved
    return words


def _segment_index(hashes: np.ndarray, num_segments: int) -> np.ndarray:
    return (hashes >> 46) % num_segments


def _word_index(hashes: np.ndarray, num_words: int | np.ndarray) -> np.ndarray:
    return (hashes >> 6 * _NUM_PROBES) & (num_words - 1)


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's probe bits within one word, so a lookup costs a single memory access."""
    return np.bitwise_or.reduce(
        [1 << ((hashes >> 6 * probe) & 63) for probe in range(_NUM_PROBES)]
    )
