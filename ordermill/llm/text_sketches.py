"""Executor-side functions that build and compare text sketches for the Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ordermill.llm.batches import map_text_chunks
from ordermill.llm.parity import ParityScheme
from ordermill.llm.shingles import shingle_hashes, shingle_set

# A chunk's words, hashes and sketches use about ten times as much memory as its raw text.
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Sketcher:
    """Applies a parity scheme to the ``width``-word shingles of the ``text`` column."""

    scheme: ParityScheme
    width: int

    def sizes(self) -> Column:
        """Return the size of the shingle set and the bands it is assigned to."""
        return self._per_set(
            lambda hashes: (len(hashes), self.scheme.bands(len(hashes))),
            "n_shingles long, bands array<struct<band:int,slack:long>>",
        )

    def signatures(self, pass_index: int = 0, num_passes: int = 1) -> Column:
        """Return the shingle set's signatures for the bands processed in the given pass."""
        return self._per_set(
            lambda hashes: [
                (band, self.scheme.signatures(hashes, band, slack))
                for band, slack in self.scheme.bands(len(hashes))
                if band % num_passes == pass_index
            ],
            "array<struct<band:int,signatures:array<long>>>",
        )

    def bit_sketches(self) -> Column:
        """Return the shingle set's bit sketch for each of its bands."""
        return self._per_set(
            lambda hashes: [
                (band, len(hashes), self.scheme.bit_sketch(hashes, band))
                for band, _ in self.scheme.bands(len(hashes))
            ],
            "array<struct<band:int,size:long,sketch:binary>>",
        )

    def close_pairs(self, tiles_df: DataFrame, limit: int) -> DataFrame:
        """Find candidate pairs between each tile's ``strays`` and ``members`` in other components.

        For each probe ``node`` in ``strays``, return up to ``limit`` closest members as ``other``.
        ``candidates`` is the total number of members that pass the sketch filter for that node.
        """

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for probes, members in zip(batch["strays"], batch["members"]):
                    if pairs := list(
                        self._in_tile(probes.values, members.values, limit)
                    ):
                        columns = [
                            pa.array(column, pa.int64()) for column in zip(*pairs)
                        ]
                        yield pa.record_batch(columns, ["node", "other", "candidates"])

        return tiles_df.mapInArrow(
            compare_tiles, "node long, other long, candidates long"
        )

    def are_similar(self, left_col: str, right_col: str) -> Column:
        """Return whether the exact Jaccard similarity of two text columns meets the threshold."""

        def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
            left_set, right_set = (
                shingle_set(text.as_py(), self.width) for text in (left, right)
            )
            overlap = len(left_set & right_set)
            return 100 * overlap >= self.scheme.percent * (
                len(left_set) + len(right_set) - overlap
            )

        @arrow_udf("boolean")
        def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(map(is_similar, left_texts, right_texts), pa.bool_())

        return verify(
            *(make_valid_utf8(name).cast("binary") for name in (left_col, right_col))
        )

    def _per_set(
        self, func: Callable[[np.ndarray], object], return_type: str
    ) -> Column:
        def process_chunk(texts: pa.Array) -> list:
            return [func(hashes) for hashes in shingle_hashes(texts, self.width)]

        return map_text_chunks(lambda: process_chunk, return_type, _CHUNK_BYTES)

    def _in_tile(
        self, probes: pa.Array, members: pa.Array, limit: int
    ) -> Iterator[tuple]:
        if not len(probes) or not len(members):
            return
        nodes, components, sizes, sketches = _unpack(members)
        for node, component, size, sketch in zip(*_unpack(probes)):
            distance = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
            distance = np.maximum(distance, np.abs(sizes - size))
            excess = distance - self.scheme.max_difference(size, sizes)
            candidates = np.flatnonzero((excess <= 0) & (components != component))
            for index in candidates[
                np.lexsort((nodes[candidates], excess[candidates]))
            ][:limit]:
                yield node, nodes[index], len(candidates)


def _unpack(records: pa.StructArray) -> tuple[np.ndarray, ...]:
    *numeric_columns, sketches = records.flatten()
    bits = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        len(records), -1
    )
    return *(column.to_numpy() for column in numeric_columns), bits
