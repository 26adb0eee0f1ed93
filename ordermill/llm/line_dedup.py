"""Remove boilerplate lines repeated across documents, such as menus, banners and licence notices.

Most lines are unique. Bloom filters over line hashes identify the few candidate duplicates, and
only those are shuffled for exact comparison. Documents without candidates are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline_outer,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
)

from ordermill.llm.batches import hash_strings, map_text_chunks
from ordermill.llm.bloom import build_duplicate_filter
from ordermill.llm.columns import PassthroughColumns, document_key, text_or_empty
from ordermill.llm.tables import written
from ordermill.operators.joins import salted_join

LINE_COLUMNS = ("kept_text", "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 2,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 256 << 20,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line with at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in
    the ``first`` or ``last`` of them by ``doc_id``, which retains every occurrence.
    ``max_filter_bytes`` caps the size of the broadcast filter; it affects how many lines are
    shuffled but never the result.

    A null or empty text counts as one empty line. Rows that share an id count as one document, as
    do all rows with a null id. A non-null id always takes precedence over null for keeping a line.
    """
    keep_agg = {"first": F.min, "last": F.max}[keep]
    n_lines = (regexp_count(text_or_empty(), lit("\n")) + 1).cast("long")
    total_lines = docs.agg(F.sum(n_lines)).first()[0] or 0

    def get_distinct_hashes(texts: pa.Array) -> list:
        lines = _EligibleLines.of(texts, min_chars)
        return [list(set(hashes)) for hashes in lines.by_text(lines.hashes.tolist())]

    hashes = docs.select(map_text_chunks(lambda: get_distinct_hashes, "array<long>"))
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(hashes, total_lines, max_filter_bytes)
    )

    def find_candidates(texts: pa.Array) -> list:
        lines = _EligibleLines.of(texts, min_chars)
        lines = lines.where(broadcast_filter.value.suspects(lines.hashes))
        return list(
            lines.by_text(list(zip(lines.numbers.tolist(), lines.keys.to_pylist())))
        )

    passthrough = PassthroughColumns(docs, without=LINE_COLUMNS)
    df = docs.select(
        *passthrough.hidden(),
        document_key().alias("document"),
        map_text_chunks(
            lambda: find_candidates, "array<struct<number:int,line:string>>"
        ).alias("suspects"),
    )
    candidates = written(
        df.select("document", inline_outer("suspects")).dropna(subset="line")
    )
    lines_to_drop = _find_lines_to_drop(candidates, min_documents, keep_agg)
    flagged_df = df.where("size(suspects) > 0").join(lines_to_drop, "document", "left")
    clean_df = df.where("size(suspects) = 0")
    return _remove_lines(
        flagged_df.unionByName(clean_df, allowMissingColumns=True), passthrough
    )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_agg: Callable[[Column], Column]
) -> DataFrame:
    """Return the line numbers to drop from each affected document."""
    doc_id = col("document.doc_id")
    duplicate_lines = (
        candidates.groupBy("line")
        .agg(
            count_distinct(struct(doc_id)).alias("holders"),
            keep_agg(doc_id).alias("keeper"),
        )
        .where(col("holders") >= min_documents)
    )
    lines_to_drop = salted_join(
        candidates, duplicate_lines, ["line"], spread_by="document"
    )
    lines_to_drop = lines_to_drop.where(~doc_id.eqNullSafe(col("keeper")))
    return written(
        lines_to_drop.groupBy("document").agg(collect_set("number").alias("dropped"))
    )


def _remove_lines(df: DataFrame, passthrough: PassthroughColumns) -> DataFrame:
    df = df.withColumn("lines", split(coalesce(passthrough["text"], lit("")), "\n"))
    df = df.withColumn("dropped", coalesce("dropped", array()))
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    output_columns = {
        "kept_text": array_join(
            transform(keep_indices, lambda i: col("lines")[i]), "\n"
        ),
        "n_lines": size("lines").cast("long"),
        "n_dropped": size("dropped").cast("long"),
    }
    return df.withColumns(output_columns).select(*passthrough.restored(), *LINE_COLUMNS)


class _EligibleLines(NamedTuple):
    """Lines from a chunk of texts that meet the minimum length for deduplication."""

    n_texts: int
    owners: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _EligibleLines:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        text_ids = pc.list_parent_indices(lines).to_numpy()[eligible]
        keys = keys.take(eligible)
        line_numbers = eligible - lines.offsets.to_numpy()[text_ids]
        return cls(len(texts), text_ids, line_numbers, keys, hash_strings(keys))

    def where(self, mask: np.ndarray) -> _EligibleLines:
        text_ids = self.owners[mask]
        line_numbers = self.numbers[mask]
        hashes = self.hashes[mask]
        return _EligibleLines(
            self.n_texts, text_ids, line_numbers, self.keys.filter(mask), hashes
        )

    def by_text(self, values: list) -> Iterator[list]:
        """Group per-line values into one list per source text."""
        bounds = np.searchsorted(self.owners, np.arange(self.n_texts + 1)).tolist()
        return (values[start:end] for start, end in pairwise(bounds))
