"""Convert text to a set of word shingles.

Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than the
shingle width yields a single shingle, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import TokenizedChunk, hash_strings, value_counts

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of unhashed shingles, for exact comparisons."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the unsigned 64-bit hashes of each text's distinct shingles, in ascending order."""
    tokenized = TokenizedChunk.of(pc.ascii_lower(texts))
    vocabulary_hashes = hash_strings(tokenized.vocabulary).view(np.uint64)
    for word_ids in tokenized.by_text():
        word_hashes = vocabulary_hashes.take(word_ids)
        effective_width = min(width, len(word_ids))
        num_shingles = len(word_ids) - effective_width + 1
        rolling_hashes = word_hashes[:num_shingles] * _GOLDEN_RATIO
        for offset in range(1, effective_width):
            rolling_hashes += word_hashes[offset : offset + num_shingles]
            rolling_hashes *= _GOLDEN_RATIO
        yield value_counts(rolling_hashes ^ (rolling_hashes >> np.uint64(32)))[0]
