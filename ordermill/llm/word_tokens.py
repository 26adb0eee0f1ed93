"""Cache token ids within a task to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

_TOKEN_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 8_192
_MAX_CACHE_BYTES = 64 << 20


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class CachedWordEncoder:
    """Encodes words and caches their token ids up to a fixed memory limit, without eviction."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], _TOKEN_LIST_TYPE)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word in an array of distinct words."""
        cache_indices = pc.index_in(words, self._words)
        is_miss = cache_indices.is_null().to_numpy(zero_copy_only=False)
        misses = words.filter(is_miss)
        encoded_batches = [
            pa.array(
                self._encode(misses[start : start + _WORDS_PER_CALL].to_pylist()),
                _TOKEN_LIST_TYPE,
            )
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        tokens = pa.concat_arrays([self._tokens, *encoded_batches])
        indices = cache_indices.fill_null(0).to_numpy() + is_miss * (
            len(self._words) + is_miss.cumsum() - 1
        )
        if self._words.nbytes + misses.nbytes + tokens.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._tokens = pa.concat_arrays([self._words, misses]), tokens
        return tokens.take(indices)
