"""Compute text metrics: word counts, repetition counts and fertility under public tokenizers."""

from __future__ import annotations

import base64
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.batches import TokenizedChunk, offsets, value_counts
from ordermill.llm.word_tokens import CachedWordEncoder

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, n_tokens long, chars_per_token double, chars_per_byte_token double,
    fallback_share double, token_entropy double
"""
REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
# Byte-level BPE merges within runs of letters, digits or symbols.
_PRETOKENIZE_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
# BPE merging takes quadratic time, so longer words are encoded in chunks.
_MAX_PRETOKEN_LENGTH = 1_024


class TextMetricsCalculator:
    """Computes the metrics in ``METRICS_SCHEMA``. Only words produce tokens; whitespace does not.

    All token metrics except ``chars_per_byte_token`` come from the SentencePiece model, which uses
    byte fallback for unknown characters. ``token_entropy`` is the collision entropy in bits. Unlike
    plug-in Shannon entropy it does not grow with the text, so the same thresholds fit all lengths.
    """

    def __init__(self, sp_model: bytes, bpe_ranks: bytes) -> None:
        sp_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=sp_model)
        lines = map(bytes.split, bpe_ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        bpe_tokenizer = tiktoken.Encoding(
            "bytes",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._is_byte = np.array(
            [sp_tokenizer.is_byte(piece_id) for piece_id in range(len(sp_tokenizer))]
        )
        self._pieces = CachedWordEncoder(
            lambda words: sp_tokenizer.encode(words, num_threads=1)
        )
        self._byte_tokens = CachedWordEncoder(
            lambda words: [_apply_bpe_merges(bpe_tokenizer, word) for word in words]
        )

    def __call__(self, texts: pa.Array) -> list[tuple]:
        words = TokenizedChunk.of(texts)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        scripts, script_ids = _detect_scripts(words.vocabulary)
        byte_token_counts = (
            self._byte_tokens(words.vocabulary).value_lengths().to_numpy()
        )
        pieces = self._pieces(words.vocabulary).take(words.ids)
        split_indices = offsets(pieces.value_lengths().to_numpy())[words.bounds[1:-1]]
        tokens_by_text = np.split(pieces.flatten().to_numpy(), split_indices)

        def compute_metrics(
            text: bytes, word_ids: np.ndarray, tokens: np.ndarray
        ) -> tuple:
            word_chars = int(word_lengths.take(word_ids).sum())
            n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
            base_metrics = (
                len(word_ids),
                word_chars,
                n_symbols,
                _count_duplicate_lines(text),
                _count_repeated_words(word_ids),
            )
            if not len(tokens):
                return (*base_metrics, None, 0, None, None, None, None)
            script_counts = np.bincount(
                script_ids.take(word_ids), minlength=len(scripts)
            )
            script_counts[0] = 0
            distinct_tokens, counts = value_counts(tokens)
            total_pairs = len(tokens) * (len(tokens) - 1)
            equal_pairs = counts @ (counts - 1)
            return (
                *base_metrics,
                scripts[script_counts.argmax()],
                len(tokens),
                word_chars / len(tokens),
                word_chars / byte_token_counts.take(word_ids).sum(),
                counts @ self._is_byte.take(distinct_tokens) / len(tokens),
                np.log2((total_pairs + 1) / (equal_pairs + 1)),
            )

        return list(
            map(
                compute_metrics,
                texts.cast(pa.binary()).to_pylist(),
                words.by_text(),
                tokens_by_text,
            )
        )


def _apply_bpe_merges(tokenizer: tiktoken.Encoding, word: str) -> list[int]:
    tokens = tokenizer.encode_ordinary(" " + word[:_MAX_PRETOKEN_LENGTH])
    for start in range(_MAX_PRETOKEN_LENGTH, len(word), _MAX_PRETOKEN_LENGTH):
        tokens += tokenizer.encode_ordinary(word[start : start + _MAX_PRETOKEN_LENGTH])
    return tokens


def _detect_scripts(vocabulary: pa.Array) -> tuple[list[str | None], np.ndarray]:
    """Detect each word's script from its first character.

    Return the sorted script names, preceded by None, and each word's index into that list.
    """

    def get_script(character: str) -> str:
        return (
            unicodedata.name(character, "OTHER").split()[0].lower()
            * character.isalpha()
        )

    first_chars = pc.utf8_slice_codeunits(vocabulary, 0, 1).dictionary_encode()
    names, script_ids = np.unique(
        ["", *map(get_script, first_chars.dictionary.to_pylist())], return_inverse=True
    )
    return [None, *names[1:].tolist()], script_ids[1:][first_chars.indices.to_numpy()]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by duplicate n-grams. A hash check returns early for most texts."""
    num_windows = len(word_ids) - REPEAT_WINDOW + 1
    if num_windows < 2:
        return 0
    hashes = word_ids[:num_windows].astype(np.int64)
    for offset in range(1, REPEAT_WINDOW):
        hashes = hashes * 1_000_003 + word_ids[offset : offset + num_windows]
    if len(value_counts(hashes)[0]) == num_windows:
        return 0
    windows = np.ascontiguousarray(sliding_window_view(word_ids, REPEAT_WINDOW))
    windows = windows.view(f"S{windows.strides[0]}").ravel()
    _, window_ids, counts = np.unique(windows, return_inverse=True, return_counts=True)
    return int(
        np.count_nonzero(np.convolve(counts[window_ids] > 1, np.ones(REPEAT_WINDOW)))
    )
