"""Encode chunks of text as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.batches import TokenizedChunk
from ordermill.llm.word_tokens import CachedWordEncoder

_PLAIN_WORD_RE = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LETTERS = "".join(_PLAIN_WORD_RE.findall("".join(map(chr, range(256)))))
_TRAILING_PUNCTUATION = ".,!?;:#$%&*"
_PROBE_TEXT = " ".join(
    [
        " It's  of the\tend,\n\n12 34\r\n- -\x0bx\x0cy wait?! so...",
        *(_LETTERS, _LETTERS[::-1], *_LETTERS),
        *(f"Word{mark}" for mark in _TRAILING_PUNCTUATION),
    ]
)


def build_text_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], list[np.ndarray]]:
    """Build a function that maps texts to token ids without special tokens, padding or truncation.

    Use word-level encoding if it matches the tokenizer's output on a probe text. Otherwise, fall
    back to encoding each full text.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(_encode_text(tokenizer, text), np.int32)
            for text in texts.to_pylist()
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        tokenizer.normalizer
        and tokenizer.pre_tokenizer
        and all(t[0] in "<[" for t in added_tokens)
    ):
        word_encoder = _WordLevelEncoder(tokenizer)
        probe = pa.array([_PROBE_TEXT])
        if np.array_equal(*word_encoder(probe), *encode_texts(probe)):
            return word_encoder
    return encode_texts


class _WordLevelEncoder:
    """Fast path for uncased tokenizers that discard whitespace and split on punctuation.

    "Word", "word," and "word." share one cache lookup. Alphabetic Latin-1 words are passed directly
    to the tokenizer's model, using a character map precomputed from the normalizer and
    pre-tokenizer. This costs a fifth as much as running the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def normalize_letter(letter: str) -> str:
            text = tokenizer.normalizer.normalize_str(letter)
            return "".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        def encode_word(word: str) -> list[int]:
            if _PLAIN_WORD_RE.fullmatch(word):
                return [token.id for token in tokenize(word.translate(char_map))]
            return _encode_text(tokenizer, word)

        char_map = {ord(letter): normalize_letter(letter) for letter in _LETTERS}
        tokenize = tokenizer.model.tokenize
        self._encode = CachedWordEncoder(lambda words: list(map(encode_word, words)))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        chunk = TokenizedChunk.of(texts)
        stripped = pc.ascii_rtrim(chunk.vocabulary, _TRAILING_PUNCTUATION)
        is_alphabetic = pc.match_substring_regex(
            stripped, f"^{_PLAIN_WORD_RE.pattern}$"
        )
        base_words = pc.if_else(
            is_alphabetic, pc.utf8_lower(stripped), chunk.vocabulary
        )
        suffixes = pc.if_else(
            is_alphabetic, pc.utf8_ltrim(chunk.vocabulary, _LETTERS), ""
        )
        parts = pa.concat_arrays([base_words, suffixes]).dictionary_encode()

        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        part_tokens = self._encode(parts.dictionary).take(interleaved_indices)
        word_tokens = pa.ListArray.from_arrays(
            part_tokens.offsets.to_numpy()[::2], part_tokens.values
        )
        tokens = word_tokens.take(chunk.ids)
        return np.split(
            tokens.values.to_numpy(), tokens.offsets.to_numpy()[chunk.bounds[1:-1]]
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
