"""Normalize obfuscated spellings and score the context around matches of abusive terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import TokenizedChunk

WINDOW_WORDS = 8

_SEPARATORS = b"#%&()+,-./:;<=>?[\\]_{|}"
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_QUOTES = "\"'`«»‘’‚“”„"
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = {
    "!": "i",
    "$": "s",
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "@": "a",
}
# Words that address the reader, and cues for reported speech, mentions or negation.
_SECOND_PERSON_WORDS = (
    "dich dir du eres toi tu tú u ur usted vous you you're your yourself".split()
)
_MENTION_CUES = """
    according called calling dijo dit insult meaning means mot nannte never not palabra phrase quote
    quoted quoting reported said sagte says slur term word words wort wrote
""".split()


@dataclass(frozen=True)
class NormalizedChunk:
    """A tokenized chunk of texts, with the normalized ``forms`` of its vocabulary."""

    words: TokenizedChunk
    forms: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedChunk:
        """Tokenize texts, then lowercase, strip surrounding punctuation and decode leetspeak."""
        cleaned_texts = [
            text.translate(_TO_SPACE) for text in texts.cast(pa.binary()).to_pylist()
        ]
        words = TokenizedChunk.of(pa.array(cleaned_texts, pa.string()))
        forms = pc.utf8_rtrim(pc.utf8_lower(words.vocabulary), _QUOTES + "!$*@~…")
        forms = pc.utf8_ltrim(forms, _QUOTES + "*~¡¿")
        for symbol, letter in _LEETSPEAK_MAP.items():
            forms = pc.replace_substring(forms, symbol, letter)
        return cls(words, forms)

    def context(
        self, hit_positions: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return quoted and targeted scores, from 0 to 1, for the given word positions and texts.

        A word inside quotation marks has a quoted score of 1. Otherwise scores decay with distance
        to the nearest cue in the window: a preceding mention cue for quoted, and a second-person
        word on either side for targeted.
        """
        distances = np.arange(WINDOW_WORDS + 1)
        weights = 1 - (distances - 1).clip(0) / WINDOW_WORDS

        def score_proximity(
            flags: pa.Array, direction: int, skip: int = 0
        ) -> np.ndarray:
            positions = hit_positions[:, None] + direction * distances[skip:]
            bounds = self.words.bounds
            in_bounds = (positions >= bounds[text_indices, None]) & (
                positions < bounds[text_indices + 1, None]
            )
            is_cue = flags.to_numpy(zero_copy_only=False)[
                self.words.ids.take(positions, mode="clip")
            ]
            return ((is_cue & in_bounds) * weights[skip:]).max(axis=1)

        vocabulary = self.words.vocabulary
        opens_quote = pc.match_substring_regex(vocabulary, f"^[{_QUOTES}].")
        closes_quote = pc.not_equal(pc.utf8_rtrim(vocabulary, _QUOTES), vocabulary)
        in_quotes = (
            score_proximity(opens_quote, -1) > score_proximity(closes_quote, -1, skip=1)
        ) & (score_proximity(closes_quote, 1) > 0)
        mention_score = score_proximity(
            pc.is_in(self.forms, pa.array(_MENTION_CUES)), -1
        )
        is_second_person = pc.is_in(self.forms, pa.array(_SECOND_PERSON_WORDS))
        targeted_score = np.maximum(
            score_proximity(is_second_person, -1), score_proximity(is_second_person, 1)
        )
        return np.maximum(in_quotes, mention_score), targeted_score
