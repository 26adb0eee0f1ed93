"""Learn a weighted lexicon of abusive terms from labeled texts, and match texts against it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, log, log1p, when

from ordermill.llm.abuse_context import NormalizedChunk
from ordermill.llm.batches import iter_chunk_slices, value_counts
from ordermill.llm.levenshtein import MAX_TERM_CHARS, LexiconTrie
from ordermill.llm.tables import written

MAX_TERMS = 2_000
MAX_ALLOWLIST_WORDS = 50_000
# Prior precision of a match at edit distances 0, 1 and 2.
_PRIOR_WEIGHTS = np.array([0.95, 0.7, 0.5])
_PRIOR_PSEUDOCOUNT = 2
_MIN_LOG_LIKELIHOOD_RATIO = 10.0


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms with match weights, ``weights[term, edits]``, and a ``harmless`` allowlist."""

    terms: tuple[str, ...]
    weights: np.ndarray
    harmless: tuple[str, ...]

    def reader(self) -> Callable[[pa.Array], np.ndarray]:
        """Build a function that extracts lexicon features from texts.

        The features are weighted counts of unquoted, targeted and quoted matches, plus word count.
        """
        trie = LexiconTrie(self.terms)
        allowlist = pa.array(self.harmless, pa.string())

        def extract_features(texts: pa.Array) -> np.ndarray:
            chunk = NormalizedChunk.of(texts)
            term_ids, edits = trie.match(chunk.forms)
            is_match = (term_ids >= 0) & ~pc.is_in(chunk.forms, allowlist).to_numpy(
                False
            )
            match_positions = np.flatnonzero(is_match[chunk.words.ids])
            word_ids = chunk.words.ids[match_positions]
            text_indices = (
                np.searchsorted(chunk.words.bounds, match_positions, side="right") - 1
            )
            quoted, targeted = chunk.context(match_positions, text_indices)
            weights = self.weights[term_ids[word_ids], edits[word_ids]]
            factors = (1 - quoted, (1 - quoted) * targeted, quoted)
            sums = [
                np.bincount(text_indices, weights * factor, len(texts))
                for factor in factors
            ]
            return np.column_stack([*sums, np.diff(chunk.words.bounds)])

        return extract_features


def learn_lexicon(examples_df: DataFrame, seed_terms: Sequence[str]) -> Lexicon:
    """Extend the seed terms with words that predict the ``toxic`` label, and weight each term.

    A fuzzy match is allowlisted if it occurs in at least two clean texts and in more clean texts
    than toxic ones. The precision of a term's remaining fuzzy matches sets the weight for unseen
    misspellings.
    """
    num_toxic, num_examples = examples_df.agg(count_if("toxic"), count("*")).first()
    base_rate = (num_toxic + 1) / (num_examples + 10)
    counts_df = written(_word_counts(examples_df))
    terms = tuple(sorted({*seed_terms, *_find_toxic_words(counts_df, base_rate)}))

    matches_df = written(_fuzzy_match_terms(counts_df, terms))
    is_benign = expr("edits > 0 AND clean >= 2 AND clean > toxic")
    allowlist = (
        matches_df.where(is_benign)
        .orderBy(desc("clean"), "word")
        .take(MAX_ALLOWLIST_WORDS)
    )
    counts = np.zeros((len(terms), len(_PRIOR_WEIGHTS), 2))
    for term_id, edits, *label_counts in (
        matches_df.where(~is_benign)
        .groupBy("term", "edits")
        .sum("toxic", "clean")
        .collect()
    ):
        counts[term_id, edits] = label_counts
    precision = (counts[..., 0] + _PRIOR_PSEUDOCOUNT * _PRIOR_WEIGHTS) / (
        counts.sum(axis=2) + _PRIOR_PSEUDOCOUNT
    )
    weights = ((precision - base_rate) / (1 - base_rate)).clip(0)
    return Lexicon(terms, weights, tuple(row.word for row in allowlist))


def _word_counts(examples_df: DataFrame) -> DataFrame:
    """Compute each normalized word's document frequency in ``toxic`` and ``clean`` texts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(batch["text"])
        ):
            chunk = NormalizedChunk.of(rows["text"])
            forms = chunk.forms.dictionary_encode()
            form_ids = forms.indices.to_numpy()
            counts = np.zeros((2, len(forms.dictionary)), int)
            for word_ids, is_toxic in zip(
                chunk.words.by_text(), rows["toxic"].to_pylist()
            ):
                counts[int(is_toxic), value_counts(form_ids[word_ids])[0]] += 1
            yield pa.record_batch(
                [forms.dictionary, *counts], ["word", "clean", "toxic"]
            )

    counts_df = examples_df.mapInArrow(
        count_words, "word string, clean long, toxic long"
    )
    return counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _find_toxic_words(counts_df: DataFrame, base_rate: float) -> list[str]:
    """Return the top words that occur mostly in toxic texts and pass a likelihood-ratio test."""
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_llr = when(
        clean > 0, clean * (log1p(-toxic_rate) - math.log1p(-base_rate))
    ).otherwise(0)
    terms_df = (
        counts_df.where(toxic_rate >= (1 + base_rate) / 2)
        .where(col("word").rlike(rf"^[\p{{L}}\p{{M}}]{{2,{MAX_TERM_CHARS}}}$"))
        .withColumn("surprise", toxic * log(toxic_rate / base_rate) + clean_llr)
        .where(col("surprise") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return [
        row.word for row in terms_df.orderBy(desc("surprise"), "word").take(MAX_TERMS)
    ]


def _fuzzy_match_terms(counts_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = LexiconTrie(terms)
        for batch in batches:
            term_ids, edits = trie.match(batch["word"])
            names = [*batch.schema.names, "term", "edits"]
            yield pa.record_batch([*batch.columns, term_ids, edits], names).filter(
                term_ids >= 0
            )

    return counts_df.mapInArrow(
        match, "word string, clean long, toxic long, term long, edits long"
    )
