"""Counts and tokenizer fertility match a reference, and thresholds reject low-quality text."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import sentencepiece

from ordermill.llm import queries
from ordermill.llm.quality import evaluate_quality
from tests.llm.corpora import WORD, make_documents_df, generate_text, read_rows

# Deliberately corrupted synthetic texts, each mapped to the metric that should flag it.
LOW_QUALITY_CASES = {
    generate_text("table", 200).replace(" ", " | "): "token_entropy",
    " ".join(generate_text("spaced", 50)): "chars_per_token",
    generate_text("mojibake", 200).replace("a", "\N{YI SYLLABLE IT}"): "fallback_share",
}
CLEAN_ROWS = [
    (n, generate_text(n, 40 + 7 * n, lang), "aa")
    for n, lang in enumerate(["aa", "cc"] * 30)
]
REPETITIVE_TEXTS = [
    "a b c d e a b c d e f",
    "a " * 6,
    "x\n x\nx\n \n \n\nx\r\nx <#>",
    "a b c d a b c d",
]


def reference_counts(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_job_agrees_with_unseen_quality_labels(spark, shop_dir):
    rows = {
        row.doc_id: row for row in queries.document_quality(spark, shop_dir).collect()
    }
    for doc in read_rows(shop_dir, "documents"):
        assert (
            rows[doc["doc_id"]].asDict().items()
            >= reference_counts(doc["text"]).items()
        )
    labels = [
        row
        for row in read_rows(shop_dir, "labels")
        if not rows[row["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (label["quality"], rows[label["doc_id"]].kept) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_handles_empty_input_without_lang_column(spark):
    assert evaluate_quality(make_documents_df(spark, []).drop("lang")).collect() == []
