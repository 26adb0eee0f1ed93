"""Identify a text's language from the TF-IDF of its character n-grams.

The classifier is a sparse multinomial logistic regression (see ``ftrl``), calibrated with
temperature scaling. N-grams of one to three characters are hashed into a fixed number of features,
so the model size depends only on the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, isnotnull, lit, xxhash64

from ordermill.llm.batches import map_text_chunks, sanitized_text, value_counts
from ordermill.llm.columns import (
    PassthroughColumns,
    document_key,
    text_or_empty,
    deterministic_uniform,
)
from ordermill.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from ordermill.llm.tables import broadcast_if_small, written
from ordermill.storage.scratch import scratch_scope

UNDETERMINED = "und"
LANGUAGE_COLUMNS = ("lang_pred", "score")
MAX_LANGUAGES = 256
FEATURE_BITS = 17
N_FEATURES = 1 << FEATURE_BITS

_CALIBRATION_FRACTION = 0.2
# One odd multiplier per n-gram length.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Uses half a megabyte per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their L2-normalised sublinear TF-IDF values."""
        features, counts = _ngram_counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / np.sqrt(values @ values)

    def logits(self, text: str) -> np.ndarray:
        """Return one uncalibrated score per language."""
        features, values = self.vector(text)
        return values @ self.weights.take(features, axis=0)

    def classify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by name."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text).astype(float) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    learner: FtrlOptimizer = FtrlOptimizer(),
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows, including duplicates. The weights and
    temperature are fitted on a sample of at most ``max_examples``, with an equal quota per
    language. If no rows qualify, the model always predicts ``und``.
    """
    labelled_df = docs.select("doc_id", "text", col("lang").cast("string"))
    labelled_df = labelled_df.where(isnotnull("lang") & text_or_empty().rlike(r"\p{L}"))
    lang_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart.")
    idf = 1 + np.log(
        (1 + sum(lang_counts.values())) / (1 + _document_frequencies(labelled_df))
    )
    model = LanguageModel(
        tuple(lang_counts), idf.astype(np.float32), np.zeros((N_FEATURES, 0))
    )
    if not lang_counts:
        return model

    with scratch_scope():
        sample = written(_balanced_sample(labelled_df, lang_counts, max_examples, seed))
        examples = written(_vectorize(sample.where("NOT held_back"), model))
        model = replace(
            model, weights=learner.fit(examples, N_FEATURES, len(lang_counts))
        )
        return _calibrate(model, sample.where("held_back"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    A text that is null or has no letters gets ``und`` with a score of 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> list:
        return [broadcast_model.value.classify(text) for text in texts.to_pylist()]

    passthrough = PassthroughColumns(docs, without=LANGUAGE_COLUMNS)
    prediction = map_text_chunks(
        lambda: classify, "lang_pred string, score double"
    ).alias("verdict")
    return docs.select(*passthrough.hidden(), prediction).select(
        *passthrough.restored(), "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose predicted language scores at least ``min_score``.

    A model with no languages cannot score texts, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    join_key = document_key().alias("document")
    passthrough = PassthroughColumns(docs)
    scored_df = identify_languages(docs.select(join_key, "text"), model)
    rejected_df = written(
        scored_df.where(col("score") < max(min_score, 1e-9)).select("document")
    )
    df = docs.select(*passthrough.hidden(), join_key)
    return df.join(broadcast_if_small(rejected_df), "document", "left_anti").select(
        passthrough.restored()
    )


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's hashed character n-grams and their counts.

    Runs of ASCII digits, punctuation and whitespace carry little language signal, so each is
    collapsed to a single space.
    """
    letters = f" {text.lower()} ".encode().translate(_LETTERS_ONLY).decode()
    code_points = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
    keep_mask = code_points != 32
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    code_points = code_points.compress(keep_mask)
    hashes = [code_points * _HASH_MULTIPLIERS[0]]
    for offset, multiplier in enumerate(_HASH_MULTIPLIERS[1:], 1):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * multiplier)
    return value_counts((np.concatenate(hashes) >> (32 - FEATURE_BITS)).view(np.int32))


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _ngram_counts(text.as_py())[0], 1)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"feature": indices, "documents": counts[indices]})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_features, "feature long, documents long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[features.to_numpy()] = doc_counts.to_numpy()
    return frequencies


def _balanced_sample(
    docs: DataFrame, lang_counts: dict[str, int], limit: int, seed: int
) -> DataFrame:
    """Draw a sample stratified by language and flag a holdout set for calibration.

    Languages with few examples are excluded from the holdout set and used only for training.
    """
    label = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
    class_size = lit(list(lang_counts.values()))[label]
    df = docs.select(
        "text",
        label.alias("label"),
        (deterministic_uniform(seed, "doc_id", "text") * class_size).alias("rank"),
        xxhash64(lit(seed + 1), "doc_id", "text").alias("turn"),
        (
            (deterministic_uniform(seed + 2, "text") < _CALIBRATION_FRACTION)
            & (class_size >= 10)
        ).alias("held_back"),
    )
    sample = df.where(col("rank") <= limit / len(lang_counts))
    return sample.orderBy("rank", "turn").limit(limit).repartition("turn")


def _vectorize(sample: DataFrame, model: LanguageModel) -> DataFrame:
    def vectorize_texts(texts: pa.Array) -> list:
        return [model.vector(text) for text in texts.to_pylist()]

    vector = map_text_chunks(
        lambda: vectorize_texts, "features array<int>, values array<float>"
    )
    return sample.withColumn("vector", vector).select("label", "turn", "vector.*")


def _calibrate(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    def compute_logits(texts: pa.Array) -> list:
        return [model.logits(text) for text in texts.to_pylist()]

    scored_rows = sorted(
        holdout_df.select(
            "label", map_text_chunks(lambda: compute_logits, "array<float>")
        ).collect()
    )
    labels, logits = (
        np.array([row[column] for row in scored_rows]) for column in (0, 1)
    )
    return replace(model, temperature=fit_temperature(logits, labels))
