"""Score texts for toxicity, detecting misspelled abuse and discounting quoted abuse.

Words are matched against a lexicon with Levenshtein automata (``levenshtein``, ``toxic_lexicon``).
The context window around each match determines the degree to which it is quoted or targets the
reader (``abuse_context``). Logistic regression converts the per-text totals into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, xxhash64

from ordermill.llm.batches import map_text_chunks, sanitized_text
from ordermill.llm.columns import PassthroughColumns
from ordermill.llm.logistic import fit_logistic
from ordermill.llm.shingles import shingle_hashes
from ordermill.llm.tables import broadcast_if_small, written
from ordermill.llm.toxic_lexicon import Lexicon, learn_lexicon
from ordermill.storage.scratch import scratch_scope

TOXICITY_COLUMNS = ("score", "predicted")
# Common English, German, French and Spanish insults to seed the lexicon when labels are scarce.
SEED_TERMS = """
    arschloch asshole bastard cabrón connard cretin crétin dumbass dummkopf estúpido gilipollas
    idiot idiota imbecile imbécil imbécile jackass moron salaud scumbag stupid trottel vollidiot
""".split()
# The intercept, then coefficients for log-scaled unquoted, targeted, quoted and word counts.
_PRIOR_WEIGHTS = np.array([-1.5, 5.0, 2.5, 0.3, -0.4])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its features."""

    lexicon: Lexicon
    weights: np.ndarray


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    seed_terms: Sequence[str] = tuple(SEED_TERMS),
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train on a sample of up to ``max_examples`` rows from ``labels_df`` (``doc_id``, ``toxic``).

    Null labels, null ids and labels with no matching document are ignored. Duplicate labels for an
    id resolve to the maximum. Exact duplicates and most near-duplicates count once, so a heavily
    duplicated text cannot add all its words to the lexicon. With no labels, the model falls back
    to the seed terms and prior weights.
    """
    labels_by_doc = labels_df.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels_by_doc = labels_by_doc.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    sample_df = written(
        labels_by_doc.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples_df = docs_df.select("doc_id", "text").join(
        broadcast_if_small(sample_df), "doc_id"
    )
    hashed_df = examples_df.select(
        "toxic", sanitized_text().alias("text"), _minhash_key().alias("family")
    )

    with scratch_scope():
        examples_df = written(
            hashed_df.groupBy("family", "toxic").agg(F.min("text").alias("text"))
        )
        lexicon = learn_lexicon(examples_df, seed_terms)
        features_df = written(
            examples_df.select("toxic", "family", _lexicon_features(lexicon))
        )
        rows = features_df.orderBy("family", "toxic").take(max_examples)
    features = np.array([[1.0, *row.evidence] for row in rows]).reshape(
        -1, len(_PRIOR_WEIGHTS)
    )
    targets = np.array([row.toxic for row in rows], float)
    weights = fit_logistic(
        features, targets, np.ones(len(rows)), _PRIOR_WEIGHTS, stiffness=1.0
    )
    return ToxicityModel(lexicon, weights)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if the score is at least 0.5).

    Scoring uses the full text and no other columns. Null or empty text is treated as having no
    matches.
    """
    intercept, *weights = model.weights.tolist()
    logit = intercept + sum(
        weight * col("evidence")[i] for i, weight in enumerate(weights)
    )
    passthrough = PassthroughColumns(docs_df, without=TOXICITY_COLUMNS)
    df = docs_df.select(*passthrough.hidden(), _lexicon_features(model.lexicon))
    df = df.withColumn("score", 1 / (1 + exp(-logit)))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return df.select(*passthrough.restored(), "score", predicted)


def _lexicon_features(lexicon: Lexicon) -> Column:
    def build_extractor():
        extract_features = lexicon.reader()
        return lambda texts: np.log1p(extract_features(texts)).tolist()

    return map_text_chunks(build_extractor, "array<double>").alias("evidence")


def _minhash_key() -> Column:
    """Return the minimum shingle hash, which near-duplicates are likely to share."""

    def compute_minhashes(texts: pa.Array) -> list:
        return [
            int(hashes[:1].view(np.int64).sum()) for hashes in shingle_hashes(texts, 5)
        ]

    return map_text_chunks(lambda: compute_minhashes, "long")
