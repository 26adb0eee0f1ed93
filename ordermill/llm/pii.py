"""Detect PII with weak supervision, using only DataFrame functions.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them
(``pii_labelers``). Spark counts the vote patterns across the corpus; the number of possible patterns
depends only on the labelers. Expectation-maximisation estimates each labeler's accuracy from these
counts (``label_model``). The resulting soft labels train a logistic span classifier, which is
applied as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    flatten,
    greatest,
    inline_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ordermill.llm.columns import PassthroughColumns, document_key, text_or_empty
from ordermill.llm.label_model import estimate_labeler_accuracies, estimate_soft_labels
from ordermill.llm.logistic import fit_logistic
from ordermill.llm.pii_labelers import (
    ASSIGNMENT_PATTERN,
    BASE_KINDS,
    CANDIDATE_PATTERNS,
    is_base_span,
    labeler_votes,
)
from ordermill.llm.tables import written, materialize_with_cleanup

CONTEXT_CHARS = 48
# Prior weights for a vote and for having no positive vote; they apply if the corpus has no examples.
_PRIOR_VOTE_WEIGHT = 2.0
_PRIOR_UNSUPPORTED_WEIGHT = -6.0


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier, holding estimated labeler accuracies and feature weights."""

    reliability: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row of :func:`extract_candidate_spans` is PII."""
        logit = sum(
            self.weights[name] * value for name, value in _span_features().items()
        )
        return when(col("base"), 1.0).otherwise(1 / (1 + exp(-logit)))


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end``, ``probability`` and ``base``, ordered by start.

    Offsets are in code points, with an exclusive end. Base spans are emails, plus IP addresses,
    card numbers and international phone numbers that pass validation; they are always kept. Any
    other span must reach ``min_probability`` and must not be nested in another span. If no
    ``classifier`` is given, one is trained on ``docs``.

    Null or empty text has no spans. Duplicate rows get the same spans and count once in training.
    """

    def detect_spans() -> DataFrame:
        candidates = written(extract_candidate_spans(docs))
        probability = (classifier or train_span_classifier(candidates)).probability()
        scored = candidates.withColumn("probability", probability)
        return _collect_spans_by_document(
            scored.where(col("base") | (col("probability") >= min_probability))
        )

    passthrough = PassthroughColumns(docs, without=["spans"])
    df = docs.select(*passthrough.hidden(), document_key().alias("document"))
    df = df.join(
        materialize_with_cleanup(docs.sparkSession, detect_spans), "document", "left"
    )
    return df.select(*passthrough.restored(), coalesce("spans", array()).alias("spans"))


def extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span in each ``document``, with labeler votes and attributes."""
    guard_columns = {
        guard: f"guard_{i}" for i, (guard, _) in enumerate(CANDIDATE_PATTERNS.values())
    }
    df = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    df = df.withColumns(
        {name: col("text").rlike(guard) for guard, name in guard_columns.items()}
    )
    df = df.withColumns(
        {
            kind: when(
                col(guard_columns[guard]), regexp_extract_all("text", lit(pattern), 0)
            )
            for kind, (guard, pattern) in CANDIDATE_PATTERNS.items()
        }
    )
    matches = flatten(
        array_compact(array(*map(_extract_matches_with_gaps, CANDIDATE_PATTERNS)))
    )
    matches = df.select("document", inline_outer(matches)).where("kind IS NOT NULL")
    matches = matches.repartition("document").dropDuplicates(
        ["document", "kind", "place"]
    )

    assignment_prefix = regexp_extract("value", ASSIGNMENT_PATTERN, 0)
    match_window = Window.partitionBy("document", "kind").orderBy("place")
    spans = matches.select(
        "document",
        "kind",
        F.sum(col("gap") + F.length("value")).over(match_window).alias("end"),
        regexp_replace("value", ASSIGNMENT_PATTERN, "").alias("value"),
        concat("before", assignment_prefix).alias("before"),
    ).withColumn("base", is_base_span())
    spans = spans.where(col("base") | ~col("kind").isin(*BASE_KINDS))
    derived_columns = {
        "start": col("end") - F.length("value"),
        **labeler_votes(),
        **_span_attributes(),
    }
    return spans.withColumns(derived_columns).drop("value", "before")


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train a span classifier on all candidates, without manual labels.

    Base spans are fixed as positives, and other spans with no positive vote as negatives.
    """
    features = _span_features()
    labelers = list(labeler_votes())
    pattern_counts = candidates.groupBy("kind", "base", *features.values()).count()
    rows = sorted(pattern_counts.collect())
    kind_one_hot = np.eye(len(CANDIDATE_PATTERNS))[
        [list(CANDIDATE_PATTERNS).index(row.kind) for row in rows]
    ]
    matrix = np.array([row[1:] for row in rows], float).reshape(-1, len(features) + 2)
    is_base = matrix[:, 0]
    inputs = matrix[:, 1:-1]
    counts = matrix[:, -1]
    votes = inputs[:, : len(labelers)]
    unsupported = inputs[:, len(labelers)]

    known_labels = np.select([is_base > 0, unsupported > 0], [1.0, 0.0], np.nan)
    labels = estimate_soft_labels(votes, kind_one_hot, known_labels, counts)
    prior = np.zeros(len(features))
    prior[: len(labelers)], prior[len(labelers)] = (
        _PRIOR_VOTE_WEIGHT,
        _PRIOR_UNSUPPORTED_WEIGHT,
    )
    weights = fit_logistic(inputs, labels, counts, prior, stiffness=1.0)
    accuracies = dict(
        zip(labelers, estimate_labeler_accuracies(votes, labels, counts).tolist())
    )
    return SpanClassifier(accuracies, dict(zip(features, weights.tolist())))


def _extract_matches_with_gaps(kind: str) -> Column:
    """Return the matches for ``kind``, each with the length and suffix of the gap preceding it.

    A running sum of gap and match lengths gives offsets in one pass, whereas searching for each
    match would take quadratic time.
    """

    def build_match_struct(pair: Column, index: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            index.alias("place"),
            pair[kind].alias("value"),
            F.length(pair["gaps"]).alias("gap"),
            right(pair["gaps"], lit(CONTEXT_CHARS)).alias("before"),
        )

    gaps = F.slice(split("text", CANDIDATE_PATTERNS[kind][1]), 1, size(kind)).alias(
        "gaps"
    )
    return when(size(kind) > 0, transform(arrays_zip(kind, gaps), build_match_struct))


def _span_attributes() -> dict[str, Column]:
    """Return the binary span attributes that the classifier uses alongside labeler votes."""
    length = F.length("value")
    attributes = {
        "is_short": length < 10,
        "is_long": length > 40,
        "has_digit": col("value").rlike("[0-9]"),
        "has_letter": col("value").rlike(r"\p{L}"),
        "opens_sentence": col("before").rlike(r"(?:^|[.!?] |\n)\z"),
    }
    return {name: attribute.cast("int") for name, attribute in attributes.items()}


def _span_features() -> dict[str, Column]:
    labelers = list(labeler_votes())
    supported = col("base") | (greatest(*labelers) > 0)
    return {
        **{name: col(name) for name in labelers},
        "unsupported": (~supported).cast("int"),
        **{
            kind: (supported & (col("kind") == kind)).cast("int")
            for kind in CANDIDATE_PATTERNS
        },
        **{name: col(name) for name in _span_attributes()},
    }


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    spans = spans.withColumn(
        "rank", array_position(lit(list(CANDIDATE_PATTERNS)), col("kind"))
    )
    span_window = Window.partitionBy("document").orderBy("start", desc("end"), "rank")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("reach", max_previous_end).where(
        "base OR reach IS NULL OR reach < end"
    )
    span = struct("kind", "start", "end", "probability", "base").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "rank", span)))
    return spans.groupBy("document").agg(sorted_spans["span"].alias("spans"))
