"""Toxicity scoring flags misspelled abuse but not quoted abuse. All toxic terms are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.levenshtein import LexiconTrie, max_edit_distance
from ordermill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    costs = [
        distance(left[1:], right) + 1,
        distance(left, right[1:]) + 1,
        distance(left[1:], right[1:]) + (left[0] != right[0]),
    ]
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(distance(left[2:], right[2:]) + 1)
    return min(costs)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abé", min_size=3, max_size=11), max_size=8, unique=True),
    st.lists(st.text("abé😀", max_size=2), max_size=6),
)
def test_lexicon_trie_matches_reference_edit_distance(terms, typos):
    words = ["", "a" * 40]
    words += [
        t[:pos] + typo + t[pos + 2 :]
        for t in terms
        for typo in typos
        for pos in (0, 3, 8)
    ]
    matches = zip(*LexiconTrie(terms).match(pa.array(words)))
    for word, (term_index, edits) in zip(words, matches):
        candidates = [(distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [
            (dist, i) for dist, i in candidates if dist <= max_edit_distance(terms[i])
        ]
        assert (edits, term_index) == min(candidates, default=(-1, -1))


def test_training_learns_toxic_terms_and_benign_near_matches_ignoring_duplicates(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {'gromble' if n % 5 == 0 else 'grumble'}")
        for n in range(200)
    ]
    rows += [
        (n, "gromble bystander " + generate_text("copied", 30))
        for n in range(200, 300, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels = spark.createDataFrame(
        [*labels, (0, 0), (None, 1), (1, None), (9_000, 0)], LABEL_SCHEMA
    )
    model = train_toxicity_model(
        make_documents_df(spark, rows + make_edge_case_rows()), labels, seed_terms=()
    )
    assert (model.lexicon.terms, model.lexicon.harmless) == (("gromble",), ("grumble",))

    texts = [
        "grombel grommble",
        "grumble bystander",
        generate_text(0, 5_000) + " Gromble." * 9,
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 0, 1]


def test_job_meets_error_rate_bounds_on_holdout_set(spark, shop_dir):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, shop_dir).collect()
    }
    assert len(rows) == len(read_rows(shop_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = [
        label
        for label in read_rows(shop_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]].predicted) for label in labels
    )
    assert (
        confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
        and confusion_matrix[1, 1] >= confusion_matrix[1, 0]
    )
