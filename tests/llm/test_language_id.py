"""Language identification is accurate and well calibrated on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from ordermill.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

TRAINING = [
    (n, generate_text(n, 20, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, TRAINING + make_edge_case_rows())
    )


def test_job_is_accurate_and_calibrated_on_holdout_set(spark, shop_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(shop_dir, "documents")
    }
    rows = queries.predict_languages(spark, shop_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out])
    assert (
        accuracy > 0.98
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.03
    )


def test_training_is_deterministic_and_l1_penalty_increases_sparsity(spark, model):
    docs_df = make_documents_df(spark, TRAINING + make_edge_case_rows()).repartition(5)
    assert np.array_equal(train_language_model(docs_df).weights, model.weights)
    sparse_model = train_language_model(
        docs_df, learner=FtrlOptimizer(l1=0.3, epochs=1)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(3_000, 3)) * 2
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_untrained_model_predicts_undetermined_and_drops_only_blank_documents(spark):
    untrained_model = train_language_model(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "")])
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, untrained_model).collect()
    ] == [1]
    assert (
        identify_languages(make_documents_df(spark, []), untrained_model).collect()
        == []
    )
