"""Tests for text features and the additive model, using hand-computed values, known functions and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from bookwright.llm.additive_model import fit_additive_model
from bookwright.llm.jobs import quality_scores, read_table
from bookwright.llm.quality import (
    FEATURES,
    fit_quality_model,
    compute_feature_matrix,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURES,
            compute_feature_matrix(
                pa.array(["other", "A big dog.\nA big dog.\n\n$$ 42", None])
            )[1],
        )
    )
    expected = {
        "upper_case_share": 2 / 28,
        "digit_share": 2 / 28,
        "prose_mark_share": 2 / 28,
        "symbol_share": 2 / 28,
        "non_ascii_share": 0,
        "words": 8,
        "mean_word_length": 20 / 8,
        "short_word_share": 4 / 8,
        "long_word_share": 0,
        "letterless_word_share": 2 / 8,
        "repeated_word_share": 3 / 8,
        "top_word_share": 2 / 8,
        "repeated_trigram_share": 1 / 6,
        "words_per_line": 8 / 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert actual == pytest.approx(expected)


def test_features_are_independent_of_other_rows_in_batch():
    texts = pa.array([text for _, text in EDGE_CASE_ROWS])
    batch_features = compute_feature_matrix(texts)
    assert (
        batch_features
        == np.vstack(
            [compute_feature_matrix(texts[n : n + 1]) for n in range(len(texts))]
        )
    ).all()
    assert not batch_features[:2].any()


def test_model_detects_pairwise_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 5))
    labels = (
        (features[:, 1] * features[:, 3] > 0) & (abs(features[:, 0]) < 0.8)
    ).astype(float)
    model = fit_additive_model(features[:4000], labels[:4000], pairs=1)
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]
    assert np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:]) > 0.95


def test_model_has_high_recall_on_held_out_labels(spark, data_dir):
    labels_df = read_table(spark, data_dir / "sf0.1", "labels")
    scored_df = (
        quality_scores(spark, str(data_dir / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    hits_df = scored_df.selectExpr("quality", "int(predicted = quality) AS hit")
    recall = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert recall[0] > 0.9 and recall[1] > 0.98


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    labels_df = make_df(
        spark,
        [(1, 0), (2, 0), (5, 1), (5, 1), (6, 1), (6, 0), (7, None), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    features_df = extract_text_features(odd_docs)
    scored_df = score_quality(features_df, fit_quality_model(features_df, labels_df))
    assert collect_row_counts(
        scored_df.filter("score > 0 AND score < 1"), "doc_id"
    ) == collect_row_counts(odd_docs, "doc_id")


def test_scores_default_to_one_half_without_labels(spark, odd_docs, no_docs):
    model = fit_quality_model(
        extract_text_features(no_docs), make_df(spark, [], LABELS_SCHEMA)
    )
    assert set(
        values(score_quality(extract_text_features(odd_docs), model), "score")
    ) == {(0.5,)}
    assert score_quality(extract_text_features(no_docs), model).count() == 0
