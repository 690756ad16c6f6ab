"""Test cross-parsing against substring search, and language identification accuracy on held-out documents."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from bookwright.llm.arrays import from_binary
from bookwright.llm.jobs import document_languages, read_table
from bookwright.llm.language import (
    build_automaton,
    count_phrases,
    identify_languages,
    filter_by_language,
    fit_language_models,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, documents, prose, words
from tests.support import make_df, values

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def late(seed, count=60):
    return " ".join(words(random.Random(seed), count, "qrstuvwxyzé"))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(n), lang)
        for n in range(100, 300)
        for generate_text, lang in ((prose, "early"), (late, "late"))
    ]
    return fit_language_models(
        make_df(
            spark,
            [*rows, (1, None, "mute"), (2, "12", "mute"), (3, "abc", None)],
            LABELLED_DOCS_SCHEMA,
        )
    )


@settings(deadline=None, database=None)
@given(
    some.text("abc", min_size=1, max_size=60),
    some.lists(some.text("abcd", min_size=1, max_size=80), min_size=1),
)
def test_automaton_phrase_counts_match_substring_search(reference, texts):
    def count_phrases_naive(text):
        match_length = max(
            (n for n in range(1, len(text) + 1) if text[:n] in reference), default=1
        )
        return 1 + count_phrases_naive(text[match_length:]) if text else 0

    automaton = build_automaton(from_binary(pa.array([reference])).values)
    assert count_phrases(from_binary(pa.array(texts)), [automaton])[
        :, 0
    ].tolist() == list(map(count_phrases_naive, texts))


def test_identifies_language_of_held_out_documents(spark, data_dir):
    labels_df = read_table(spark, data_dir / "sf0.01", "documents").select(
        "doc_id", "lang"
    )
    predictions_df = document_languages(spark, str(data_dir / "sf0.01")).join(
        labels_df, "doc_id"
    )
    [(held_out_fraction, accuracy)] = values(
        predictions_df,
        "avg(int(held_out))",
        "avg(int(lang = lang_pred)) FILTER (WHERE held_out)",
    )
    assert 0.15 < held_out_fraction < 0.25 and accuracy > 0.97


def test_prediction_uses_full_text_not_just_prefix(spark, languages):
    docs = documents(spark, [(1, f"{prose(1, 2000)} {late(1, 6000).upper()}")])
    assert values(identify_languages(docs, languages), "lang_pred") == [("late",)]


def test_every_edge_case_row_gets_a_prediction(odd_docs, languages):
    assert list(languages) == ["early", "late"]
    predictions_df = identify_languages(odd_docs, languages)
    assert collect_row_counts(predictions_df, "doc_id") == collect_row_counts(
        odd_docs, "doc_id"
    )
    assert values(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (n, 0) for n in (None, 1, 2, 3, 4)
    ]
    assert collect_row_counts(
        predictions_df.filter("doc_id BETWEEN 5 AND 7 AND score > 0.99"), "lang_pred"
    ) == {("early",): 5}


def test_ties_are_broken_alphabetically(spark):
    identical_models = fit_language_models(
        make_df(spark, [(1, prose(1), "b"), (2, prose(1), "a")], LABELLED_DOCS_SCHEMA)
    )
    assert values(
        identify_languages(documents(spark, [(1, prose(2))]), identical_models),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_filter_keeps_only_confident_predictions(spark, odd_docs, languages):
    filtered_df = filter_by_language(odd_docs, languages)
    assert filtered_df.schema == odd_docs.schema
    assert values(filtered_df, "doc_id") == [
        (n,) for n in (None, None, 5, 5, 6, 6, 7, 8)
    ]
    assert (
        filter_by_language(
            documents(spark, [(1, "совсем другое письмо")]), languages
        ).count()
        == 0
    )


def test_without_labels_predicts_und_and_drops_only_texts_without_letters(
    spark, odd_docs, no_docs, languages
):
    assert fit_language_models(make_df(spark, [], LABELLED_DOCS_SCHEMA)) == {}
    assert collect_row_counts(identify_languages(odd_docs, {}), "lang_pred") == {
        ("und",): len(EDGE_CASE_ROWS)
    }
    assert filter_by_language(odd_docs, {}).count() == len(EDGE_CASE_ROWS) - 5
    assert identify_languages(no_docs, languages).count() == 0


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_models(
            make_df(
                spark, [(n, "abc", str(n)) for n in range(3)], LABELLED_DOCS_SCHEMA
            ),
            max_languages=2,
        )
