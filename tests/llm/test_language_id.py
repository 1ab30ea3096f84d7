"""Tests for language identification accuracy on held-out texts."""

import pytest

from orbitmart.llm.language_id import identify_languages, train_language_models
from orbitmart.llm.queries import language_predictions
from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

KNOWN_LANGUAGES = ("de", "en", "fr")


@pytest.fixture(scope="module")
def models(spark):
    class_sizes = {"en": 2000, "de": 300, "fr": 60}
    rows = [
        (generate_text(seed, 40, lang), lang)
        for lang in KNOWN_LANGUAGES
        for seed in range(class_sizes[lang])
    ]
    rows += [(None, "en"), ("12 34", "xx"), (generate_text(0, 40, "fi"), None)] + [
        rows[0]
    ] * 1000
    labelled_df = spark.createDataFrame(rows, "text string, lang string")
    return train_language_models(labelled_df, sample_texts=450)


def identify(spark, models, texts):
    return sorted(identify_languages(make_documents(spark, texts), models).collect())


def test_identifies_rare_and_common_languages_in_unseen_texts(spark, models):
    labels = KNOWN_LANGUAGES * 100
    texts = [
        generate_text(f"new {seed}", 5 + seed, lang) for seed, lang in enumerate(labels)
    ]
    rows = identify(spark, models, [text.title() for text in texts])
    assert models.languages == list(KNOWN_LANGUAGES)
    assert tuple(row.closest_language for row in rows) == labels
    assert (
        sum(row.rejected for row in rows) <= 9
        and min(row.confidence for row in rows) > 0.9
    )


def test_rejects_unknown_languages_but_reports_closest_language(spark, models):
    texts = [generate_text(seed, 30, "fi") for seed in range(20)] + [
        "съешь же ещё этих мягких булок"
    ]
    for row in identify(spark, models, texts):
        assert (
            row.rejected
            and row.language == "und"
            and row.closest_language in KNOWN_LANGUAGES
        )


def test_prediction_uses_full_text(spark, models):
    (row,) = identify(
        spark,
        models,
        [generate_text(0, 2000, "en") + " " + generate_text(0, 9000, "de")],
    )
    assert row.closest_language == "de"


def test_accuracy_on_held_out_sample_documents(spark, sample_folder, sample_documents):
    rows = language_predictions(spark, sample_folder).collect()
    held_out = [row for row in rows if row.held_out]
    n_correct = sum(
        row.lang_pred == sample_documents[row.doc_id]["lang"] for row in held_out
    )
    assert (
        len(rows) == len(sample_documents) and n_correct >= 0.97 * len(held_out) > 100
    )
    assert sum(row.score for row in held_out) == pytest.approx(n_correct, rel=0.02)
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and sum(row.rejected for row in held_out) < 5
    )


def test_handles_edge_case_rows(spark, models):
    df = make_edge_case_documents(spark)
    for row in assert_preserves_other_columns(identify_languages(df, models)):
        if any(character.isalpha() for character in row.text or ""):
            assert row.closest_language in KNOWN_LANGUAGES
        else:
            assert (row.closest_language, row.confidence, row.cross_entropy) == (
                "und",
                0,
                None,
            )
    assert [row.language for row in identify(spark, models, [None])] == ["und"]
    assert identify_languages(make_edge_case_documents(spark, []), models).count() == 0
    unlabelled_rows = identify_languages(df, train_language_models(df)).collect()
    assert {row.closest_language for row in unlabelled_rows} == {"und"}
