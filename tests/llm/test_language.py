"""Test language identification accuracy on held-out data."""

from __future__ import annotations

import random
import zlib

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_prose
from tests.support import read_rows
from viromart.llm.language import fit_language_model, identify_languages
from viromart.llm.queries import document_languages

TO_CYRILLIC = str.maketrans("adeghinort", "адегхинорт")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_prose(rng, rng.randint(20, 200), lang), lang)
        for i in range(60)
        for lang in SYLLABLES
    ]
    cyrillic_rows = [
        (i, generate_prose(rng, 80).lower().translate(TO_CYRILLIC), "aa")
        for i in range(60)
    ]
    invalid_rows = [(1, None, "dd"), (2, "42", "dd"), (3, "unlabelled words", None)]
    return fit_language_model(
        documents(spark, rows + cyrillic_rows + invalid_rows), 3, 100
    )


def collect_predictions(spark, model, texts):
    return sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def test_identifies_and_accepts_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [(lang, length) for lang in SYLLABLES for length in (3, 10, 100, 100_000)]
    predictions = collect_predictions(
        spark, model, [generate_prose(rng, length, lang) for lang, length in cases]
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_multi_script_language_has_centroid_per_script(spark, model):
    text = generate_prose(random.Random(3), 300).lower()
    predictions = collect_predictions(spark, model, [text, text.translate(TO_CYRILLIC)])
    assert set(model.languages) == set(SYLLABLES)
    # A single centroid between two orthogonal scripts could not score above 0.71 for both.
    assert all(row.lang_pred == "aa" and row.score > 0.8 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    (prediction,) = collect_predictions(
        spark,
        model,
        [f"{generate_prose(rng, 40, 'cc')} {generate_prose(rng, 4000, 'bb')}"],
    )
    assert prediction.lang_pred == "bb"


def test_out_of_distribution_texts_are_rejected_but_assigned_known_language(
    spark, model
):
    predictions = collect_predictions(
        spark, model, ["καλημέρα σας φίλοι μου " * 9, "zyxxy wvwv jjkx " * 20, "語"]
    )
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_predictions(spark, model, [*EDGE_CASE_TEXTS, "́"])
    undetermined_ids = [row.doc_id for row in predictions if row.lang_pred == "und"]
    assert undetermined_ids == [0, 1, 2, 3, 4, len(EDGE_CASE_TEXTS)]
    assert all(
        row.score == 0 and row.rejected for row in predictions if row.lang_pred == "und"
    )


def test_duplicate_rows_and_null_ids_each_get_a_prediction(spark, model):
    docs = documents(spark, [(7, "thering"), (7, "thering"), (None, "thering")])
    assert [row.lang_pred for row in identify_languages(docs, model).collect()] == [
        "aa"
    ] * 3


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    assert collect_predictions(spark, tied_model, ["same"])[0].lang_pred == "yy"


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    predictions = collect_predictions(spark, model, ["words", None])
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_accuracy_on_corpus(spark, medium):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium, "documents")}
    predictions = document_languages(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in predictions) <= 0.01 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(5)
    labels = ["bb" if zlib.crc32(b"%d" % i) % 4 == 2 else "aa" for i in range(40)]
    rows = [(i, generate_prose(rng, 30, lang), lang) for i, lang in enumerate(labels)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"aa"}
