"""Tests for the ordinal quality model's likelihood and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.support import read_rows
from viromart.llm.quality import fit_quality_model, ordinal_loss, score_quality
from viromart.llm.queries import document_quality

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(rng: random.Random, grade: int, length: int = 60) -> str:
    # Deliberately corrupt the text: each defect lowers the grade by one from a maximum of 3.
    defects = rng.sample(["symbols", "spam", "shouting"], 3 - grade)
    tokens = words(rng, length) + ["jackpot"] * ("spam" in defects)
    text = ("### " if "symbols" in defects else " ").join(tokens)
    return text.upper() if "shouting" in defects else text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, generate_graded_text(rng, i % 4)) for i in range(400)]
    invalid_ratings = [(None, 3), (0, None), (0, 9), (0, 3), (400, 1), (999, 1)]
    ratings_df = spark.createDataFrame(
        [*((i, i % 4) for i in range(400)), *invalid_ratings], RATINGS_SCHEMA
    )
    corpus_df = documents(spark, [*rows, rows[0], (400, None)])
    return fit_quality_model(corpus_df, ratings_df, grades=4, max_examples=360)


def test_ordinal_loss_and_gradient_match_cumulative_logit_reference():
    scores = np.array([-1.0, 0.3, 2.0, 0.1])
    thresholds = np.array([-0.5, 1.0])
    grades = np.array([0, 1, 2, 2])
    weights = np.array([1.0, 2.0, 1.0, 0.5])

    def reference_loss(params):
        tail_probs = 1 / (
            1 + np.exp(np.array([-np.inf, *params[4:], np.inf]) - params[:4, None])
        )
        return -weights @ np.log(
            tail_probs[range(4), grades] - tail_probs[range(4), grades + 1]
        )

    params = np.concatenate([scores, thresholds])
    loss, *gradient = ordinal_loss(scores, thresholds, grades, weights)
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert loss == pytest.approx(reference_loss(params))
    assert np.concatenate(gradient) == pytest.approx(numerical_gradient, abs=1e-6)


def test_predicts_grades_for_unseen_texts(spark, model):
    rng = random.Random(2)
    docs_df = documents(
        spark, [(i, generate_graded_text(rng, i % 4)) for i in range(80)]
    )
    predictions = score_quality(docs_df, model).collect()
    assert (np.diff(model.thresholds) > 0).all()
    assert sum(round(row.expected_grade) == row.doc_id % 4 for row in predictions) >= 76
    assert all(row.selected == (row.doc_id % 4 == 3) for row in predictions)
    lenient_df = docs_df.where(model.predict("text", min_grade=2)["selected"])
    assert {row.doc_id % 4 for row in lenient_df.collect()} == {2, 3}


def test_long_text_is_scored_without_truncation(spark, model):
    text = generate_prose(random.Random(3), 200_000)
    docs_df = documents(spark, [(0, text), (1, f"{text} jackpot")])
    clean, spam = sorted(score_quality(docs_df, model).collect())
    assert spam.expected_grade < clean.expected_grade


def test_edge_case_rows_are_scored_and_blank_texts_get_lowest_grade(spark, model):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (5, "x"), (None, "x")])
    predictions = score_quality(docs_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 <= row.tail_probability <= row.expected_grade <= 3 for row in predictions
    )
    assert {tuple(row[1:]) for row in predictions if row.doc_id in range(4)} == {
        (0, 0, False)
    }


def test_model_fitted_without_ratings_selects_every_text(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(
        empty_df, spark.createDataFrame([], RATINGS_SCHEMA), grades=3
    )
    assert score_quality(empty_df, model).isEmpty()
    assert score_quality(documents(spark, [(1, "words")]), model).first().selected


def test_held_out_accuracy_on_corpus(spark, medium):
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_rows(medium, "labels")
    }
    held_out_rows = [
        row for row in document_quality(spark, medium).collect() if row.held_out
    ]

    def selection_rate(label):
        return np.mean(
            [row.selected for row in held_out_rows if labels.get(row.doc_id) == label]
        )

    assert selection_rate((1, 0)) >= 0.9
    assert selection_rate((0, 0)) <= 0.2
    assert selection_rate((1, 1)) <= 0.6
