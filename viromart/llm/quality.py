"""Score document quality with an ordinal regression model trained on graded ratings.

A linear model over hashed text features scores each document, and ordered thresholds map scores to
grades: ``P(grade >= g) = sigmoid(score - threshold[g])``. This gives an expected grade for ranking
and the probability of reaching a minimum grade for filtering.

The features are word presence, repeated n-gram ratios, and the frequencies of character-class
patterns (shapes), which distinguish prose from tables, all-caps text and symbol noise.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from viromart.llm import texts as tx
from viromart.llm.optimise import minimise
from viromart.llm.texts import RaggedArray
from viromart.session import materialize, scratch_scope

WORD_BITS = 20
SHAPE_BITS = 14
REPEAT_WIDTHS = (1, 2, 4, 8)
FEATURE_COUNT = (1 << WORD_BITS) + (1 << SHAPE_BITS) + len(REPEAT_WIDTHS)

# Scale up the small ratio features so they are comparable to the binary word-presence features.
_SHARE_SCALE = 8.0
_SPACE = ord(" ")


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and one threshold for each grade from 1 up. Grades start at 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def predict(
        self,
        text: Column | str,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> Column:
        """Score the full text as a struct of ``expected_grade``, ``tail_probability``, ``selected``.

        ``tail_probability`` is ``P(grade >= min_grade)``, where ``min_grade`` defaults to the top
        grade. A text is selected if that is at least ``min_probability``. Null or blank texts get
        grade 0.
        """
        thresholds = self.thresholds
        min_grade = len(thresholds) if min_grade is None else min_grade
        if not 1 <= min_grade <= len(thresholds):
            raise ValueError(f"min_grade must be between 1 and {len(thresholds)}.")
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def predict_batch(texts: pa.Array) -> pa.Array:
            groups, is_blank = _extract_feature_groups(texts)
            scores = sum(
                tx.row_sums(
                    broadcast_weights.value[features.values] * values, features.offsets
                )
                for features, values in groups
            )
            tail_probs = _sigmoid(scores[:, None] - thresholds) * ~is_blank[:, None]
            return tx.make_struct_array(
                expected_grade=tail_probs.sum(axis=1),
                tail_probability=tail_probs[:, min_grade - 1],
                selected=(tail_probs[:, min_grade - 1] >= min_probability) & ~is_blank,
            )

        result_schema = (
            "expected_grade double, tail_probability double, selected boolean"
        )
        return tx.map_texts(text, predict_batch, result_schema)


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_examples: int = 6000,
    l1: float = 0.3,
    l2: float = 0.002,
) -> QualityModel:
    """Fit a model on ``ratings``, rows of ``doc_id`` and a ``grade`` from 0 to ``grades - 1``.

    At most ``max_examples`` rated documents are sampled by a hash of their id. Null ratings,
    out-of-range grades and ratings of null texts are ignored. Multiple ratings of a document are
    deduplicated to the lowest grade. With no ratings, the model gives every text the top grade.
    ``l1`` and ``l2`` are regularisation strengths relative to the summed log loss.
    """
    if grades < 2:
        raise ValueError("There must be at least two grades.")
    valid_ratings = ratings.where(
        isnotnull("doc_id") & col("grade").between(0, grades - 1)
    )
    lowest_grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    matched_ratings = lowest_grades.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_scope(documents.sparkSession):
        sampled_ratings = materialize(
            matched_ratings.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        rated_docs = (
            documents.select("doc_id", "text")
            .dropna()
            .join(broadcast(sampled_ratings), "doc_id")
        )
        examples = rated_docs.groupBy("doc_id", "grade").agg(
            F.min("text").alias("text")
        )
        vector = tx.map_texts(
            "text", _build_sparse_vectors, "features array<int>, values array<float>"
        )
        vectors = examples.select("doc_id", "grade", vector.alias("vector"))
        sample = (
            vectors.select("doc_id", "grade", "vector.*").toArrow().sort_by("doc_id")
        )
    features = RaggedArray.from_arrow(sample["features"])
    values = RaggedArray.from_arrow(sample["values"])
    return _fit_ordinal_regression(
        features, values.values, sample["grade"].to_numpy(), grades, l1, l2
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`QualityModel.predict` for every input row."""
    predictions = documents.select("doc_id", model.predict("text").alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def ordinal_loss(
    scores: np.ndarray,
    thresholds: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted cumulative-logit loss and its gradients w.r.t. scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_logit = scores - cutpoints[labels]
    upper_logit = scores - cutpoints[labels + 1]
    # Avoid catastrophic cancellation by using the identity
    # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
    gap_factor = -np.expm1(cutpoints[labels] - cutpoints[labels + 1])
    losses = (
        np.logaddexp(0, -lower_logit)
        + np.logaddexp(0, upper_logit)
        - np.log(gap_factor)
    )
    gap_term = 1 / gap_factor - 1
    grad_lower = sample_weight * (_sigmoid(-lower_logit) + gap_term)
    grad_upper = -sample_weight * (_sigmoid(upper_logit) + gap_term)
    grad_cuts = np.bincount(labels, grad_lower, len(cutpoints)) + np.bincount(
        labels + 1, grad_upper, len(cutpoints)
    )
    return float(sample_weight @ losses), -(grad_lower + grad_upper), grad_cuts[1:-1]


def _fit_ordinal_regression(
    features: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
    grades: int,
    l1: float,
    l2: float,
) -> QualityModel:
    # Drop features that occur in only one example, since they could only overfit it.
    is_frequent = np.bincount(features.values, minlength=FEATURE_COUNT) > 1
    mask = is_frequent[features.values]
    values, features = values[mask], features.where(mask)
    col_indices = (np.cumsum(is_frequent) - 1)[features.values]
    n_features = is_frequent.sum()
    mean = np.bincount(col_indices, values, n_features) / max(len(labels), 1)

    # A low-weight pseudo-example per grade, at the mean, keeps thresholds finite for unseen grades.
    all_labels = np.concatenate([labels, np.arange(grades)])
    sample_weight = np.concatenate(
        [np.ones(len(labels)), np.full(grades - 1, 0.01 / grades), [0.1]]
    )

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [params[n_features], *np.logaddexp(0, params[n_features + 1 :]) + 1e-6]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        scores = (
            tx.row_sums(weights[col_indices] * values, features.offsets)
            - mean @ weights
        )
        scores = np.concatenate([scores, np.zeros(grades)])
        loss, grad_scores, grad_thresholds = ordinal_loss(
            scores, compute_thresholds(params), all_labels, sample_weight
        )
        grad_scores = grad_scores[: len(labels)]
        grad_weights = np.bincount(
            col_indices, np.repeat(grad_scores, features.lengths) * values, n_features
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *_sigmoid(params[n_features + 1 :]),
        ]
        gradient = np.concatenate(
            [grad_weights - grad_scores.sum() * mean + l2 * weights, grad_gaps]
        )
        return loss + l2 / 2 * weights @ weights, gradient

    l1_penalty = np.concatenate([np.full(n_features, l1), np.zeros(grades - 1)])
    best_params = minimise(objective, np.zeros(len(l1_penalty)), l1_penalty)
    weights = np.zeros(FEATURE_COUNT, np.float32)
    weights[is_frequent] = best_params[:n_features]
    return QualityModel(
        weights, compute_thresholds(best_params) + mean @ best_params[:n_features]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _normalize_word_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


def _character_class(character: str) -> str:
    category = unicodedata.category(character)[0]
    if category in "LM":
        return "A" if character.isupper() else "a"
    if character.isspace():
        return "\n" if character == "\n" else " "
    return "0" if category == "N" else character


def _extract_feature_groups(
    texts: pa.Array,
) -> tuple[list[tuple[RaggedArray, np.ndarray]], np.ndarray]:
    """Return (indices, values) for the word, shape and repetition features, and a blank-text mask."""
    code_points = tx.to_code_points(tx.pad_with_spaces(texts))
    normalised = tx.translate(code_points.values, _normalize_word_character)
    words = tx.hash_words(
        RaggedArray(normalised, code_points.offsets), normalised != _SPACE
    )
    word_buckets = tx.count_buckets(WORD_BITS, words)[0]
    char_classes = RaggedArray(
        tx.translate(code_points.values, _character_class), code_points.offsets
    )
    is_non_whitespace = (char_classes.values != _SPACE) & (
        char_classes.values != ord("\n")
    )
    word_presence = word_buckets, np.ones(len(word_buckets.values))
    groups = [
        word_presence,
        _shape_frequencies(char_classes),
        _repetition_ratios(words),
    ]
    return groups, ~tx.row_sums(is_non_whitespace, char_classes.offsets)


def _shape_frequencies(char_classes: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    run_start_mask = tx.is_run_start(char_classes.values)
    run_start_mask[char_classes.offsets[:-1]] = True
    runs = char_classes.where(run_start_mask)
    shapes, counts = tx.count_buckets(
        SHAPE_BITS, tx.hash_ngrams(runs, 1), tx.hash_ngrams(runs, 3)
    )
    frequencies = counts / np.repeat(runs.lengths, shapes.lengths)
    return RaggedArray(
        shapes.values + (1 << WORD_BITS), shapes.offsets
    ), _SHARE_SCALE * np.sqrt(frequencies)


def _repetition_ratios(words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Compute the fraction of duplicate word n-grams in each text, for each n-gram width."""
    ratios = []
    for width in REPEAT_WIDTHS:
        ngrams = tx.hash_ngrams(words, width)
        distinct_ngrams = tx.count_buckets(31, ngrams)[0]
        ratios.append(
            (ngrams.lengths - distinct_ngrams.lengths) / np.maximum(ngrams.lengths, 1)
        )
    n_rows = len(words.lengths)
    n_widths = len(REPEAT_WIDTHS)
    features = np.tile(
        np.arange(FEATURE_COUNT - n_widths, FEATURE_COUNT, dtype=np.int32), n_rows
    )
    values = _SHARE_SCALE * np.column_stack(ratios).ravel()
    return RaggedArray(features, n_widths * np.arange(n_rows + 1)), values


def _build_sparse_vectors(texts: pa.Array) -> pa.Array:
    groups, _ = _extract_feature_groups(texts)
    row_order = np.concatenate([group.row_numbers() for group, _ in groups]).argsort(
        kind="stable"
    )
    offsets = sum(group.offsets for group, _ in groups)
    features = np.concatenate([group.values for group, _ in groups])[row_order]
    values = np.concatenate([values for _, values in groups])[row_order].astype(
        np.float32
    )
    return tx.make_struct_array(
        features=RaggedArray(features, offsets).to_arrow(),
        values=RaggedArray(values, offsets).to_arrow(),
    )
