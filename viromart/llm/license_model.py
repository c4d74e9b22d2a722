"""Train the license classifier, a multinomial logistic regression on paragraph word n-grams.

The model is trained on notice templates rather than the corpus, so its size is independent of the
input data.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from viromart.llm.license_notices import (
    build_standard_templates,
    build_unknown_paragraphs,
)
from viromart.llm.optimise import minimise
from viromart.llm.texts import RaggedArray, lengths_to_offsets, row_sums

UNKNOWN = "unknown"
WORD_SEPARATOR = "[^a-z0-9]+"
MAX_NGRAM = 3

# English stop words. N-grams that contain only stop words are not used as features.
_STOP_WORDS = set(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights of shape (features, classes), and each family's templates as feature sets.

    A feature is the index of an n-gram in ``vocabulary``. The first class is ``unknown``.
    """

    vocabulary: tuple[str, ...]
    classes: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Mapping[str, list[list[int]]]


@cache
def standard_license_model() -> LicenseModel:
    """Return the cached model for common software and content licenses."""
    return fit_license_model(build_standard_templates(), build_unknown_paragraphs())


def fit_license_model(
    templates: Mapping[str, Sequence[str]],
    unknown_paragraphs: Sequence[str],
    examples_per_family: int = 160,
    l1: float = 0.02,
    l2: float = 0.05,
) -> LicenseModel:
    """Fit a classifier on each family's ``templates``, with ``unknown_paragraphs`` as negatives.

    Training examples are augmented with random word deletions, substitutions and insertions to
    mimic scraped text. A noisier held-out set is then used to calibrate the temperature and the
    bias of the unknown class.
    """
    class_texts = {UNKNOWN: [*unknown_paragraphs, ""], **templates}
    tokenized = [[_words(text) for text in texts] for texts in class_texts.values()]
    vocabulary = sorted(
        {
            ngram
            for texts in tokenized
            for words in texts
            for ngram in _extract_ngrams(words)
        }
    )
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}

    def extract_features(words: list[str]) -> list[int]:
        return sorted(
            ngram_to_index[ngram]
            for ngram in _extract_ngrams(words)
            if ngram in ngram_to_index
        )

    generic_features = {
        feature for words in tokenized[0] for feature in extract_features(words)
    }

    def extract_template_features(words: list[str]) -> list[int]:
        # Avoid false template matches on unigrams or generic phrases such as "licensed under".
        distinctive = [
            feature
            for feature in extract_features(words)
            if feature not in generic_features
        ]
        return [
            feature for feature in distinctive if " " in vocabulary[feature]
        ] or distinctive

    rng = np.random.default_rng(0)
    family_words = _find_family_specific_words(tokenized)
    noise_words = sorted(
        {word for words in tokenized[0] for word in words} - family_words
    )
    # A bare name such as "MIT" is not a license grant, so add these words as negative examples.
    seed_texts = [
        [*tokenized[0], *([word] for word in sorted(family_words))],
        *tokenized[1:],
    ]
    class_sizes = [
        3 * len(seed_texts[0]),
        *(max(examples_per_family, len(texts)) for texts in seed_texts[1:]),
    ]

    def generate_examples(noise_rate: float) -> tuple[RaggedArray, np.ndarray]:
        rows = [
            extract_features(
                _add_word_noise(texts[index % len(texts)], noise_rate, noise_words, rng)
            )
            for texts, class_size in zip(seed_texts, class_sizes)
            for index in range(class_size)
        ]
        values = np.array([feature for row in rows for feature in row], np.int64)
        labels = np.repeat(np.arange(len(class_sizes)), class_sizes)
        # Relabel an example as unknown if the noise removed all of its distinctive features.
        labels[list(map(generic_features.issuperset, rows))] = 0
        return RaggedArray(values, lengths_to_offsets(list(map(len, rows)))), labels

    weights, intercepts = _fit_logistic_regression(
        *generate_examples(noise_rate=0.05), len(vocabulary), l1, l2
    )
    held_out, labels = generate_examples(noise_rate=0.1)
    logit_scale, unknown_bias = _calibrate(
        _compute_logits(held_out, weights) + intercepts, labels
    )
    return LicenseModel(
        vocabulary=tuple(vocabulary),
        classes=tuple(class_texts),
        weights=logit_scale * weights.T,
        intercepts=logit_scale * intercepts
        + unknown_bias * (np.arange(len(class_texts)) == 0),
        templates={
            family: list(filter(None, map(extract_template_features, texts)))
            for family, texts in zip(templates, tokenized[1:])
        },
    )


def _words(text: str) -> list[str]:
    return [word for word in re.split(WORD_SEPARATOR, text.lower()) if word]


def _extract_ngrams(words: list[str]) -> set[str]:
    widths = range(1, MAX_NGRAM + 1)
    ngrams = (
        words[i : i + width] for width in widths for i in range(len(words) - width + 1)
    )
    return {" ".join(ngram) for ngram in ngrams if not _STOP_WORDS.issuperset(ngram)}


def _find_family_specific_words(tokenized: list[list[list[str]]]) -> set[str]:
    """Return words unique to one family. Inserting them as noise would change an example's class."""
    family_vocabs = [
        {word for words in texts for word in words} for texts in tokenized[1:]
    ]
    return {
        word
        for vocab in family_vocabs
        for word in vocab
        if sum(word in other for other in family_vocabs) == 1
    }


def _add_word_noise(
    words: list[str],
    noise_rate: float,
    noise_words: list[str],
    rng: np.random.Generator,
) -> list[str]:
    def sample_noise_words(max_count: int) -> list[str]:
        count = rng.integers(max_count + 1) if noise_words else 0
        return [
            noise_words[index]
            for index in rng.integers(max(len(noise_words), 1), size=count)
        ]

    noise_mask = rng.random(len(words)) < noise_rate
    body = [
        token
        for word, is_noisy in zip(words, noise_mask)
        for token in (sample_noise_words(1) if is_noisy else [word])
    ]
    return [*sample_noise_words(4), *body, *sample_noise_words(4)]


def _compute_logits(features: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            row_sums(class_weights[features.values], features.offsets)
            for class_weights in weights
        ]
    )


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the logits."""
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot = labels[:, None] == np.arange(logits.shape[1])
    return -log_probabilities[one_hot].sum(), np.exp(log_probabilities) - one_hot


def _fit_logistic_regression(
    features: RaggedArray, labels: np.ndarray, num_features: int, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted weights, of shape (classes, features), and the intercepts."""
    num_classes = labels.max() + 1
    row_indices = features.row_numbers()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        intercepts = params[:num_classes]
        weights = params[num_classes:]
        logits = (
            _compute_logits(features, weights.reshape(num_classes, -1)) + intercepts
        )
        loss, errors = _cross_entropy(logits, labels)
        weight_gradient = np.ravel(
            [
                np.bincount(features.values, error[row_indices], num_features)
                for error in errors.T
            ]
        )
        gradient = np.concatenate([errors.sum(axis=0), weight_gradient + l2 * weights])
        return loss + l2 / 2 * weights @ weights, gradient

    l1_penalty = np.concatenate(
        [np.zeros(num_classes), np.full(num_classes * num_features, l1)]
    )
    solution = minimise(
        objective, np.zeros(len(l1_penalty)), l1_penalty, tolerance=1e-2
    )
    return solution[num_classes:].reshape(num_classes, -1), solution[:num_classes]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the logit scale (inverse temperature) and unknown-class bias that minimize log loss."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            params[0] * logits + params[1] * is_unknown, labels
        )
        return loss, np.array([(errors * logits).sum(), errors[:, 0].sum()])

    return minimise(objective, np.array([1.0, 0.0]))
