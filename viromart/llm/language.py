"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training
vectors are clustered per language so that different registers and scripts get separate centroids.
A text is assigned the language of the centroid with the highest cosine similarity. The prediction
is rejected if that similarity is far below what is expected for the language and text length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from viromart.llm import texts as tx
from viromart.llm.frames import sample_texts
from viromart.llm.texts import RaggedArray
from viromart.operators.joins import spread

UNDETERMINED = "und"
NGRAM_WIDTHS = (1, 2, 3, 4)
BUCKET_BITS = 16

# The model is broadcast to the executors, so cap its size at 256 MB.
MAX_CENTROIDS = 1024

_TEXTS_PER_CENTROID = 25
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a centroid matrix of shape (buckets, centroids), and per-centroid metadata.

    The expected cosine similarity between a text with ``n`` letters and its language is
    ``1 / sqrt(1 + noise / n)``, capped at ``typical_cosine``. Shorter texts have fewer n-grams, so
    their vectors are noisier.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    typical_cosine: np.ndarray
    noise: np.ndarray

    def predict(self, text: Column | str, min_similarity_ratio: float = 0.4) -> Column:
        """Classify each whole text, returning a struct of ``lang_pred``, ``score`` and ``rejected``.

        ``score`` is the cosine similarity to the nearest centroid. A prediction is rejected if it
        scores below ``min_similarity_ratio`` times the expected similarity, but the nearest language
        is still reported. Ties are broken by language sort order. Null texts and texts without
        letters are labelled ``und``, score 0 and are rejected. A model with no languages also labels
        all other texts ``und``, but does not reject them.
        """
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        typical_cosine = np.append(self.typical_cosine, 0)
        noise = np.append(self.noise, 0)
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.idf, self.centroids)
        )

        def classify_batch(texts: pa.Array) -> pa.Array:
            idf, centroids = broadcast_model.value
            buckets, weights, letter_counts = _compute_tfidf_vectors(texts, idf)
            similarities = np.column_stack(
                [
                    _cosine_similarities(buckets, weights, centroids),
                    np.zeros(len(texts)),
                ]
            )
            nearest = np.where(letter_counts > 0, similarities.argmax(axis=1), -1)
            score = similarities[np.arange(len(texts)), nearest].clip(0, 1)
            expected_cosine = (
                1 + noise[nearest] / np.maximum(letter_counts, 1)
            ) ** -0.5
            below_threshold = score < min_similarity_ratio * np.minimum(
                typical_cosine[nearest], expected_cosine
            )
            return tx.make_struct_array(
                lang_pred=pa.array(labels[nearest], pa.string()),
                score=score,
                rejected=below_threshold | (letter_counts == 0),
            )

        return tx.map_texts(
            text, classify_batch, "lang_pred string, score double, rejected boolean"
        )


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Centroids are fitted in one task per
    language, on a sample of at most ``texts_per_language`` distinct texts.
    """
    training_df = documents.select(
        col("lang").cast("string").alias("label"), "text"
    ).where(isnotnull("label") & col("text").rlike(r"\p{L}"))
    max_languages = MAX_CENTROIDS // centroids_per_language
    label_counts = dict(
        training_df.groupBy("label").count().limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages; give each fewer centroids."
        )
    idf = _compute_idf(training_df, sum(label_counts.values()))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        return _fit_language_centroids(sample, idf, centroids_per_language)

    sample_df = spread(
        sample_texts(training_df, label_counts, texts_per_language), ["label"]
    )
    schema = "label string, centroid binary, typical_cosine double, noise double"
    centroid_rows = sorted(
        sample_df.groupBy("label").applyInArrow(fit_centroids, schema).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    return LanguageModel(
        idf=idf,
        centroids=np.ascontiguousarray(centroids.reshape(-1, len(idf)).T),
        languages=tuple(row.label for row in centroid_rows),
        typical_cosine=np.array([row.typical_cosine for row in centroid_rows]),
        noise=np.array([row.noise for row in centroid_rows]),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.predict` fields, one row per input row."""
    predictions_df = documents.select(
        "doc_id", model.predict("text").alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def _normalize_character(character: str) -> str:
    """Lowercase letters and combining marks, and replace any other character with a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, bucket counts and letter count of each text."""
    code_points = tx.to_code_points(tx.pad_with_spaces(texts))
    normalized = tx.translate(code_points.values, _normalize_character)
    is_letter = tx.translate(normalized, lambda character: chr(character.isalpha()))
    keep_mask = (normalized != _SPACE) | tx.is_run_start(normalized)
    keep_mask[code_points.offsets[:-1]] = True
    cleaned_texts = RaggedArray(normalized, code_points.offsets).where(keep_mask)
    buckets, counts = tx.count_buckets(
        BUCKET_BITS, *(tx.hash_ngrams(cleaned_texts, n) for n in NGRAM_WIDTHS)
    )
    return buckets, counts, tx.row_sums(is_letter, code_points.offsets)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[list, list, np.ndarray]:
    """Return the hash buckets, L2-normalized TF-IDF weights and letter count of each text."""
    buckets, counts, letter_counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets.values]
    weights /= np.repeat(
        np.sqrt(tx.row_sums(weights**2, buckets.offsets)), buckets.lengths
    )
    return (
        list(buckets.rows()),
        list(RaggedArray(weights, buckets.offsets).rows()),
        letter_counts,
    )


def _cosine_similarities(
    buckets: list, weights: list, centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            values @ centroids.take(indices, axis=0)
            for indices, values in zip(buckets, weights)
        ]
    )


def _compute_idf(training_df: DataFrame, num_documents: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for texts in tx.iter_slices(batch["text"]):
                doc_counts += np.bincount(
                    _count_ngrams(texts)[0].values, minlength=len(doc_counts)
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = training_df.select("text").mapInArrow(
        count_doc_frequencies, "bucket long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequency = np.zeros(1 << BUCKET_BITS)
    doc_frequency[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_documents) / (1 + doc_frequency))).astype(np.float32)


def _fit_language_centroids(
    sample: pa.Table, idf: np.ndarray, max_clusters: int
) -> pa.Table:
    """Cluster one language's texts and estimate their expected similarity to the centroids."""
    buckets, weights, letter_counts = [], [], []
    for texts in tx.iter_slices(sample["text"].combine_chunks().sort()):
        for acc, chunk in zip(
            (buckets, weights, letter_counts), _compute_tfidf_vectors(texts, idf)
        ):
            acc.extend(chunk)
    num_clusters = min(max_clusters, max(len(buckets) // _TEXTS_PER_CENTROID, 1))
    cluster_sums, assignments = _spherical_k_means(buckets, weights, num_clusters)
    norms = np.linalg.norm(cluster_sums, axis=0)

    # Leave-one-out: exclude each text from its own centroid so that it scores like unseen data.
    dot_product = _cosine_similarities(buckets, weights, cluster_sums)[
        np.arange(len(assignments)), assignments
    ]
    leave_one_out_norm = np.sqrt(
        np.maximum(norms[assignments] ** 2 - 2 * dot_product + 1, 1)
    )
    cosine = ((dot_product - 1) / leave_one_out_norm).clip(1e-3, 1)
    language_stats = {
        "typical_cosine": float(np.median(cosine)),
        "noise": float(np.median(np.array(letter_counts) * (cosine**-2 - 1))),
    }
    label = sample["label"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"label": label, "centroid": centroid.tobytes()} | language_stats
            for centroid in (cluster_sums / norms).T
        ]
    )


def _spherical_k_means(
    buckets: list, weights: list, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector sums, one column per cluster, and each vector's cluster assignment."""
    assignments = np.random.default_rng(0).permutation(len(buckets)) % num_clusters
    prev_objective = 0.0
    while True:
        assignments = np.unique(assignments, return_inverse=True)[1]
        cluster_sums = np.zeros((1 << BUCKET_BITS, assignments.max() + 1), np.float32)
        for indices, values, cluster_id in zip(buckets, weights, assignments):
            cluster_sums[indices, cluster_id] += values
        norms = np.linalg.norm(cluster_sums, axis=0)
        if norms.sum() <= prev_objective * (1 + 1e-4):
            return cluster_sums, assignments
        assignments = _cosine_similarities(
            buckets, weights, cluster_sums / norms
        ).argmax(axis=1)
        prev_objective = norms.sum()
