"""Tests for exact and graph-based vector search against a brute-force reference."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import embeddings
from tests.support import assert_same_rows, read_rows, to_sorted_tuples
from viromart.llm.exact_search import exact_top_k, prune_candidates
from viromart.llm.graph_search import build_graph_index, search_graph_index
from viromart.llm.plain_sql import QUANTIZED_TOP_MATCHES_SQL
from viromart.llm.pruned_graph import NO_NODE, robust_prune
from viromart.llm.queries import approximate_neighbours, quantized_top_matches

EDGE_CASE_VECTORS = [
    (0, [1, 2]),
    (0, [1, 2]),
    (1, [1, 2]),
    (2, [1, 2]),
    (3, [-1]),
    (4, [0, 0]),
    (5, None),
    (6, [9, None]),
    (7, [9, float("nan")]),
    (8, [9, float("inf")]),
    (9, []),
    (None, [9, 9]),
]


def brute_force_top_k(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        rows += [
            (query_id, rank, i, scores[i])
            for rank, i in enumerate(ranked_ids[:k], start=1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected matches that were retrieved with an identical score."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    retrieved, ground_truth = (
        {(query_id, *match) for query_id, _, *match in rows}
        for rows in (actual, expected)
    )
    return len(retrieved & ground_truth) / len(ground_truth)


def generate_vectors(kind: str, count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, dimensions))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (count, 1))
    elif kind == "tight clusters":
        vectors = vectors[rng.integers(30, size=count)] + 0.05 * vectors
    elif kind == "a third are copies":
        vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    "kind", ["uneven lengths", "a third are copies", "small integers"]
)
def test_exact_search_matches_brute_force(spark, kind):
    vectors = generate_vectors(kind, 700, 21)
    element_type = "double"
    if kind == "small integers":
        vectors = vectors.astype(np.int64)
        element_type = "int64"
    vectors_df = embeddings(spark, enumerate(vectors), element_type)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    matches_df = exact_top_k(
        vectors_df, queries_df, k=4, block_dimensions=4, shard_rows=250, block_rows=30
    )
    assert to_sorted_tuples(matches_df) == brute_force_top_k(vectors, 10, 4)


def test_prune_candidates_keeps_only_top_k():
    vectors = generate_vectors("even", 5000, 64)
    candidates = prune_candidates(
        vectors.T, (vectors**2).sum(axis=1), vectors[0], k=5, block_dimensions=16
    )
    assert set(candidates) == set(np.argsort(-vectors @ vectors[0])[:5])


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = embeddings(spark, EDGE_CASE_VECTORS)
    empty_df = embeddings(spark, [])
    matches_df = exact_top_k(
        vectors_df, vectors_df.where("vec_id IN (0, 5, 6, 7, 8)"), k=9
    )
    assert to_sorted_tuples(matches_df) == [
        (0, 1, 1, 5),
        (0, 2, 2, 5),
        (0, 3, 4, 0),
        (0, 4, 9, 0),
        (0, 5, 3, -1),
    ]
    assert (
        exact_top_k(empty_df, vectors_df, k=1).isEmpty()
        and exact_top_k(vectors_df, empty_df, k=1).isEmpty()
    )


def test_quantized_search_matches_reference_sql(spark, medium):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(QUANTIZED_TOP_MATCHES_SQL).to_arrow_table()
    assert_same_rows(quantized_top_matches(spark, medium).toArrow(), expected)


def test_robust_prune_keeps_diverse_edges_and_higher_alpha_adds_long_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 1.5], [30, 0]], np.float32)
    candidates = np.array([[4, 3, 2, 1, 1, 0, NO_NODE]])

    def get_neighbours(alpha):
        return robust_prune(points, np.array([0]), candidates, 4, alpha)[0].tolist()

    assert get_neighbours(1.0) == [1, 3, NO_NODE, NO_NODE]
    assert get_neighbours(1.2) == [1, 3, 4, NO_NODE]


@pytest.mark.parametrize(
    "kind", ["even", "uneven lengths", "tight clusters", "a third are copies"]
)
def test_graph_search_indexes_every_row_and_has_high_recall(spark, kind):
    vectors = generate_vectors(kind, 5000, 48)
    vectors_df = embeddings(spark, enumerate(vectors), "double")
    index_df = build_graph_index(vectors_df, shard_rows=2500)
    assert sorted(
        i for row in index_df.select("vec_ids").collect() for i in row[0]
    ) == [*range(5000)]
    matches_df = search_graph_index(
        index_df, vectors_df.where("vec_id % 50 = 0"), k=20, block_rows=60
    )
    assert (
        compute_recall(to_sorted_tuples(matches_df), brute_force_top_k(vectors, 50, 20))
        >= 0.95
    )


def test_graph_search_handles_edge_case_vectors(spark):
    vectors_df = embeddings(spark, EDGE_CASE_VECTORS)
    empty_df = embeddings(spark, [])
    matches_df = search_graph_index(
        build_graph_index(vectors_df), vectors_df.where("vec_id > 1"), k=9
    )
    assert to_sorted_tuples(matches_df)[:3] == [
        (2, 1, 0, 5),
        (2, 2, 1, 5),
        (2, 3, 3, -1),
    ]
    assert to_sorted_tuples(matches_df)[3:] == [
        (3, 1, 0, -1),
        (3, 2, 1, -1),
        (3, 3, 2, -1),
    ]
    assert search_graph_index(build_graph_index(empty_df), vectors_df, k=1).isEmpty()


def test_recall_on_corpus_embeddings(spark, medium):
    rows = sorted(read_rows(medium, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_top_k(np.array([row["embedding"] for row in rows]), 20, 20)
    assert (
        compute_recall(
            to_sorted_tuples(approximate_neighbours(spark, medium)), expected
        )
        >= 0.95
    )
