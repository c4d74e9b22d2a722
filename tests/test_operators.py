"""Test distributed operators against in-memory reference implementations on skewed data."""

from __future__ import annotations

import random
import statistics
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.support import to_sorted_tuples
from viromart.operators import matrices, pairs, similarity
from viromart.operators.bitsets import count_distinct_per_label
from viromart.operators.clustering import refine_centroids
from viromart.operators.components import connected_components
from viromart.operators.false_discovery import with_q_values
from viromart.operators.matrices import compute_nmf_factors, compute_pca_scores
from viromart.operators.ordering import (
    RangePartitionedWindow,
    count_before,
    exact_median,
    max_before,
    add_global_row_number,
    sum_before,
    top_n_per_group,
)
from viromart.operators.upsert import deduplicate_changes, upsert
from viromart.schema import Field, Table

pytestmark = pytest.mark.usefixtures("many_partitions")

PRICES_TABLE = Table(
    "prices",
    fields=(
        Field("id", "int"),
        Field("name"),
        Field("old", "int"),
        Field("new", "int"),
        Field("unit", default="'g'"),
    ),
    key=("name",),
    updatable=("new",),
)
PRICE_STRATEGY = st.none() | st.integers(0, 9)


@pytest.fixture
def skewed() -> list[tuple[str, int, int | None]]:
    """Return shuffled (group, unique position, value) rows with one hot group key."""
    rng = random.Random(0)
    groups = ["hot"] * 6 + ["a", "b", "z"]
    values = [None, *range(20)]
    rows = [
        (rng.choice(groups), position, rng.choice(values)) for position in range(300)
    ]
    return rng.sample(rows, len(rows))


def matrix_to_cells(spark, matrix: np.ndarray):
    cells = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    return spark.createDataFrame(cells, "row long, column long, value double")


@examples(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(st.sampled_from("abcde"), PRICE_STRATEGY, PRICE_STRATEGY), max_size=20
    )
)
def test_upsert_matches_row_by_row_merge(spark, records):
    existing = {"a": (-1, "a", None, 5, None), "b": (-2, "b", 1, None, "kg")}
    expected = dict(existing)
    for row_id, (name, old, new) in enumerate(records):
        current = expected.get(name, (row_id, name, old, new, "g"))
        expected[name] = (*current[:3], new, current[4])

    source_rows = [(row_id, *record) for row_id, record in enumerate(records)]
    source_df = spark.createDataFrame(
        source_rows, "id int, name string, old int, new int"
    )
    changes_df = deduplicate_changes(
        source_df, PRICES_TABLE.key, ["id"], PRICES_TABLE.updatable
    )
    merged_df = upsert(
        spark.createDataFrame(existing.values(), PRICES_TABLE.ddl),
        changes_df,
        PRICES_TABLE,
    )
    assert to_sorted_tuples(merged_df) == sorted(expected.values())


def test_global_row_numbers_are_contiguous(spark, skewed):
    df = spark.createDataFrame(skewed, "g string, position int, v int")
    numbered_df = add_global_row_number(df, [desc("position")], "n", start=10)
    assert to_sorted_tuples(numbered_df, "n", "position") == [
        (10 + n, 299 - n) for n in range(300)
    ]


def test_running_aggregates_span_range_partitions(spark, skewed):
    df = spark.createDataFrame(skewed, "g string, position int, v int")
    window = RangePartitionedWindow.of(df, ["g"], ["position"])
    assert (
        max(count for _, count in window.sliced.groupBy("_slice").count().collect())
        < 80
    )
    result = window.with_running(
        n=count_before(), total=sum_before("v"), high=max_before("v")
    )
    for group, position, _, n, total, running_max in result.rows.collect():
        preceding = [v for g, p, v in skewed if g == group and p < position]
        non_null = [v for v in preceding if v is not None]
        assert (n, total, running_max) == (
            len(preceding),
            sum(non_null),
            max(non_null, default=None),
        )


def test_exact_median_and_top_n_per_group(spark, skewed):
    df = spark.createDataFrame(skewed, "g string, position int, v int")
    groups = {row[0] for row in skewed}
    values = {
        group: [v for g, _, v in skewed if g == group and v is not None]
        for group in groups
    }
    medians = {group: statistics.median(non_null) for group, non_null in values.items()}
    assert dict(exact_median(df, ["g"], "v", "median").collect()) == medians

    top_values = {
        group: sorted(set(non_null), reverse=True)[:3]
        for group, non_null in values.items()
    }
    expected_ranks = sorted(
        (p, top_values[g].index(v) + 1) for g, p, v in skewed if v in top_values[g]
    )
    assert (
        to_sorted_tuples(
            top_n_per_group(df.dropna(), ["g"], "v", 3, "rank"), "position", "rank"
        )
        == expected_ranks
    )


def test_q_values_match_benjamini_hochberg(spark):
    rng = random.Random(1)
    p_values = [round(rng.random() ** 3, 2) for _ in range(100)]
    p_values_df = spark.createDataFrame(enumerate(p_values), "id int, p_value double")
    for _, p_value, q_value in with_q_values(p_values_df, "id").collect():
        bounds = [
            p * 100 / sum(other <= p for other in p_values)
            for p in p_values
            if p >= p_value
        ]
        assert q_value == pytest.approx(min(bounds))


def test_counts_distinct_entities_per_label(spark):
    rng = random.Random(2)
    item_labels = {(rng.randrange(40), f"l{rng.randrange(150)}") for _ in range(500)}
    entity_items = {
        (entity % 2, entity, rng.randrange(50))
        for entity in range(60)
        for _ in range(4)
    }
    joined = {
        (g, label, entity)
        for g, entity, item in entity_items
        for i, label in item_labels
        if i == item
    }
    expected = {
        (g, label, sum(row[:2] == (g, label) for row in joined))
        for g, label, _ in joined
    }
    counts_df = count_distinct_per_label(
        spark.createDataFrame(entity_items, ["g", "holder", "item"]),
        spark.createDataFrame(item_labels, ["item", "label"]),
        *("g", "holder", "item", "holders"),
    )
    assert to_sorted_tuples(counts_df) == sorted(expected)


def test_salted_block_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ROWS_PER_BLOCK", 4)
    rows = [
        ("two", 7, 2),
        ("two", 3, 2),
        ("one", 1, 1),
        *(("hot", m, 30) for m in range(30)),
    ]
    df = spark.createDataFrame(rows, ["key", "member", "size"])
    join_sides = (
        df.selectExpr(
            "key", f"member AS member_{side}", "size AS rows_a", "size AS rows_b"
        )
        for side in "ab"
    )
    actual_df = pairs.salted_block_join(*join_sides, key=["key"]).where(
        "member_a < member_b"
    )
    expected = [("hot", *pair) for pair in combinations(range(30), 2)] + [("two", 3, 7)]
    assert to_sorted_tuples(actual_df, "key", "member_a", "member_b") == expected


@pytest.mark.parametrize(("threshold", "min_size"), [(0.3, 4), (0.5, 5), (0.8, 10)])
def test_similarity_join_matches_brute_force(spark, monkeypatch, threshold, min_size):
    monkeypatch.setattr(pairs, "ROWS_PER_BLOCK", 4)
    rng = random.Random(3)
    sets = []
    for size in (4, 6, 9, 16, 18, 33, 45, 70, 200):
        base = rng.sample(range(300), size)
        for _ in range(12):
            subset = rng.sample(base, round(size * rng.uniform(0.4, 1)))
            sets.append(
                {-1, *subset, *rng.sample(range(5000), rng.randrange(size // 4 + 1))}
            )
    sets += [sets[50]] * 11

    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) / len(a | b) >= threshold
    ]
    rows = [(member, item) for member, items in enumerate(sets) for item in items]
    items_df = spark.createDataFrame(rows, ["member", "item"])
    assert (
        to_sorted_tuples(
            similarity.jaccard_similarity_join(items_df, threshold, min_size)
        )
        == expected
    )


def test_similarity_join_verifies_hot_set_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_ITEMS_PER_CHUNK", 8)
    # Set 0 has 40 items. Every other set shares 30 and adds 10 unique ones, so Jaccard = 30 / 50.
    rng = random.Random(4)
    rows = [(0, item) for item in range(40)] + [
        (member, item)
        for member in range(1, 120)
        for item in [
            *rng.sample(range(40), 30),
            *range(100 * member, 100 * member + 10),
        ]
    ]
    actual_df = similarity.jaccard_similarity_join(
        spark.createDataFrame(rows, ["member", "item"]), 0.6, 5
    )
    assert to_sorted_tuples(actual_df) == [
        (0, member, 30, 0.6) for member in range(1, 120)
    ]


def test_similarity_join_prunes_low_overlap_candidates(spark, monkeypatch):
    candidate_counts = []
    original_verify = similarity._verify

    def counting_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verify", counting_verify)
    # Every set has four shared and three unique items, so each pair has a Jaccard index of 0.4.
    items_expr = (
        "explode(array(-1, -2, -3, -4, 3 * id, 3 * id + 1, 3 * id + 2)) AS item"
    )
    items_df = spark.range(500).selectExpr("id AS member", items_expr)
    assert similarity.jaccard_similarity_join(items_df, 0.5, 5).isEmpty()
    assert candidate_counts == [0]


def test_connected_components_on_long_chain_and_star(spark):
    chain = random.Random(4).sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *star_edges, (-2, -1), (700, 700)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
    )
    star_component = dict.fromkeys([*range(501, 600), 999], 500)
    assert actual == dict.fromkeys(range(1, 200), 0) | star_component | {-1: -2}


def test_empty_cluster_centroid_moves_to_furthest_point(spark):
    num_features = 20_000
    vectors = [({0: 1.0},), ({0: 3.0},), ({num_features - 1: 9.0},)]
    centroids = np.zeros((2, num_features))
    centroids[1, 5] = 100
    _, means = refine_centroids(
        spark.createDataFrame(vectors, "vector map<long,double>"), centroids
    )
    assert means[:, [0, -1]].tolist() == [[2, 0], [0, 9]] and means.sum() == 11


def test_pca_scores_converge_on_flat_spectrum(spark):
    rng = np.random.default_rng(5)
    matrix = rng.random((70, 90)) * (rng.random((70, 90)) < 0.2)
    actual = np.array(
        [
            scores
            for _, scores in to_sorted_tuples(
                compute_pca_scores(matrix_to_cells(spark, matrix), 2)
            )
        ]
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix - matrix.mean(axis=0))
    expected = left_vectors[:, :2] * singular_values[:2]
    errors = np.linalg.norm(
        actual * np.sign((actual * expected).sum(axis=0)) - expected, axis=0
    )
    assert (errors < 0.01 * singular_values[:2]).all()


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [([[0.6, 0.8]] * 3, [[0, 0]] * 3), ([[1, 0], [0, 1]], [[0.5**0.5, 0]] * 2)],
)
def test_pca_scores_are_zero_for_zero_variance_component(spark, matrix, expected):
    actual = to_sorted_tuples(
        compute_pca_scores(matrix_to_cells(spark, np.array(matrix)), 2)
    )
    assert np.abs([scores for _, scores in actual]) == pytest.approx(
        np.array(expected), abs=1e-9
    )


def test_nmf_reconstructs_low_rank_matrix(spark):
    rng = np.random.default_rng(6)
    mixtures = np.tile(np.eye(3), (10, 1)) + 0.3 * (rng.random((30, 3)) < 0.3)
    matrix = mixtures @ np.kron(np.diag([3.0, 2.0, 1.0]), rng.uniform(0.5, 1, 5))
    row_factors, col_factors = (
        np.array([vector for _, vector in to_sorted_tuples(factor_df)])
        for factor_df in compute_nmf_factors(
            matrix_to_cells(spark, matrix), rank=3, tolerance=1e-4
        )
    )
    assert row_factors.min() >= 0 and col_factors.min() >= 0
    assert np.linalg.norm(row_factors @ col_factors.T - matrix) < 0.05 * np.linalg.norm(
        matrix
    )
    assert col_factors.argmax(axis=1).tolist() == [0] * 5 + [1] * 5 + [2] * 5


def test_blocked_nmf_matches_join_based_nmf_without_per_iteration_joins(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    matrix = rng.random((20, 30)) * (rng.random((20, 30)) < np.linspace(0.1, 1, 30))
    cells_df = matrix_to_cells(spark, matrix)

    def reconstruct_matrix(**options) -> np.ndarray:
        factors = compute_nmf_factors(cells_df, rank=2, tolerance=0.5, **options)
        row_factors, col_factors = (
            np.array([vector for _, vector in to_sorted_tuples(df)]) for df in factors
        )
        return row_factors @ col_factors.T

    monkeypatch.setattr(matrices, "lookup", lookup_spy := Mock(wraps=matrices.lookup))
    blocked_result = reconstruct_matrix()
    assert lookup_spy.call_count == 1
    assert reconstruct_matrix(panel_cells=12) == pytest.approx(blocked_result, abs=1e-9)
    assert lookup_spy.call_count > 2
