"""k-means clustering that is robust to poor initialization.

A single k-means run often converges to a poor local optimum, and each restart costs many passes
over the data. Instead, one pass reduces all rows to a small weighted coreset. Hundreds of restarts
run on the coreset, and only the best result is refined on the full dataset.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viromart.operators.vectors import (
    iter_numpy_matrices,
    to_numpy_matrix,
    to_arrow_vectors,
    map_vectors,
    sum_over_batches,
)
from viromart.session import get_parallelism

_CORESET_POINTS_PER_CLUSTER = 16
_NUM_RESTARTS = 200
_ITERATIONS_PER_RESTART = 10

# Refinement stops once every centroid moves by less than this in every dimension.
_CONVERGENCE_TOLERANCE = 1e-3

# Points within this squared distance of each other are treated as identical.
_DISTANCE_EPSILON = 1e-13


def k_means(points: DataFrame, dim: int, num_clusters: int, seed: int) -> DataFrame:
    """Cluster the rows, replacing ``vector`` with ``group`` and ``squared_distance``.

    ``group`` is the 1-based cluster id, and ``squared_distance`` is measured to the cluster mean.
    Vectors are sparse maps from indices below ``dim`` to values. No cluster is empty, so there are
    fewer than ``num_clusters`` only if there are fewer distinct vectors.
    """
    passthrough_cols = [column for column in points.columns if column != "vector"]
    coreset = _build_coreset(
        points, dim, num_clusters * _CORESET_POINTS_PER_CLUSTER, seed
    )
    if coreset is None:
        return points.selectExpr(
            *passthrough_cols, "1 AS group", "0d AS squared_distance"
        )
    centres, means = refine_centroids(
        points,
        _select_initial_centroids(coreset[:, 1:], coreset[:, 0], num_clusters, seed),
    )

    def assign_clusters(rows: np.ndarray) -> np.ndarray:
        nearest = _squared_distances(rows, centres).argmin(axis=1)
        return np.column_stack(
            [nearest + 1, ((rows - means[nearest]) ** 2).sum(axis=1)]
        )

    assigned_df = points.withColumn("vector", map_vectors(assign_clusters, dim))
    return assigned_df.selectExpr(
        *passthrough_cols, "int(vector[0]) AS group", "vector[1] AS squared_distance"
    )


def refine_centroids(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence, and return the centroids and their cluster means.

    The centroid of an empty cluster is reseeded at the point farthest from the other centroids.
    Like every other step, this lowers the cost, so the loop terminates.
    """
    dim = centres.shape[1]
    while True:
        shape = (len(centres), 1 + dim)
        totals = sum_over_batches(
            points, partial(_compute_cluster_totals, centres), shape, dim
        )
        if not totals[:, 0].all():
            remaining_centres = np.delete(centres, totals[:, 0].argmin(), axis=0)
            centres = np.vstack(
                [remaining_centres, *_find_farthest_point(points, remaining_centres)]
            )
            continue
        means = totals[:, 1:] / totals[:, :1]
        if np.abs(means - centres).max() < _CONVERGENCE_TOLERANCE:
            return centres, means
        centres = means


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> list[np.ndarray]:
    """Return the point farthest from its nearest centroid, as a single-element list.

    The list is empty if every point coincides with a centroid.
    """
    dim = centres.shape[1]
    min_distance = map_vectors(
        lambda rows: _squared_distances(rows, centres).min(1, keepdims=True), dim
    )
    vector, distance = (
        points.select("vector", min_distance[0].alias("gap"))
        .orderBy(desc("gap"))
        .first()
    )
    return [np.bincount(list(vector), list(vector.values()), dim)] if distance else []


def _build_coreset(
    points: DataFrame, dim: int, size: int, seed: int
) -> np.ndarray | None:
    """Return a coreset of at most ``size`` ``[weight, *vector]`` rows, or None for empty input.

    Each task reduces its own partition, and then a few tasks merge the partial coresets.
    """

    def merge_and_reduce(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        coresets = []
        for weighted_points in matrices:
            coresets = [
                _reduce_coreset(np.vstack([*coresets, weighted_points]), size, seed)
            ]
        yield from (
            pa.record_batch({"vector": to_arrow_vectors(rows)}) for rows in coresets
        )

    def reduce_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            rows
            for batch in batches
            for rows in iter_numpy_matrices(batch["vector"], dim)
        )
        return merge_and_reduce(np.insert(rows, 0, 1.0, axis=1) for rows in matrices)

    def merge_coresets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_reduce(to_numpy_matrix(batch["vector"]) for batch in batches)

    coreset_rows = (
        points.select("vector")
        .mapInArrow(reduce_points, "vector array<double>")
        .repartition(math.isqrt(get_parallelism(points.sparkSession)))
        .mapInArrow(merge_coresets, "vector array<double>")
        .collect()
    )
    return (
        _reduce_coreset(np.array([row.vector for row in coreset_rows]), size, seed)
        if coreset_rows
        else None
    )


def _reduce_coreset(weighted_points: np.ndarray, size: int, seed: int) -> np.ndarray:
    rows = weighted_points[:, 1:]
    weights = weighted_points[:, 0]
    centres = _k_means_plus_plus(rows, weights, size, np.random.default_rng(seed))
    totals = _compute_cluster_totals(centres, rows, weights)
    return np.hstack([totals[:, :1], totals[:, 1:] / totals[:, :1]])


def _squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", rows, rows)
    distances = (
        squared_norms[:, None] - 2 * (rows @ centres.T) + (centres**2).sum(axis=1)
    )
    return np.where(distances > _DISTANCE_EPSILON, distances, 0)


def _compute_cluster_totals(
    centres: np.ndarray, rows: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return, per centroid, the total weight of its assigned rows followed by their weighted sum."""
    nearest = _squared_distances(rows, centres).argmin(axis=1)
    membership = (nearest == np.arange(len(centres))[:, None]) * weights
    return np.column_stack([membership.sum(axis=1), membership @ rows])


def _k_means_plus_plus(
    rows: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``num_clusters`` distinct rows with k-means++, which favours distant points."""
    selected_indices = []
    sampling_weights = weights
    distances = np.inf
    while len(selected_indices) < num_clusters and sampling_weights.any():
        selected_indices.append(
            rng.choice(len(rows), p=sampling_weights / sampling_weights.sum())
        )
        distances = np.minimum(
            distances, _squared_distances(rows, rows[selected_indices[-1:]])[:, 0]
        )
        sampling_weights = weights * distances
    return rows[selected_indices]


def _select_initial_centroids(
    rows: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from many restarts of weighted k-means."""
    rng = np.random.default_rng(seed)

    def run_k_means() -> np.ndarray:
        centres = _k_means_plus_plus(rows, weights, num_clusters, rng)
        for _ in range(_ITERATIONS_PER_RESTART):
            totals = _compute_cluster_totals(centres, rows, weights)
            if totals[:, 0].all():
                centres = totals[:, 1:] / totals[:, :1]
        return centres

    candidates = (run_k_means() for _ in range(_NUM_RESTARTS))
    return min(
        candidates,
        key=lambda centres: weights @ _squared_distances(rows, centres).min(axis=1),
    )
