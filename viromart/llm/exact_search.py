"""Exact top-k inner product search by branch and bound on a columnar layout (de Vries et al., 2002).

Each shard is stored dimension by dimension. A query accumulates partial scores one block of
dimensions at a time, starting with its largest-magnitude components. By Cauchy-Schwarz, the
remaining dimensions add at most the product of the two residual norms. After each block, candidates
that cannot reach the k-th best score are pruned, so their remaining dimensions are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from viromart.llm.shards import (
    to_padded_matrices,
    top_k_matches,
    assign_shards,
    search_shards,
    filter_valid_vectors,
)

# Slack added to the bounds, relative to a vector's squared norm. Far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-10


def exact_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    block_dimensions: int = 16,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Matches with the query's own ID are excluded, and
    ties are broken by the smaller ID. If both inputs hold integers, scores are 64-bit integers and
    must not overflow; otherwise they are doubles. Rows with a null ID, a null vector, or a null or
    non-finite component are dropped. IDs are deduplicated and shorter vectors are zero-padded.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors_df, queries_df)
    )
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    def search_shard(
        shard: pa.Table, query_block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, (vectors, query_vectors) = shard["vec_id"].to_numpy(), to_padded_matrices(
            shard, query_block
        )
        vectors_by_dim = np.ascontiguousarray(vectors.T, np.float64)
        squared_norms = np.einsum("ij,ij->j", vectors_by_dim, vectors_by_dim)
        for query_id, query in zip(query_block["vec_id"].to_numpy(), query_vectors):
            # Prune for the top k + 1, since one of the best matches may be the query itself.
            candidates = prune_candidates(
                vectors_by_dim,
                squared_norms,
                query.astype(np.float64),
                k + 1,
                block_dimensions,
            )
            candidates = candidates[ids[candidates] != query_id]
            yield top_k_matches(ids[candidates], vectors[candidates], query, k)

    sharded_df, shard_count = assign_shards(
        filter_valid_vectors(vectors_df), "shard", shard_rows
    )
    return search_shards(
        sharded_df,
        shard_count,
        filter_valid_vectors(queries_df),
        search_shard,
        k,
        score_type,
        block_rows,
    )


def prune_candidates(
    vectors_by_dim: np.ndarray,
    squared_norms: np.ndarray,
    query: np.ndarray,
    k: int,
    block_dimensions: int,
) -> np.ndarray:
    """Return the indices of the unpruned candidates, which include the top ``k`` and all ties.

    ``vectors_by_dim`` has one row per dimension, and ``squared_norms`` has one entry per candidate.
    """
    dim_order = np.argsort(-np.abs(query))
    candidates = np.arange(len(squared_norms))
    partial_scores = np.zeros(len(squared_norms))
    residual_sq_norms = squared_norms * (1 + _BOUND_TOLERANCE)
    threshold = -np.inf
    for start in range(0, len(dim_order), block_dimensions):
        if len(candidates) <= k:
            break
        block_dims = dim_order[start : start + block_dimensions]
        remaining_dims = dim_order[start + block_dimensions :]
        is_dense = 4 * len(candidates) > len(squared_norms)
        block = (
            vectors_by_dim[block_dims].take(candidates, axis=1)
            if is_dense
            else vectors_by_dim[np.ix_(block_dims, candidates)]
        )
        partial_scores += query[block_dims] @ block
        residual_sq_norms -= np.einsum("ij,ij->j", block, block)

        # Fully score the best few candidates so far to get a lower bound on the k-th best score.
        top_indices = np.argpartition(partial_scores, -min(4 * k, len(candidates)))[
            -4 * k :
        ]
        full_scores = (
            partial_scores[top_indices]
            + query[remaining_dims]
            @ vectors_by_dim[np.ix_(remaining_dims, candidates[top_indices])]
        )
        threshold = max(threshold, np.sort(full_scores)[-k])

        query_residual_sq_norm = query[remaining_dims] @ query[
            remaining_dims
        ] + _BOUND_TOLERANCE * (query @ query)
        keep_mask = (
            partial_scores
            + np.sqrt(query_residual_sq_norm * np.maximum(residual_sq_norms, 0))
            >= threshold
        )
        candidates = candidates[keep_mask]
        partial_scores = partial_scores[keep_mask]
        residual_sq_norms = residual_sq_norms[keep_mask]
    return candidates
