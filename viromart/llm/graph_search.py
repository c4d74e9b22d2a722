"""Approximate nearest neighbour search by inner product, with one graph index per shard.

Vectors are hash-partitioned by ID, so dense regions and heavily duplicated vectors cannot skew a
shard. Each shard's graph is built in its own task and stored as a table. Every query runs a beam
search on every shard, and the resulting candidates are rescored exactly and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists

from viromart.llm.pruned_graph import beam_search, build_graph
from viromart.llm.shards import (
    to_padded_matrices,
    top_k_matches,
    assign_shards,
    search_shards,
    filter_valid_vectors,
)
from viromart.llm.texts import RaggedArray, lengths_to_offsets
from viromart.operators.joins import spread
from viromart.session import materialize_result


def build_graph_index(
    vectors_df: DataFrame,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    shard_rows: int = 10_000,
) -> DataFrame:
    """Build a graph index over ``vec_id`` and ``embedding`` that can be saved and reused.

    Returns one row per distinct vector in each shard, with ``shard``, ``node``, ``vec_ids`` (the IDs
    sharing the vector), ``embedding``, ``neighbours`` and ``is_entry``. Rows with a null ID, a null
    or zero vector, or a null or non-finite component are dropped. IDs are deduplicated and shorter
    vectors are zero-padded.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, first_indices, row_to_node, counts = np.unique(
            *to_padded_matrices(shard),
            axis=0,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        graph, entry_points = build_graph(unique_vectors, degree, beam, alpha)
        ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node.ravel(), kind="stable")]
        nodes = np.arange(len(unique_vectors) + 1, dtype=np.int32)
        return pa.table(
            {
                "shard": shard["shard"].take(first_indices),
                "node": nodes[:-1],
                "vec_ids": RaggedArray(ids, lengths_to_offsets(counts)).to_arrow(),
                "embedding": shard["embedding"].take(first_indices),
                "neighbours": RaggedArray(
                    graph.astype(np.int32).ravel(), degree * nodes
                ).to_arrow(),
                "is_entry": np.isin(nodes[:-1], entry_points),
            }
        )

    def build_index() -> DataFrame:
        sharded_df, _ = assign_shards(
            _filter_nonzero_vectors(vectors_df), "shard", shard_rows
        )
        schema = (
            "shard long, node int, vec_ids array<long>, "
            f"embedding {dict(sharded_df.dtypes)['embedding']}, neighbours array<int>, is_entry boolean"
        )
        return (
            spread(sharded_df, ["shard"])
            .groupBy("shard")
            .applyInArrow(index_shard, schema)
        )

    return materialize_result(vectors_df.sparkSession, build_index)


def search_graph_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    beam: int = 128,
    block_rows: int = 10_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors. Matches with the
    query's own ID are excluded, and ties are broken by the smaller ID. Queries are filtered by the
    same rules as indexed rows. A wider ``beam`` improves recall at the cost of speed.
    """

    def search_shard(
        shard: pa.Table, query_block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shard = shard.sort_by("node")
        vectors, query_vectors = (
            matrix.astype(np.float64)
            for matrix in to_padded_matrices(shard, query_block)
        )
        candidate_nodes = beam_search(
            points=(vectors / np.abs(vectors).max()).astype(np.float32),
            base_cost=np.zeros(len(vectors), np.float32),
            graph=RaggedArray.from_arrow(shard["neighbours"]).values.reshape(
                len(vectors), -1
            ),
            entries=np.flatnonzero(shard["is_entry"].to_numpy()),
            targets=(
                query_vectors / np.abs(query_vectors).max(axis=1, keepdims=True)
            ).astype(np.float32),
            beam=min(max(beam, 2 * k), len(vectors)),
        )
        ids_by_node = [
            ids[: k + 1] for ids in RaggedArray.from_arrow(shard["vec_ids"]).rows()
        ]
        for query_id, query, nodes in zip(
            query_block["vec_id"].to_numpy(), query_vectors, candidate_nodes[:, : 2 * k]
        ):
            id_groups = [ids_by_node[node] for node in nodes]
            ids, row_indices = np.concatenate(id_groups), np.repeat(
                nodes, list(map(len, id_groups))
            )
            yield top_k_matches(
                ids[ids != query_id], vectors[row_indices[ids != query_id]], query, k
            )

    shard_count = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    return search_shards(
        index_df,
        shard_count,
        _filter_nonzero_vectors(queries_df),
        search_shard,
        k,
        "double",
        block_rows,
    )


def _filter_nonzero_vectors(vectors_df: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors_df.where(exists("embedding", lambda x: x != 0)))
