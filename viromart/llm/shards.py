"""Top-k search of a table of query vectors against every shard of a vector table.

Both tables may be large, so neither is broadcast. The queries are hash-partitioned into blocks, and
each task processes one (shard, block) tile, with both sides bounded in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from viromart.llm.texts import RaggedArray
from viromart.operators.joins import spread
from viromart.session import materialize

# Takes a shard and a query block, and yields the ids and scores of each query's top matches in order.
ShardSearch = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = vectors.where(isnotnull("vec_id") & is_finite)
    grouped_by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return grouped_by_id.agg(F.min("embedding").alias("embedding"))


def assign_shards(
    vectors: DataFrame, shard_col: str, rows_per_shard: int
) -> tuple[DataFrame, int]:
    """Hash vectors into shards of about ``rows_per_shard`` rows.

    Returns the vectors with their shard id in ``shard_col``, and the number of shards.
    """
    materialized_df = materialize(vectors)
    shard_count = max(-(-materialized_df.count() // rows_per_shard), 1)
    return (
        materialized_df.withColumn(
            shard_col, pmod(xxhash64("vec_id"), lit(shard_count))
        ),
        shard_count,
    )


def search_shards(
    shards: DataFrame,
    shard_count: int,
    queries: DataFrame,
    search_fn: ShardSearch,
    k: int,
    score_type: str,
    rows_per_block: int,
) -> DataFrame:
    """Return each query's top ``k`` matches across all shards.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    blocks, block_count = assign_shards(queries, "block", rows_per_block)

    def replicate_to_tiles(
        df: DataFrame, replica_col: str, replica_count: int
    ) -> DataFrame:
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(replica_count - 1)))
        )
        tile_id = col("shard").cast("long") * block_count + col("block")
        return spread(
            replicated_df.withColumn("tile", tile_id).drop("shard", "block"), ["tile"]
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = list(search_fn(shard, block)) if len(shard) and len(block) else []
        score_list_type = pa.list_(pa.int64() if score_type == "long" else pa.float64())
        return pa.table(
            {
                "query_id": block["vec_id"][: len(results)],
                "vec_id": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
                "score": pa.array([scores for _, scores in results], score_list_type),
            }
        )

    cogrouped = (
        replicate_to_tiles(shards, "block", block_count)
        .groupBy("tile")
        .cogroup(replicate_to_tiles(blocks, "shard", shard_count).groupBy("tile"))
    )
    schema = f"query_id long, vec_id array<long>, score array<{score_type}>"
    matches_df = cogrouped.applyInArrow(search_tile, schema).select(
        "query_id", inline(arrays_zip("vec_id", "score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k)


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's ``embedding`` to a 64-bit matrix, zero-padded to a common width."""
    columns = [RaggedArray.from_arrow(table["embedding"]) for table in tables]
    width = max(column.lengths.max(initial=1) for column in columns)
    matrices = []
    for column in columns:
        matrix = np.zeros(
            (len(column.lengths), width), np.promote_types(column.values.dtype, "i8")
        )
        matrix[np.arange(width) < column.lengths[:, None]] = column.values
        matrices.append(matrix)
    return matrices


def top_k_matches(
    ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the ``k`` vectors with the highest inner product with ``query``.

    Terms are summed sequentially, so identical vectors get identical scores in any shard.
    """
    scores = np.cumsum(vectors * query, axis=1)[:, -1]
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices]
