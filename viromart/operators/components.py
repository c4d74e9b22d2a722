"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each edge points from a ``node`` to a ``parent`` with a lower id. Every iteration redirects edges to
lower ids until each component is a star rooted at its minimum id, which takes a logarithmic number
of iterations even for a long chain. Neighbours are aggregated rather than collected, so the cost of
a high-degree node is linear in its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from viromart.operators.joins import lookup, union_all
from viromart.session import materialize, release

# Maximum number of Arrow batches of edges that a task contracts at a time.
_MAX_BUFFERED_BATCHES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum id that it is connected to.

    ``edges`` has two columns of integer ids. The minimum node of each component has no output row.
    """
    src_col, dst_col = edges.columns
    pending_edges = edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).cast("bigint").alias("node"),
        least(src_col, dst_col).cast("bigint").alias("parent"),
    )
    converged_dfs, stale_dfs = [], []
    while True:
        current_edges = materialize(
            pending_edges.distinct().mapInArrow(
                _contract_local_components, pending_edges.schema
            )
        )
        release(*stale_dfs)
        unconverged_nodes = materialize(_find_unconverged_nodes(current_edges))
        if unconverged_nodes.isEmpty():
            release(unconverged_nodes)
            return union_all([*converged_dfs, current_edges]).selectExpr(
                "node", "parent AS component"
            )
        unconverged_parents = current_edges.join(
            unconverged_nodes, "node", "left_semi"
        ).select("parent")
        active_parents = materialize(
            unconverged_parents.union(unconverged_nodes).distinct()
        )
        converged_dfs.append(
            materialize(current_edges.join(active_parents, "parent", "left_anti"))
        )
        large_star_edges = materialize(
            _large_star(current_edges.join(active_parents, "parent", "left_semi"))
        )
        pending_edges = _small_star(large_star_edges)
        stale_dfs = [current_edges, unconverged_nodes, active_parents, large_star_edges]


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, which cannot occur in a star."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("has_parent").alias("has_parent"), count("*").alias("edges")
    )
    return degrees.where("has_parent AND edges > 1").select("node")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    min_parents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = lookup(edges, min_parents, "parent", "left")
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined_df = lookup(edges, _find_min_parents(edges), "node")
    return joined_df.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract partition-local components into stars, which reduces the number of iterations."""
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            lower, higher = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root[root] != root).any():
                root = root[root]
        has_parent = root != np.arange(len(ids))
        yield pa.record_batch(
            {"node": ids[has_parent], "parent": ids[root[has_parent]]}
        )
