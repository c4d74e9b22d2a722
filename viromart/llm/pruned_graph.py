"""Build and search the Vamana (DiskANN) graph for a single shard (Subramanya et al., 2019).

Search and pruning are vectorised over batches of nodes. A graph is stored as a matrix with one row
of out-neighbours per node, padded with ``NO_NODE``.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1
BATCH_SIZE = 256

_EXPANSIONS_PER_STEP = 4
_EMPTY_KEY = np.iinfo(np.int64).max


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a graph over distinct, non-zero vectors and entry nodes that reach every node.

    Vectors are first inverted in the unit sphere, so that greedy search on their nearest-neighbour
    graph finds large inner products (Zhou et al., 2019). Unit vectors are unchanged.
    """
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    norms = np.einsum("ij,ij->i", vectors, unit_vectors)
    points = (unit_vectors / np.maximum(norms / norms.max(), 1e-12)[:, None]).astype(
        np.float32
    )
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    nodes = np.arange(len(points))
    entries = np.union1d(
        _farthest_point_sample(unit_vectors.astype(np.float32)),
        np.argsort(-norms)[:degree],
    )

    graph = np.random.default_rng(0).integers(len(points), size=(len(points), degree))
    for pass_alpha in (1.0, alpha):
        candidates = beam_search(points, half_sq_norms, graph, entries, points, beam)
        graph = robust_prune(
            points, nodes, np.hstack([graph, candidates]), degree, pass_alpha
        )
        bidirectional = np.hstack([graph, _reverse_graph(graph)])
        graph = robust_prune(points, nodes, bidirectional, degree, pass_alpha)
    return graph, _ensure_reachability(graph, entries)


def beam_search(
    points: np.ndarray,
    base_cost: np.ndarray,
    graph: np.ndarray,
    entries: np.ndarray,
    targets: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return, per target, the ``beam`` visited nodes with the lowest ``base_cost - point @ target``.

    Each step expands the best unexpanded nodes in the beam, until none remain.
    """
    results = np.empty((len(targets), beam), np.int64)
    for start in range(0, len(targets), BATCH_SIZE):
        batch = targets[start : start + BATCH_SIZE]
        # NO_NODE (-1) indexes the extra last column, so padding always counts as visited.
        visited = np.zeros((len(batch), len(points) + 1), bool)
        visited[:, [*entries, NO_NODE]] = True
        entry_keys = _encode_keys(
            base_cost[entries] - batch @ points[entries].T, entries
        )
        keys = np.sort(
            np.hstack([entry_keys, np.full((len(batch), beam), _EMPTY_KEY)])
        )[:, :beam]
        while len(active := np.flatnonzero((keys & 1 == 0).any(axis=1))):
            active_keys = keys[active]
            rows = np.arange(len(active))
            candidate_keys = [active_keys]
            for _ in range(_EXPANSIONS_PER_STEP):
                best_unexpanded = (active_keys & 1).argmin(axis=1)
                neighbours = graph[_decode_nodes(active_keys[rows, best_unexpanded])]
                active_keys[rows, best_unexpanded] |= 1
                is_visited = visited[active[:, None], neighbours]
                visited[active[:, None], neighbours] = True
                dot_products = (
                    points.take(neighbours, axis=0) @ batch[active, :, None]
                )[:, :, 0]
                neighbour_keys = _encode_keys(
                    base_cost[neighbours] - dot_products, neighbours
                )
                candidate_keys.append(np.where(is_visited, _EMPTY_KEY, neighbour_keys))
            keys[active] = np.sort(np.hstack(candidate_keys))[:, :beam]
        results[start : start + BATCH_SIZE] = np.where(
            keys == _EMPTY_KEY, NO_NODE, _decode_nodes(keys)
        )
    return results


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select at most ``degree`` diverse out-neighbours for each node from its row of candidates.

    Candidates are considered nearest first. A candidate is pruned if a selected neighbour is
    ``alpha`` times closer to it than the node is. If the neighbour is closer by a smaller factor,
    the candidate is only used to fill leftover slots.
    """
    selected = np.full((len(nodes), degree), NO_NODE)
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = nodes[start : start + BATCH_SIZE]
        pool = np.sort(candidates[start : start + BATCH_SIZE])
        rows = np.arange(len(batch))
        deltas = points.take(pool, axis=0) - points[batch, None]
        sq_dist = np.einsum("ijk,ijk->ij", deltas, deltas)
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        is_duplicate = np.diff(pool, prepend=NO_NODE) == 0
        eligible_dist = np.where(
            is_duplicate | (pool == batch[:, None]), np.inf, sq_dist
        )
        preferred_dist = eligible_dist.copy()
        for slot in range(degree):
            best = preferred_dist.argmin(axis=1)
            best = np.where(
                preferred_dist[rows, best] < np.inf, best, eligible_dist.argmin(axis=1)
            )
            has_candidate = eligible_dist[rows, best] < np.inf
            selected[start + rows[has_candidate], slot] = pool[rows, best][
                has_candidate
            ]
            sq_dist_to_best = (
                sq_dist + sq_dist[rows, best, None] - 2 * dot_products[rows, best]
            )
            sq_dist_to_best[rows, best] = 0
            preferred_dist[sq_dist_to_best <= sq_dist] = np.inf
            eligible_dist[alpha**2 * sq_dist_to_best <= sq_dist] = np.inf
    return selected


def _encode_keys(costs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack cost and node into an int64 that sorts by cost. The lowest bit is the expanded flag."""
    bits = costs.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_nodes(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1


def _reverse_graph(graph: np.ndarray) -> np.ndarray:
    """Return each node's in-neighbours up to the degree limit, favouring those that rank it best."""
    ranks, sources = np.nonzero(graph.T != NO_NODE)
    target_order = np.argsort(graph[sources, ranks], kind="stable")
    sources, targets = sources[target_order], graph[sources, ranks][target_order]
    slots = np.arange(len(targets)) - np.searchsorted(targets, targets)
    within_degree = slots < graph.shape[1]
    in_neighbours = np.full_like(graph, NO_NODE)
    in_neighbours[targets[within_degree], slots[within_degree]] = sources[within_degree]
    return in_neighbours


def _farthest_point_sample(unit_vectors: np.ndarray) -> list[int]:
    """Sample a few nodes, each the farthest from those already selected, to cover every cluster."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf, np.float32)
    for _ in range(int(2 * len(unit_vectors) ** 0.5)):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return selected


def _ensure_reachability(graph: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return ``entries`` with an extra entry node for each unreachable part of the graph."""
    visited = np.arange(len(graph) + 1) == len(graph)
    frontier = entries
    while not visited.all():
        if not len(frontier):
            frontier = np.array([visited.argmin()])
            entries = np.append(entries, frontier)
        visited[frontier] = True
        neighbours = np.unique(graph[frontier])
        frontier = neighbours[~visited[neighbours]]
    return entries
