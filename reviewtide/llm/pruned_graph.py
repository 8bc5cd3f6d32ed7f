"""Build and search a single shard's nearest-neighbour graph in vectorized batches.

See Subramanya et al., "DiskANN" (NeurIPS 2019). A greedy search generates candidate neighbours
for each point, and pruning drops candidates already covered by a selected neighbour.
"""

import numpy as np

NUM_ENTRY_POINTS = 32
RELAXATION = 1.2
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``degree`` neighbours per distinct vector, padded with -1, and entry points that reach all nodes."""
    rng = np.random.default_rng(0)
    num_nodes = len(vectors)
    points = _invert_vectors(vectors)
    # Add one dimension so that the inner product of a query and a target decreases with their distance.
    targets = np.column_stack([points, -(points**2).sum(axis=1) / 2])
    queries = np.column_stack([points, np.ones(num_nodes, np.float32)])
    entries = rng.permutation(num_nodes)[:NUM_ENTRY_POINTS]
    graph = rng.integers(num_nodes, size=(num_nodes, degree), dtype=np.int32)
    batches = np.array_split(np.arange(num_nodes), -(-num_nodes // _BATCH_SIZE))
    for relaxation in (1.0, RELAXATION):
        for nodes in batches:
            candidates = np.hstack(
                [
                    beam_search(targets, graph, entries, queries[nodes], beam_width),
                    graph[nodes],
                ]
            )
            graph[nodes] = robust_prune(points, nodes, candidates, degree, relaxation)
        candidates = np.hstack([graph, _sample_incoming_neighbours(graph, rng)])
        for nodes in batches:
            graph[nodes] = robust_prune(
                points, nodes, candidates[nodes], degree, relaxation
            )
    largest_norm_nodes = np.argsort(
        -np.linalg.norm(_scale_by_max_abs(vectors), axis=1), kind="stable"
    )[: NUM_ENTRY_POINTS // 4]
    return graph, _ensure_reachability(graph, np.union1d(entries, largest_norm_nodes))


def search_graph(
    vectors: np.ndarray,
    graph: np.ndarray,
    entries: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
):
    """Yield batches of query indices and the best nodes found for them by inner product, padded with -1."""
    targets = _scale_by_max_abs(vectors)
    queries = _scale_by_max_abs(queries, axis=1)
    for rows in np.array_split(
        np.arange(len(queries)), -(-len(queries) // _BATCH_SIZE)
    ):
        yield rows, beam_search(targets, graph, entries, queries[rows], beam_width)


def beam_search(
    targets: np.ndarray,
    graph: np.ndarray,
    entries: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Keep each query's top ``beam_width`` nodes by inner product, expanding them until none remain unexpanded."""
    num_nodes = len(targets)
    num_queries = len(queries)
    results = np.full((num_queries, beam_width), -1, np.int32)
    active = np.arange(num_queries)
    # The extra last column is a sentinel indexed by the -1 padding.
    visited = np.zeros((num_queries, num_nodes + 1), np.uint16)
    visited[:, entries] = visited[:, -1] = 1
    nodes = np.hstack([np.tile(entries.astype(np.int32), (num_queries, 1)), results])
    scores = np.hstack(
        [
            queries @ targets[entries].T,
            np.full((num_queries, beam_width), -np.inf, np.float32),
        ]
    )
    frontier_scores = scores.copy()
    while len(active):
        top_indices = (
            np.argpartition(scores, -beam_width, axis=1)[:, -beam_width:]
            + np.arange(len(active))[:, None] * scores.shape[1]
        )
        has_frontier = frontier_scores.take(top_indices).max(axis=1) > -np.inf
        results[active[~has_frontier]] = nodes.take(top_indices[~has_frontier])
        active = active[has_frontier]
        top_indices = top_indices[has_frontier]
        nodes = nodes.take(top_indices)
        scores = scores.take(top_indices)
        frontier_scores = frontier_scores.take(top_indices)

        row_indices = np.arange(len(active))[:, None]
        to_expand = np.argsort(frontier_scores, axis=1)[:, -_EXPANSIONS_PER_STEP:]
        neighbours = graph[nodes[row_indices, to_expand]].reshape(
            len(active), to_expand.shape[1] * graph.shape[1]
        )
        frontier_scores[row_indices, to_expand] = -np.inf
        flat_indices = active[:, None] * (num_nodes + 1) + neighbours
        rows, columns = np.nonzero(visited.take(flat_indices) == 0)
        # Deduplicate neighbours shared by several expanded nodes, keeping the column written last.
        visited.ravel()[flat_indices[rows, columns]] = columns + 1
        is_last_write = visited.take(flat_indices[rows, columns]) == columns + 1
        rows = rows[is_last_write]
        columns = columns[is_last_write]
        new_nodes = np.full(neighbours.shape, -1, np.int32)
        new_scores = np.full(neighbours.shape, -np.inf, np.float32)
        new_nodes[rows, columns] = discovered = neighbours[rows, columns]
        new_scores[rows, columns] = np.einsum(
            "ij,ij->i", targets.take(discovered, 0), queries.take(active[rows], 0)
        )
        nodes = np.hstack([nodes, new_nodes])
        scores = np.hstack([scores, new_scores])
        frontier_scores = np.hstack([frontier_scores, new_scores])
    return results


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select each node's neighbours from its candidates, nearest first.

    A candidate is dropped if a selected neighbour is ``relaxation`` times closer to it than the node is. A strict pass
    runs before the relaxed one, so that short edges cannot displace the long-range edges that connect clusters.
    """
    candidates = np.sort(candidates, axis=1)
    is_invalid = (np.diff(candidates, axis=1, prepend=-1) == 0) | (
        candidates == nodes[:, None]
    )
    offsets = points[candidates] - points[nodes][:, None]
    sq_dists = np.where(is_invalid, np.inf, np.einsum("ijk,ijk->ij", offsets, offsets))
    row_indices = np.arange(len(nodes))[:, None]
    distance_order = np.argsort(sq_dists, axis=1)
    candidates, offsets, sq_dists = (
        values[row_indices, distance_order]
        for values in (candidates, offsets, sq_dists)
    )
    cross_terms = offsets @ (-2 * offsets.transpose(0, 2, 1))

    is_selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), degree)
    sq_dists_to_selected = np.full(candidates.shape, np.inf, np.float32)
    for factor in sorted({1.0, relaxation**2}):
        for rank in range(candidates.shape[1]):
            rows = np.flatnonzero(
                (factor * sq_dists_to_selected[:, rank] > sq_dists[:, rank])
                & (free_slots > 0)
                & ~is_selected[:, rank]
            )
            is_selected[rows, rank] = True
            free_slots[rows] -= 1
            sq_dists_to_current = (
                cross_terms[rows, rank] + sq_dists[rows] + sq_dists[rows, rank, None]
            )
            sq_dists_to_selected[rows] = np.minimum(
                sq_dists_to_selected[rows], sq_dists_to_current
            )
    selected_columns = np.argsort(~is_selected, axis=1, kind="stable")[:, :degree]
    return np.where(is_selected, candidates, -1)[row_indices, selected_columns]


def _scale_by_max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors so that the largest absolute component is one, and cast to float32."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)


def _invert_vectors(vectors: np.ndarray) -> np.ndarray:
    """Divide each vector by its squared norm, which preserves unit vectors up to scaling and centering.

    Points that are close after this inversion maximize the inner product for similar queries
    (Zhou et al., NeurIPS 2019).
    """
    scaled = _scale_by_max_abs(vectors)
    points = scaled / np.maximum((scaled**2).sum(axis=1, keepdims=True), 1e-20)
    return points - np.median(points, axis=0)


def _sample_incoming_neighbours(
    graph: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly sample each node's incoming neighbours, up to the graph's maximum degree."""
    edges = rng.permutation(np.flatnonzero(graph >= 0))
    edges = edges[np.argsort(graph.take(edges), kind="stable")]
    destinations = graph.take(edges)
    ranks = np.arange(len(edges)) - np.searchsorted(destinations, destinations)
    incoming = np.full_like(graph, -1)
    within_degree = ranks < graph.shape[1]
    incoming[destinations[within_degree], ranks[within_degree]] = (
        edges[within_degree] // graph.shape[1]
    )
    return incoming


def _ensure_reachability(graph: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the entry points, adding one for each part of the graph that is unreachable from them."""
    visited = np.zeros(len(graph) + 1, bool)
    frontier = entries
    entries = list(entries)
    visited[-1] = True
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(graph[frontier][~visited[graph[frontier]]])
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entries.extend(frontier)
    return np.array(entries)
