"""A flat proximity graph over unit vectors, pruned and searched as in DiskANN (Subramanya et al., 2019).

A graph is a matrix with one row of neighbours per node, padded with the node's own index.
Queries are processed in batches, and a similarity is computed only when a search visits the node.
"""

from __future__ import annotations

import numpy as np

from docferry.llm.arrays import is_run_start, concat_ranges

_ROW_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 13
_NUM_MEDOIDS = 8


def k_means(
    points: np.ndarray, k: int, rng: np.random.Generator, n_iterations: int = 6
) -> np.ndarray:
    """Compute at most ``k`` centroids using Lloyd's algorithm."""
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(n_iterations):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        membership = (nearest == np.unique(nearest)[:, None]).astype(points.dtype)
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the nodes nearest to a few centroids. With one entry point, a search could get stuck among near-duplicates."""
    return np.unique(
        squared_distances(
            vectors, k_means(vectors, _NUM_MEDOIDS, np.random.default_rng(0))
        ).argmin(axis=0)
    )


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Refine a random graph in two passes. Each searches for every node, prunes the candidates and adds reverse edges."""
    nodes = np.arange(len(vectors))
    entry_points = find_medoids(vectors)
    graph = np.random.default_rng(0).integers(len(vectors), size=(len(vectors), degree))
    for _ in range(2):
        graph = _deduplicate_neighbours(graph, nodes)
        candidates = [
            GraphSearcher(vectors, graph, vectors[rows]).greedy(
                entry_points, beam_width, rows
            )
            for rows in split_into_chunks(nodes)
        ]
        graph = robust_prune(
            vectors, np.hstack([np.vstack(candidates), graph]), degree, alpha
        )
        graph = robust_prune(
            vectors, np.hstack([graph, _reverse_edges(graph)]), degree, alpha
        )
    return graph


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Keep each node's nearest candidate, drop those ``alpha`` times nearer to it than to the node, and repeat."""
    pruned = []
    for nodes in split_into_chunks(np.arange(len(vectors))):
        neighbours = _deduplicate_neighbours(candidates[nodes], nodes)
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - np.einsum("ncd,nd->nc", vectors[neighbours], vectors[nodes])
        order = np.argsort(distances, axis=1)
        neighbours = np.take_along_axis(neighbours, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        points = vectors[neighbours]
        occludes = (
            alpha**2 * (1 - points @ points.transpose(0, 2, 1)) < distances[:, None, :]
        )
        keep_mask = neighbours != nodes[:, None]
        for i in range(neighbours.shape[1]):
            keep_mask[:, i + 1 :] &= ~(occludes[:, i, i + 1 :] & keep_mask[:, i, None])
        top_indices = np.argsort(~keep_mask, axis=1, kind="stable")[:, :degree]
        pruned.append(
            np.take_along_axis(
                np.where(keep_mask, neighbours, nodes[:, None]), top_indices, 1
            )
        )
    return np.vstack(pruned)


def graph_from_edges(
    n_nodes: int,
    sources: np.ndarray,
    targets: np.ndarray,
    max_degree: int | None = None,
) -> np.ndarray:
    """Build a graph from edges sorted by source, optionally keeping only the first ``max_degree`` edges per node."""
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.repeat(
        np.arange(n_nodes)[:, None], max_degree or max(degrees.max(), 1), axis=1
    )
    columns = concat_ranges(0, degrees)
    in_bounds = columns < graph.shape[1]
    graph[sources[in_bounds], columns[in_bounds]] = targets[in_bounds]
    return graph


def split_into_chunks(
    rows: np.ndarray, size: int = _ROW_BATCH_SIZE
) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in chunks to bound memory use."""
    pairs = zip(
        split_into_chunks(left_rows, _PAIR_BATCH_SIZE),
        split_into_chunks(right_rows, _PAIR_BATCH_SIZE),
    )
    products = [
        np.einsum(
            "pd,pd->p", left.take(left_idx, axis=0), right.take(right_idx, axis=0)
        )
        for left_idx, right_idx in pairs
    ]
    return np.concatenate(products or [np.empty(0, left.dtype)])


class GraphSearcher:
    """Searches one graph for a batch of queries. ``similarity`` is ``-inf`` where a query hasn't visited a node."""

    def __init__(self, vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray):
        self._vectors = vectors
        self._graph = graph
        self._queries = queries
        self.similarity = np.full((len(queries), len(vectors)), -np.inf, np.float32)

    def greedy(
        self,
        entry_points: np.ndarray,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Expand each query's best open node until its top ``beam_width`` nodes are all expanded, and return them.

        Queries that are themselves graph nodes start from ``query_nodes`` as well as the entry points.
        """
        active = np.arange(len(self._queries))
        beam = np.full((len(active), beam_width), entry_points[0])
        scores = np.full(beam.shape, -np.inf, np.float32)
        is_open = np.zeros(beam.shape, bool)
        candidates = np.broadcast_to(entry_points, (len(active), len(entry_points)))
        if query_nodes is not None:
            candidates = np.column_stack([candidates, query_nodes])
        while len(active):
            new_scores = self._visit(active, candidates)
            order = np.argsort(
                -np.hstack([scores[active], new_scores]), axis=1, kind="stable"
            )[:, :beam_width]
            flat_indices = order + np.arange(len(active))[:, None] * (
                beam_width + new_scores.shape[1]
            )
            for state, update in (
                (beam, candidates),
                (scores, new_scores),
                (is_open, new_scores > -np.inf),
            ):
                state[active] = np.hstack([state[active], update]).take(flat_indices)
            active = active[is_open[active].any(axis=1)]
            first_open = is_open[active].argmax(axis=1)
            is_open[active, first_open] = False
            candidates = self._graph[beam[active, first_open]]
        return beam

    def expand_range(self, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Expand every node that meets ``min_similarity``, with no beam limit. Return the matching query and node indices."""
        n_nodes = len(self._vectors)
        frontier = split_into_chunks(
            np.flatnonzero(self.similarity >= min_similarity), _PAIR_BATCH_SIZE
        )
        while frontier:
            queries, nodes = np.divmod(frontier.pop(), n_nodes)
            flat_indices = queries[:, None] * n_nodes + self._graph[nodes]
            flat_indices = np.unique(
                flat_indices[self.similarity.take(flat_indices) == -np.inf]
            )
            new_scores = self._visit(
                flat_indices // n_nodes, (flat_indices % n_nodes)[:, None]
            )[:, 0]
            frontier += split_into_chunks(
                flat_indices[new_scores >= min_similarity], _PAIR_BATCH_SIZE
            )
        return np.nonzero(self.similarity >= min_similarity)

    def _visit(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Record and return each query's similarity to the unvisited nodes in its row; visited nodes return ``-inf``."""
        flat_indices = (queries[:, None] * len(self._vectors) + nodes).ravel()
        unvisited = np.flatnonzero(self.similarity.take(flat_indices) == -np.inf)
        scores = np.full(len(flat_indices), -np.inf, np.float32)
        scores[unvisited] = dot_products(
            self._queries,
            queries[unvisited // nodes.shape[1]],
            self._vectors,
            nodes.ravel()[unvisited],
        )
        self.similarity.put(flat_indices[unvisited], scores[unvisited])
        return scores.reshape(nodes.shape)


def _deduplicate_neighbours(neighbours: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    sorted_neighbours = np.sort(neighbours, axis=1)
    is_first = is_run_start(
        sorted_neighbours.ravel(), np.repeat(nodes, neighbours.shape[1])
    ).reshape(neighbours.shape)
    return np.where(is_first, sorted_neighbours, nodes[:, None])


def _reverse_edges(graph: np.ndarray) -> np.ndarray:
    """Reverse the graph's edges. A node over the degree limit keeps the edges whose sources rank it highest."""
    ranks, sources = np.nonzero((graph != np.arange(len(graph))[:, None]).T)
    order = np.argsort(graph[sources, ranks], kind="stable")
    return graph_from_edges(
        len(graph), graph[sources, ranks][order], sources[order], graph.shape[1]
    )
