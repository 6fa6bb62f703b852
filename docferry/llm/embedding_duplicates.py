"""Find near-duplicate embeddings with a robust-pruned flat graph that is built and searched in shards.

1. Deduplicate identical vectors and assign each distinct vector to its few nearest clusters.
2. Build a pruned graph per cluster and merge each vector's adjacency lists.
3. Within each cluster, search for every vector from the medoids, following the merged edges that stay
   in the cluster. The search keeps expanding while it finds vectors in range.
4. Verify matches in double precision and compute connected components across all clusters. Tasks emit
   spanning edges instead of all pairs. Links within a component are then counted exactly, each in the
   first cluster its endpoints share, so a pair is counted once regardless of which clusters found it.
5. Audit recall against brute force on vectors held out from the cluster fit, and retry with a
   wider search if it is too low.

A cluster too large for one task is split into blocks, and every pair of blocks (a tile) is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    expr,
    first,
    flatten,
    sort_array,
    xxhash64,
)

from docferry.llm.arrays import (
    Batches,
    list_array,
    map_batches,
    map_groups,
    sizes_to_offsets,
    matrix_to_list_array,
    label_components,
)
from docferry.llm.flat_graph import (
    GraphSearcher,
    build_graph,
    split_into_chunks,
    dot_products,
    graph_from_edges,
    k_means,
    find_medoids,
    squared_distances,
)
from docferry.operators.chains import connected_components
from docferry.operators.rows import build_lookup_table
from docferry.runtime import materialize, observe_metrics

_IS_VALID_VECTOR = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
_MAX_CENTROIDS = 256
# Deduplicate the sample at this similarity, or near-duplicates would attract many centroids and be split across clusters.
_SAME_CLUSTER_THRESHOLD = 0.9
_CLUSTERS_PER_BLOCK = 3
_CLUSTERS_PER_TASK = 4
# Range search extends this far below the threshold, which also covers single-precision rounding error.
_RANGE_MARGIN = 0.02
# Upper bound on how much summation order can change a double-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for building and searching the index.

    Attributes:
        overlap: Number of clusters each vector is assigned to, per codebook level that the table needs.
        sample_size: Maximum number of vectors used to fit the clusters, sampled by a hash of their ids.
        audit_size: Number of additional vectors compared with all vectors to measure recall. The two samples
            overlap only to the extent that the table is too small for both.
    """

    threshold: float = 0.95
    cluster_size: int = 1024
    overlap: int = 3
    degree: int = 20
    beam: int = 20
    alpha: float = 1.2
    sample_size: int = 8192
    audit_size: int = 2048
    min_recall: float = 0.95
    attempts: int = 3


@dataclass(frozen=True)
class DeduplicationResult:
    """Per-vector results and ``recall``, the mean fraction of true links found per audited vector (1 if none exist)."""

    vectors: DataFrame
    recall: float


def find_embedding_duplicates(
    embeddings: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> DeduplicationResult:
    """Link vectors whose cosine similarity meets the threshold; pairs below it are never linked.

    The result has one row per distinct ``vec_id``: ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest id in the connected component) and ``kept``. Vectors that are null, empty or
    zero, or contain a null or non-finite value, are never linked, nor are vectors of different dimensions.
    For duplicate ids, the greatest valid vector is used. Rows with a null id collapse into one kept row without links.

    Raises:
        RuntimeError: If the audited recall stays below ``min_recall`` in all attempts.
    """
    # Keep single-precision input as is to halve the shuffle size; tasks upcast it.
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    vectors = vectors.groupBy("vec_id").agg(
        expr(
            f"max(if(vec_id IS NOT NULL AND {_IS_VALID_VECTOR}, vector, NULL)) AS vector"
        )
    )
    # Give each invalid vector a unique digest to avoid skewing them all into one task.
    digest = "struct(xxhash64(vector), if(vector IS NULL, vec_id, xxhash64(1, vector))) AS digest"
    vectors = materialize(vectors.selectExpr("*", digest), "vectors")
    nodes = (
        vectors.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    nodes, metrics = observe_metrics(nodes, total="count(*)")
    nodes = materialize(nodes, "distinct-vectors")
    shuffled = nodes.select("node", "vector").orderBy(xxhash64("node"))
    sampled = shuffled.limit(search.audit_size + search.sample_size).toArrow()
    # Audit on held-out vectors: centroids are biased towards the training sample, which would inflate its recall.
    audit_sample = sampled[: search.audit_size]
    train_sample = sampled[max(len(sampled) - search.sample_size, 0) :]

    for _ in range(search.attempts):
        links = materialize(
            _find_links(
                nodes.drop("digest"), metrics.get["total"], train_sample, search
            ),
            "vector-links",
        )
        recall = _estimate_recall(nodes, links, audit_sample, search.threshold)
        if recall >= search.min_recall:
            return DeduplicationResult(_summarise(vectors, nodes, links), recall)
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    raise RuntimeError(
        f"the audited recall is only {recall:.3f}; raise overlap, degree or beam"
    )


def _summarise(vectors: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("node").agg(
        F.sum("partners").alias("partners"), F.min("component").alias("component")
    )
    node_stats = nodes.drop("vector").join(link_counts, "node", "left")
    return (
        vectors.join(node_stats, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _find_links(
    nodes: DataFrame, n_nodes: int, sample: pa.Table, search: GraphSearchConfig
) -> DataFrame:
    """Return the link count (``partners``, including duplicates) and ``component`` of each linked node, per tile."""
    n_clusters, overlap = _cluster_layout(n_nodes, search)
    codebooks = {}
    for _, points in _normalise_vectors(sample["vector"].combine_chunks()):
        fraction = len(points) / len(sample)
        codebooks[points.shape[1]] = _fit_residual_codebooks(
            points.astype(np.float32), n_clusters * fraction, overlap
        )

    def assign_clusters(batches: Batches) -> Batches:
        for batch in batches:
            for rows, points in _normalise_vectors(batch["vector"]):
                levels = codebooks.get(points.shape[1], [])
                nearest = np.vstack(
                    [
                        _nearest_clusters(chunk, levels, overlap)
                        for chunk in split_into_chunks(points)
                    ]
                )
                yield batch.take(rows).append_column(
                    "clusters", matrix_to_list_array(nearest)
                )

    clustered = materialize(
        map_batches(
            nodes, assign_clusters, f"{nodes.schema.toDDL()}, clusters array<long>"
        ),
        "clustered",
    )
    block_count_expr = f"count(*) DIV {_CLUSTERS_PER_BLOCK * search.cluster_size} + 1"
    block_counts = build_lookup_table(
        clustered.selectExpr("explode(clusters) AS cluster"),
        ["cluster"],
        blocks=block_count_expr,
    )
    block_counts = materialize(block_counts, "cluster-sizes")

    def assign_blocks(df: DataFrame) -> DataFrame:
        memberships = df.selectExpr("*", "explode(clusters) AS cluster").join(
            block_counts, "cluster"
        )
        return memberships.selectExpr("*", "pmod(xxhash64(node), blocks) AS block")

    def apply_per_group(df: DataFrame, keys: list[str], func, schema: str) -> DataFrame:
        # Graphs are small but compute-heavy, so the partition count must not be based on data size.
        repartitioned = df.repartition(n_clusters // _CLUSTERS_PER_TASK + 2, *keys)
        return map_groups(repartitioned, keys, partial(func, search=search), schema)

    def apply_per_tile(df: DataFrame, func, schema: str) -> DataFrame:
        tiles = (
            assign_blocks(df)
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
            .selectExpr(
                "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
            )
        )
        return apply_per_group(tiles, ["cluster", "low", "high"], func, schema)

    adjacency = apply_per_group(
        assign_blocks(clustered),
        ["cluster", "block"],
        _build_adjacency_lists,
        "node long, neighbours array<long>",
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    graph = adjacency.groupBy("node").agg(merged_neighbours.alias("neighbours"))
    spanning_edges = apply_per_tile(
        clustered.join(graph, "node"), _search_tile, "a long, b long"
    )
    components = connected_components(spanning_edges).withColumnRenamed("id", "node")
    return apply_per_tile(
        clustered.join(components, "node"),
        _count_links,
        "node long, partners long, component long",
    )


def _cluster_layout(n_nodes: int, search: GraphSearchConfig) -> tuple[int, int]:
    """Return the cluster count and clusters per vector. Overlap grows per codebook level, as each can split a pair."""
    n_levels = 1
    while (
        n_clusters := n_nodes * search.overlap * n_levels // search.cluster_size + 1
    ) > _MAX_CENTROIDS**n_levels:
        n_levels += 1
    return n_clusters, search.overlap * n_levels


def _normalise_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        points = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .reshape(len(rows), dim)
            .astype(np.float64)
        )
        points = points / np.abs(points).max(axis=1, keepdims=True)
        yield rows, points / np.linalg.norm(points, axis=1, keepdims=True)


def _fit_residual_codebooks(
    sample: np.ndarray, n_clusters: float, overlap: int
) -> list[np.ndarray]:
    """Fit one codebook of centroids per level, each on the residuals of the previous levels.

    A cluster is one centroid from each level, so a bounded sample and a few small codebooks yield any number of clusters.
    """
    if n_clusters <= 2 * overlap:
        return []
    first_matches = [
        (chunk @ sample.T >= _SAME_CLUSTER_THRESHOLD).argmax(axis=1)
        for chunk in split_into_chunks(sample)
    ]
    residuals = sample[np.concatenate(first_matches) == np.arange(len(sample))]
    n_levels = math.ceil(math.log(n_clusters, _MAX_CENTROIDS))
    codebooks = []
    for level in range(n_levels):
        codebooks.append(
            k_means(
                residuals,
                math.ceil(n_clusters ** (1 / n_levels)),
                np.random.default_rng(level),
            )
        )
        residuals = (
            residuals
            - codebooks[-1][squared_distances(residuals, codebooks[-1]).argmin(axis=1)]
        )
    return codebooks


def _nearest_clusters(
    points: np.ndarray, codebooks: list[np.ndarray], k: int
) -> np.ndarray:
    """Find up to ``k`` nearest clusters by beam search. The upper bits of a cluster id encode the vector dimension."""
    residuals = points[:, None, :]
    codes = np.zeros((len(points), 1), np.int64)
    rows = np.arange(len(points))[:, None]
    for centroids in codebooks:
        nearest = np.argsort(
            squared_distances(residuals, centroids).reshape(len(points), -1), axis=1
        )[:, :k]
        parents, centroid_ids = np.divmod(nearest, len(centroids))
        residuals = residuals[rows, parents] - centroids[centroid_ids]
        codes = codes[rows, parents] * _MAX_CENTROIDS + centroid_ids
    return points.shape[1] << 40 | codes


def _sort_by_node(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the group sorted by node id, along with its node ids and unit vectors."""
    group = group.sort_by("node")
    [(_, points)] = _normalise_vectors(group["vector"].combine_chunks())
    return group, group["node"].to_numpy(), points


def _build_adjacency_lists(block: pa.Table, search: GraphSearchConfig) -> dict:
    _, nodes, points = _sort_by_node(block)
    graph = build_graph(
        points.astype(np.float32), search.degree, search.beam, search.alpha
    )
    is_edge = graph != np.arange(len(nodes))[:, None]
    return {
        "node": nodes,
        "neighbours": list_array(
            nodes[graph[is_edge]], sizes_to_offsets(is_edge.sum(axis=1))
        ),
    }


def _search_tile(tile: pa.Table, search: GraphSearchConfig) -> dict:
    """Return edges that span the connected components of the tile's verified matches."""
    tile, nodes, points = _sort_by_node(tile)
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    roots = np.arange(len(nodes))
    for query_block, index_block in {(low, high), (high, low)}:
        index_rows = np.flatnonzero(blocks == index_block)
        query_rows = np.flatnonzero(blocks == query_block)
        for queries, matches in _range_search(
            tile.take(index_rows), points[index_rows], points, query_rows, search
        ):
            disconnected = roots[queries] != roots[index_rows[matches]]
            queries = queries[disconnected]
            matches = index_rows[matches[disconnected]]
            verified = (
                dot_products(points, queries, points, matches) >= search.threshold
            )
            roots = label_components(
                len(nodes), roots[queries[verified]], roots[matches[verified]]
            )[roots]
    is_non_root = roots != np.arange(len(nodes))
    return {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}


def _count_links(tile: pa.Table, search: GraphSearchConfig) -> dict:
    """Count each node's links within its component, for pairs whose lowest shared cluster id is this cluster."""
    tile, nodes, points = _sort_by_node(tile)
    blocks, components, copies = (
        tile[name].to_numpy() for name in ("block", "component", "copies")
    )
    paired_blocks = tile["low"][0].as_py() + tile["high"][0].as_py() - blocks
    clusters = (
        tile["clusters"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    # Keep only cluster ids below the current one; replace the rest with a negative sentinel unique to each node.
    prior_clusters = np.where(
        clusters < tile["cluster"][0].as_py(),
        clusters,
        -1 - np.arange(len(nodes))[:, None],
    )

    link_counts = np.zeros(len(nodes), np.int64)
    for rows in split_into_chunks(np.arange(len(nodes))):
        is_candidate = (
            (nodes[rows, None] < nodes)
            & (paired_blocks[rows, None] == blocks)
            & (components[rows, None] == components)
        )
        left, right = np.nonzero(
            is_candidate
            & (points[rows] @ points.T >= search.threshold - _ROUNDING_TOLERANCE)
        )
        is_first_shared = ~(
            prior_clusters[rows[left]][:, :, None] == prior_clusters[right][:, None, :]
        ).any(axis=(1, 2))
        left = rows[left[is_first_shared]]
        right = right[is_first_shared]
        verified = dot_products(points, left, points, right) >= search.threshold
        np.add.at(link_counts, left[verified], copies[right[verified]])
        np.add.at(link_counts, right[verified], copies[left[verified]])
    return {"node": nodes, "partners": link_counts, "component": components}


def _range_search(
    block: pa.Table,
    index_vectors: np.ndarray,
    points: np.ndarray,
    query_rows: np.ndarray,
    search: GraphSearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of in-range pairs as (query indices into ``points``, match indices into ``block``)."""
    if not len(block):
        return
    nodes = block["node"].to_numpy()
    adjacency = block["neighbours"].combine_chunks()
    vectors = index_vectors.astype(np.float32)
    sources = adjacency.value_parent_indices().to_numpy()
    neighbours = adjacency.flatten().to_numpy()
    in_block = np.isin(neighbours, nodes)
    graph = graph_from_edges(
        len(nodes), sources[in_block], np.searchsorted(nodes, neighbours[in_block])
    )
    entry_points = find_medoids(vectors)
    is_same_block = block["low"][0] == block["high"][0]
    for rows in split_into_chunks(np.arange(len(query_rows))):
        searcher = GraphSearcher(
            vectors, graph, points[query_rows[rows]].astype(np.float32)
        )
        searcher.greedy(entry_points, search.beam, rows if is_same_block else None)
        queries, matches = searcher.expand_range(search.threshold - _RANGE_MARGIN)
        yield query_rows[rows[queries]], matches


def _estimate_recall(
    nodes: DataFrame, links: DataFrame, audit_sample: pa.Table, threshold: float
) -> float:
    """Estimate recall on the audit sample by chunked brute-force search. Links are verified, so comparing counts suffices."""
    ids = audit_sample["node"].to_numpy()
    queries_by_dim = {
        points.shape[1]: (rows, points)
        for rows, points in _normalise_vectors(audit_sample["vector"].combine_chunks())
    }

    def count_true_links(batches: Batches) -> Batches:
        expected = np.zeros(len(ids), np.int64)
        for batch in batches:
            for rows, points in _normalise_vectors(batch["vector"]):
                query_rows, queries = queries_by_dim.get(
                    points.shape[1], (rows[:0], points[:0])
                )
                for chunk_rows, chunk_points in zip(
                    split_into_chunks(rows), split_into_chunks(points)
                ):
                    is_match = (queries @ chunk_points.T >= threshold) & (
                        ids[query_rows, None] != batch["node"].to_numpy()[chunk_rows]
                    )
                    expected[query_rows] += (
                        is_match @ batch["copies"].to_numpy()[chunk_rows]
                    )
        yield pa.record_batch(
            {"node": ids[expected > 0], "expected": expected[expected > 0]}
        )

    ground_truth = map_batches(
        nodes.select("node", "copies", "vector"),
        count_true_links,
        "node long, expected long",
    )
    counts_by_node = ground_truth.unionByName(
        links.drop("component"), allowMissingColumns=True
    ).groupBy("node")
    node_recall = counts_by_node.agg(
        expr("coalesce(sum(partners), 0) / sum(expected) AS share")
    )
    return node_recall.selectExpr("coalesce(avg(share), 1D)").first()[0]
