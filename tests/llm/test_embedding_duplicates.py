from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import embedding_duplicates as linking
from docferry.llm import queries
from docferry.llm.embedding_duplicates import (
    GraphSearchConfig,
    _fit_residual_codebooks,
    _nearest_clusters,
    find_embedding_duplicates,
)
from docferry.llm.flat_graph import (
    GraphSearcher,
    build_graph,
    find_medoids,
    robust_prune,
)
from tests.llm.support import compute_connected_components
from tests.support.tables import bag, collect_as_dict


def embeddings(spark, rows):
    ids, vectors = list(zip(*rows)) or ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "1 AS vector", "2 AS node", "3 AS digest", "4 AS n_links"
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_duplicates():
    """Generate random vectors, neighbours on both sides of the threshold, a dense cluster (a third of all) and exact duplicates."""
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(800, 32)))
    neighbours = base[:200] + rng.normal(0, 0.055, (200, 32))
    return np.vstack(
        [
            base,
            neighbours * 7,
            base[300] + rng.normal(0, 0.035, (520, 32)),
            np.repeat(base[:2], 20, axis=0),
        ]
    )


def make_similar_pairs(n_pairs, similarity):
    """Generate random vectors, each paired with a vector at exactly the given cosine similarity."""
    vectors, orthogonal = (
        normalize_vectors(matrix)
        for matrix in np.random.default_rng(0).normal(size=(2, n_pairs, 64))
    )
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return vectors, similarity * vectors + (1 - similarity**2) ** 0.5 * orthogonal


def test_no_false_positives_and_high_recall_when_dense_cluster_is_split(spark):
    vectors = make_vectors_with_duplicates()
    is_similar = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    result = find_embedding_duplicates(
        embeddings(spark, enumerate(vectors)), GraphSearchConfig(cluster_size=100)
    )
    rows = sorted(result.vectors.collect())
    actual = np.array([row.n_links for row in rows])
    expected = is_similar.sum(axis=1)
    recall = np.mean(actual[expected > 0] / expected[expected > 0])
    assert (
        (actual <= expected).all()
        and actual.sum() % 2 == 0
        and actual.sum() >= 0.97 * expected.sum()
    )
    assert recall >= 0.97 and result.recall == pytest.approx(recall, abs=0.01)
    expected_components = compute_connected_components(
        range(len(vectors)), zip(*np.nonzero(np.triu(is_similar)))
    )
    assert all(
        expected_components[row.vec_id] == expected_components[row.component_id]
        for row in rows
    )
    assert (
        np.mean([row.component_id == expected_components[row.vec_id] for row in rows])
        >= 0.99
    )


def test_raises_when_audited_recall_is_too_low(spark):
    with pytest.raises(RuntimeError, match="audited recall"):
        find_embedding_duplicates(
            embeddings(spark, enumerate(make_vectors_with_duplicates())),
            GraphSearchConfig(overlap=1, degree=1, beam=1, attempts=1),
        )


def test_audit_estimates_recall_on_held_out_vectors(spark):
    # With one centroid per sampled vector, sampled vectors share a cluster with their neighbour while many other pairs are split.
    config = GraphSearchConfig(
        cluster_size=20, overlap=1, sample_size=100, audit_size=100, min_recall=0
    )
    result = find_embedding_duplicates(
        embeddings(spark, enumerate(np.vstack(make_similar_pairs(1000, 0.955)))), config
    )
    recall = np.mean([row.n_links for row in result.vectors.collect()])
    assert recall < 0.8 and result.recall == pytest.approx(recall, abs=0.12)


@pytest.mark.parametrize("count", [100_000, 2_000_000, 20_000_000])
def test_held_out_pairs_share_a_cluster_in_large_tables(count):
    n_clusters, overlap = linking._cluster_layout(count, GraphSearchConfig())
    sample = normalize_vectors(
        np.random.default_rng(1).normal(size=(GraphSearchConfig.sample_size, 64))
    ).astype(np.float32)
    codebooks = _fit_residual_codebooks(sample, n_clusters, overlap)
    clusters, neighbour_clusters = (
        _nearest_clusters(matrix, codebooks, overlap)
        for matrix in make_similar_pairs(1000, 0.97)
    )
    assert (clusters[:, :, None] == neighbour_clusters[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.95


def blind_in_first_clusters(tile, search):
    later_cluster_rows = tile.filter(
        np.min(tile["clusters"].to_pylist(), axis=1) != tile["cluster"].to_numpy()
    )
    return (
        linking._search_tile(later_cluster_rows, search)
        if len(later_cluster_rows)
        else []
    )


def test_pair_found_only_in_later_clusters_is_linked_once(spark, monkeypatch):
    monkeypatch.setattr(linking, "_search_tile", blind_in_first_clusters)
    embeddings_df = embeddings(
        spark, enumerate(np.vstack(make_similar_pairs(150, 0.999999)))
    )
    result = find_embedding_duplicates(
        embeddings_df, GraphSearchConfig(cluster_size=100, attempts=1)
    ).vectors
    assert collect_as_dict(result, "vec_id", "n_links", "component_id") == {
        n: (1, n % 150) for n in range(300)
    }


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (2, [1e300, 1e299]),
        (3, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    result = find_embedding_duplicates(
        embeddings(
            spark, [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 0.0])]
        )
    ).vectors
    singletons = {vec_id: (0, vec_id, True) for vec_id in (None, 4, 5, *range(10, 18))}
    assert collect_as_dict(result, "vec_id", "n_links", "component_id", "kept") == {
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
        **singletons,
    }


@pytest.mark.parametrize("rows", [[], [(7, [1.0])]])
def test_query_handles_empty_and_single_row_tables(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert bag(queries.near_duplicate_embeddings(spark, str(tmp_path))) == Counter(
        [(7, 0, 7, True, 1.0)] * len(rows)
    )


def test_robust_prune_drops_occluded_neighbour():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(vectors, np.tile(np.arange(4), (4, 1)), 3, 1.2)[0].tolist() == [
        1,
        3,
        0,
    ]


def test_greedy_search_finds_near_duplicates_while_visiting_few_nodes():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(3000, 24))).astype(np.float32)
    searcher = GraphSearcher(
        vectors,
        build_graph(vectors, 20, 20, 1.2),
        normalize_vectors(vectors[:200] + rng.normal(0, 0.03, (200, 24))),
    )
    assert (
        np.mean(searcher.greedy(find_medoids(vectors), 20)[:, 0] == np.arange(200))
        > 0.95
    )
    assert np.isfinite(searcher.similarity).mean() < 0.15


def test_residual_codebooks_produce_many_clusters_and_colocate_near_duplicates():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(4000, 32)))
    codebooks = _fit_residual_codebooks(vectors[:1000], 900, 3)
    clusters, neighbour_clusters = (
        _nearest_clusters(matrix, codebooks, 3)
        for matrix in (
            vectors,
            normalize_vectors(vectors + rng.normal(0, 0.03, vectors.shape)),
        )
    )
    assert (
        len(np.unique(clusters)) > 700
        and (clusters[:, :, None] == neighbour_clusters[:, None, :])
        .any(axis=(1, 2))
        .mean()
        > 0.95
    )
