"""Near-duplicate document clustering using BagMinHash LSH banding and exact verification.

Buckets are neither capped in size nor expanded into all candidate pairs:

1. Deduplicate identical texts, then assign each distinct text to one bucket per signature band.
2. Verify each bucket member against the bucket's representative (its smallest id). This merges a group
   of near duplicates of any size in linear time and resolves nearly all buckets.
3. If a bucket still spans several clusters, verify the members outside the largest cluster against all
   members, in tiles of bounded size. Similar texts that share a bucket therefore always share a cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, sha2, unhex

from docferry.llm.arrays import list_array, map_groups, map_texts, sizes_to_offsets
from docferry.llm.bag_minhash import ShingleBags, band_keys
from docferry.llm.columns import document_key, select_texts, unwrap_rows, wrap_rows
from docferry.operators.chains import label_non_root_nodes
from docferry.operators.rows import build_lookup_table
from docferry.runtime import materialize, observe_metrics

# Groups with more than this many blocks outside their largest cluster are pruned before tiling.
_LARGE_GROUP_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is 1 in 67,000 at the threshold
    and 1 in 13 million at 0.85. ``block_shingles`` bounds per-task memory without limiting results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 28
    band_slots: int = 5
    block_shingles: int = 1 << 17


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per distinct ``doc_id``, with ``class_id`` (the smallest id in its cluster) and ``kept``.

    Rows that share an id are treated as one document and get the smallest ``class_id`` of their texts.
    Rows with a null id never match and are reported as a single kept row. Texts with no words match
    only if identical, with null and empty texts treated as equal.
    """
    return _compute_clusters(docs, similarity).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of the document with the smallest id in each cluster, deduplicated by id and text.

    Only rows with duplicate ids go through ``dropDuplicates``. All other rows are just filtered by id.
    """
    flagged_ids = (
        _compute_clusters(docs, similarity)
        .filter("NOT kept OR n_rows > 1")
        .selectExpr("doc_id AS listed_id", "kept")
    )
    flagged_ids, metrics = observe_metrics(flagged_ids, repeated="count_if(kept)")
    flagged_ids = materialize(flagged_ids, "copies")
    rows = wrap_rows(docs)
    join_condition = expr("doc_id <=> listed_id")
    unique_rows = unwrap_rows(rows.join(flagged_ids, join_condition, "left_anti"))
    if not metrics.get["repeated"]:
        return unique_rows
    duplicate_id_rows = rows.join(
        flagged_ids.filter("kept"), join_condition, "left_semi"
    ).select("row", document_key().alias("key"))
    return unique_rows.union(unwrap_rows(duplicate_id_rows.dropDuplicates(["key"])))


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the result of :func:`cluster_near_duplicates`, plus the row count per id as ``n_rows``."""
    texts = select_texts(docs)
    signatures = map_texts(
        texts.withColumn("digest", unhex(sha2("text", 224))),
        partial(_compute_signatures, similarity=similarity),
        "doc_id long, digest binary, size long, buckets array<long>",
    )
    signatures = materialize(signatures, "signatures")
    distinct_docs = (
        signatures.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        )
    )
    distinct_docs = materialize(distinct_docs, "distinct-texts")

    bucket_entries = distinct_docs.selectExpr(
        "doc_id", "size", "explode(buckets) AS bucket"
    )
    n_blocks_expr = f"sum(size) DIV {similarity.block_shingles} + 1"
    bucket_stats = build_lookup_table(
        bucket_entries,
        ["bucket"],
        first="min(doc_id)",
        last="max(doc_id)",
        blocks=n_blocks_expr,
    )
    members = materialize(
        bucket_entries.join(
            bucket_stats.filter("first != last").drop("last"), "bucket"
        ),
        "bucket-members",
    )
    representatives = build_lookup_table(
        members, ["doc_id"], stars="collect_set(struct(first, blocks))"
    )
    candidate_texts = materialize(
        texts.join(representatives, "doc_id").distinct(), "candidate-texts"
    )

    merges = [
        label_non_root_nodes(
            _verify_against_representatives(candidate_texts, similarity)
        )
    ]
    candidates = _find_candidate_groups(
        _assign_clusters(members, merges), candidate_texts.drop("stars"), similarity
    )
    if candidates is not None:
        merges.append(
            label_non_root_nodes(
                _verify_in_tiles(candidates, candidate_texts.drop("stars"), similarity)
            )
        )
    clusters = _assign_clusters(distinct_docs.select("digest", "doc_id"), merges).drop(
        "doc_id"
    )
    return (
        signatures.join(clusters, "digest", "left")
        .groupBy("doc_id")
        .agg(
            expr("if(doc_id IS NULL, NULL, min(class_id)) AS class_id"),
            count("*").alias("n_rows"),
        )
        .selectExpr("*", "doc_id <=> class_id AS kept")
    )


def _compute_signatures(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    bags = ShingleBags.of(batch["text"], similarity.shingle_words)
    sizes = np.bincount(bags.owners, bags.weights, len(batch)).astype(np.int64)
    keys = band_keys(
        bags.signatures(similarity.n_bands * similarity.band_slots), similarity.n_bands
    )
    buckets = list_array(
        keys[sizes > 0].ravel(), sizes_to_offsets((sizes > 0) * similarity.n_bands)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": sizes,
            "buckets": buckets,
        }
    )


def _assign_clusters(df: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Add each document's ``class_id`` by applying the cluster merges in order."""
    df = df.withColumn("class_id", col("doc_id"))
    for merge in merges:
        joined = df.join(
            merge.selectExpr("id AS class_id", "component"), "class_id", "left"
        )
        df = joined.withColumn("class_id", coalesce("component", "class_id")).drop(
            "component"
        )
    return df


def _verify_against_representatives(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) between bucket members and the representatives they match.

    Each member is hashed to one block, and the representative is replicated to every block.
    """
    representatives_expr = "filter(stars, own -> NOT exists(stars, other -> other.first = own.first AND other.blocks > own.blocks))"
    blocks_expr = "if(doc_id = first, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    tiled = texts.selectExpr(
        "doc_id", "text", f"inline({representatives_expr})"
    ).selectExpr(
        "first",
        f"explode({blocks_expr}) AS block",
        "doc_id AS class_id",
        "doc_id = first AS probe",
        "text",
    )
    return map_groups(
        tiled,
        ["first", "block"],
        partial(_link_tile, similarity=similarity),
        "a long, b long",
    )


def _find_candidate_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return the members of buckets that span several clusters, or ``None`` if there are no such buckets.

    Buckets with the same minimum ``class_id`` form one ``group``. Members outside its largest cluster are probes.
    """
    bucket_stats = build_lookup_table(
        members, ["bucket"], group="min(class_id)", last="max(class_id)"
    )
    unresolved_members = members.join(bucket_stats.filter("group != last"), "bucket")
    group_members = unresolved_members.select(
        "group", "doc_id", "class_id", "size"
    ).distinct()
    cluster_sizes = group_members.groupBy("group", "class_id").agg(
        F.sum("size").alias("size")
    )
    is_large_expr = (
        f"sum(size) - max(size) > {_LARGE_GROUP_BLOCKS * similarity.block_shingles}"
    )
    group_stats = build_lookup_table(
        cluster_sizes,
        ["group"],
        largest="max(struct(size, class_id)).class_id",
        crowded=is_large_expr,
    )
    candidates = group_members.join(group_stats, "group").selectExpr(
        "*", "class_id != largest AS probe"
    )
    candidates, metrics = observe_metrics(
        candidates, total="count(*)", crowded="count_if(crowded)"
    )
    candidates = materialize(candidates, "contenders")
    if not metrics.get["total"]:
        return None
    return (
        _prune_candidates(candidates, texts, similarity)
        if metrics.get["crowded"]
        else candidates
    )


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidates in large groups that cannot match another cluster.

    Boilerplate can fill a bucket with unrelated texts. If a text's shingle overlap with all other clusters
    combined is below the threshold, it cannot match any one of them. This check takes linear time.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = ShingleBags.of(batch["text"], similarity.shingle_words)
        id_columns = {
            name: batch[name].take(bags.owners) for name in ("doc_id", "class_id")
        }
        return pa.record_batch(
            id_columns
            | {"shingle": bags.shingles.view(np.int64), "weight": bags.weights}
        )

    large_group_texts = (
        candidates.filter("crowded")
        .select("doc_id", "class_id")
        .distinct()
        .join(texts, "doc_id")
    )
    shingles = map_texts(
        large_group_texts,
        explode_shingles,
        "doc_id long, class_id long, shingle long, weight long",
    )
    shared_shingles = build_lookup_table(
        shingles, ["shingle"], common="min(class_id) != max(class_id)"
    ).filter("common")
    overlaps = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("shared"))
    )
    keep_condition = f"NOT crowded OR shared / size >= {similarity.threshold}D"
    return materialize(
        candidates.join(overlaps, "doc_id", "left").filter(keep_condition), "thinned"
    )


def _verify_in_tiles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between clusters to connect each probe to all similar texts in its group.

    Each group is hash-partitioned into blocks, probe blocks first. A tile pairs a probe block with any block.
    """
    block_size = similarity.block_shingles
    block_counts = build_lookup_table(
        candidates,
        ["group"],
        probe_blocks=f"sum(if(probe, size, 0)) DIV {block_size} + 1",
        other_blocks=f"sum(if(probe, 0, size)) DIV {block_size}",
    )
    block_expr = """if(probe OR other_blocks = 0,
                      pmod(xxhash64(doc_id), probe_blocks),
                      pmod(xxhash64(doc_id), other_blocks) + probe_blocks)"""
    paired_blocks_expr = (
        "sequence(0, probe_blocks + if(block < probe_blocks, other_blocks, 0) - 1)"
    )
    tile_keys = (
        "group",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    tiled = (
        candidates.join(block_counts, "group")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode({paired_blocks_expr}) AS partner")
        .selectExpr(*tile_keys, "doc_id", "class_id", "probe")
    )
    link_tile = partial(_link_tile, similarity=similarity)
    return map_groups(
        tiled.join(texts, "doc_id"),
        ["group", "low", "high"],
        link_tile,
        "a long, b long",
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> dict:
    initial_labels = tile["class_id"].to_numpy()
    labels = initial_labels.copy()
    bags = ShingleBags.of(tile["text"].combine_chunks(), similarity.shingle_words)
    for scores in bags.similarities(np.flatnonzero(tile["probe"].to_numpy())):
        if len(matched_labels := np.unique(labels[scores >= similarity.threshold])) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
        if (labels == labels[0]).all():
            break
    cluster_ids, first_indices = np.unique(initial_labels, return_index=True)
    is_relabelled = labels[first_indices] != cluster_ids
    return {"a": cluster_ids[is_relabelled], "b": labels[first_indices][is_relabelled]}
