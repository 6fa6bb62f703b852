"""Parent-pointer traversal to any depth in a logarithmic number of passes (pointer jumping)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from docferry.runtime import materialize, observe_metrics

# Number of joins per pass against the previous pass's result. The joins reuse its shuffle.
# Completed rows stay in that pass's result, and later passes use them only for parent lookups.
_JUMPS_PER_PASS = 3

# Completed rows need no match. They join on their own id to avoid skew on a single join key.
_JUMP_JOIN_CONDITION = "if(done, id, top) = via"


def follow_parent_chains(
    nodes: DataFrame, concat_columns: Sequence[str] = (), passable: str = "true"
) -> DataFrame:
    """Follow each row's ``parent_id`` upward until it no longer references a traversable row.

    Args:
        nodes: Rows with ``id`` and ``parent_id``. Other columns are preserved.
        concat_columns: String or array columns to concatenate along the chain, topmost row first.
        passable: A SQL predicate selecting the rows a chain may traverse; their ids must be unique.

    Returns:
        The input rows with ``top`` (the ``parent_id`` at which the chain ended, possibly null), ``hops``
        (the chain's row count, including its start) and ``endless`` (whether the chain leads into a
        cycle). If it does, ``top``, ``hops`` and the concatenated columns are undefined.
    """
    chains = nodes.selectExpr(
        "*", "parent_id AS top", "1 AS hops", "parent_id IS NULL AS done"
    )
    updates = {
        "top": "via_top",
        "hops": "hops + via_hops",
        **{c: f"concat(via_{c}, {c})" for c in concat_columns},
    }
    jump_exprs = [
        *(column for column in nodes.columns if column not in concat_columns),
        *(
            f"if(done OR via IS NULL, {column}, {value}) AS {column}"
            for column, value in updates.items()
        ),
        "done OR via IS NULL OR via_done AS done",
    ]
    lookup_exprs = [
        "id AS via",
        *(f"{column} AS via_{column}" for column in (*updates, "done")),
    ]
    completed, max_hops = chains.limit(0), 1
    while True:
        parent_lookup = (
            chains.unionByName(completed).filter(passable).selectExpr(*lookup_exprs)
        )
        for _ in range(_JUMPS_PER_PASS):
            chains = chains.join(
                parent_lookup, expr(_JUMP_JOIN_CONDITION), "left"
            ).selectExpr(*jump_exprs)
        max_hops *= _JUMPS_PER_PASS + 1
        chains, metrics = observe_metrics(
            chains, open="count_if(NOT done)", longest="max(if(done, hops, 0))"
        )
        chains = materialize(chains, "chains")
        # Every chain shorter than max_hops is complete. A longer acyclic chain would contain subchains of
        # every shorter length, so once a length is missing, all remaining rows lead into cycles.
        if not metrics.get["open"] or metrics.get["longest"] < max_hops - 1:
            return (
                chains.unionByName(completed)
                .withColumn("endless", ~col("done"))
                .drop("done")
            )
        completed = chains.filter("done").unionByName(completed)
        chains = chains.filter("NOT done")


def ancestors(nodes: DataFrame) -> DataFrame:
    """Return one row per (``id``, ``ancestor_id``) pair, with the ``distance`` between them.

    A chain ends at a null or unknown parent, or just before it would revisit a node. The last
    ``ancestor_id`` of a chain can be the unknown parent itself.
    """
    chains = nodes.filter("parent_id != id").selectExpr(
        "id", "array(parent_id) AS line", "parent_id AS top", "false AS done"
    )
    completed = chains.limit(0)
    while True:
        parent_lookup = chains.union(completed).selectExpr(
            "id AS via", "line AS via_line", "done AS via_done"
        )
        for _ in range(_JUMPS_PER_PASS):
            joined = chains.join(
                parent_lookup, expr(_JUMP_JOIN_CONDITION), "left"
            ).selectExpr(
                "id",
                "if(done OR via IS NULL, line, concat(line, via_line)) AS walked",
                "done OR via IS NULL OR via_done AS done",
            )
            deduplicated = joined.selectExpr(
                "*", "array_remove(array_distinct(walked), id) AS line"
            )
            chains = deduplicated.selectExpr(
                "id",
                "line",
                "element_at(line, -1) AS top",
                "done OR size(line) < size(walked) AS done",
            )
        chains, metrics = observe_metrics(chains, open="count_if(NOT done)")
        chains = materialize(chains, "ancestors")
        completed = chains.filter("done").union(completed)
        chains = chains.filter("NOT done")
        if not metrics.get["open"]:
            pairs = completed.selectExpr(
                "id", "posexplode(line) AS (steps, ancestor_id)"
            )
            return pairs.selectExpr("id", "ancestor_id", "steps + 1 AS distance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node of the undirected edge list (``a``, ``b``) with its component's smallest id."""
    members = label_non_root_nodes(edges)
    return members.unionByName(
        members.selectExpr("component AS id", "component").distinct()
    )


def label_non_root_nodes(edges: DataFrame) -> DataFrame:
    """Label nodes like ``connected_components``, but omit each component's root (its smallest id).

    Each pass attaches every node to its smallest neighbour, if that is smaller, and contracts the resulting
    trees to their roots. The number of nodes that still have edges halves at least every second pass.
    """
    labels_by_pass = []
    while True:
        oriented = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        # Skip deduplication on the first pass: duplicate edges are harmless and only accumulate through contraction.
        oriented, metrics = observe_metrics(
            oriented.distinct() if labels_by_pass else oriented, edges="count(*)"
        )
        edges = materialize(oriented, "edges")
        if not metrics.get["edges"]:
            break
        pointers = edges.groupBy(col("a").alias("id")).agg(
            F.min("b").alias("parent_id")
        )
        labels_by_pass.append(
            follow_parent_chains(materialize(pointers, "hooks")).selectExpr(
                "id", "top AS component"
            )
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", labels_by_pass[-1]), "b", labels_by_pass[-1]
        )
    members = labels_by_pass.pop() if labels_by_pass else edges.toDF("id", "component")
    for labels in reversed(labels_by_pass):
        members = materialize(
            _relabel_nodes(labels, "component", members).unionByName(members), "members"
        )
    return members.select("id", "component")


def _relabel_nodes(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    joined = df.join(
        members.selectExpr(f"id AS {column}", "component AS label"), column, "left"
    )
    return joined.withColumn(column, coalesce("label", column)).drop("label")
