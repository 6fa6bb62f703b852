"""Checks for listed items that are unreachable from the root and therefore never copied by the sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from docferry.operators.listings import filter_files_and_folders
from docferry.operators.rows import build_lookup_table
from docferry.operators.walk import build_folder_graph
from docferry.runtime import materialize, observe_metrics
from docferry.settings import ROOT_ID


def find_unreachable_items(listing: DataFrame, root_id: str = ROOT_ID) -> DataFrame:
    """Return items with no path to the root, with the ``cause``: an ancestor ``cycle`` or a ``missing_ancestor``."""
    graph = build_folder_graph(listing, root_id)
    unreachable = materialize(
        graph.chains.join(graph.reached, "id", "left_anti").select(
            "id", "top", "endless"
        ),
        "lost",
    )
    parents = materialize(
        graph.reached.selectExpr("id AS parent_id", "true AS reached").union(
            _find_folders_below_cycles(unreachable).selectExpr(
                "id AS parent_id", "false AS reached"
            )
        ),
        "parents",
    )
    is_root = (col("type") == "folder") & (col("item_id") == root_id)
    return (
        filter_files_and_folders(listing)
        .filter(~is_root)
        .join(parents, "parent_id", "left")
        .groupBy("type", "item_id")
        .agg(
            F.min("parent_id").alias("parent_id"),
            count_if(col("reached") | (col("parent_id") == root_id)).alias("ways_up"),
            expr("if(bool_or(NOT reached), 'cycle', 'missing_ancestor') AS cause"),
        )
        .filter("ways_up = 0")
        .drop("ways_up")
    )


def _find_folders_below_cycles(chains: DataFrame) -> DataFrame:
    """Return the folders whose parent chain leads into a cycle.

    An acyclic chain ends at a folder that is missing or has multiple parents. Repeatedly pruning chains
    whose ``top`` has no remaining chain converges to exactly the chains that lead into a cycle.
    """
    while True:
        chain_counts = build_lookup_table(
            chains.selectExpr("id AS top"), ["top"], ways_on="count(*)"
        )
        flagged = chains.join(chain_counts, "top", "left").withColumn(
            "goes_on", expr("endless OR ways_on IS NOT NULL")
        )
        flagged, metrics = observe_metrics(
            flagged,
            dropped="count_if(NOT goes_on)",
            open="count_if(goes_on AND NOT endless)",
        )
        chains = materialize(
            flagged.filter("goes_on").select("id", "top", "endless"), "cycles"
        )
        if not (metrics.get["dropped"] and metrics.get["open"]):
            return chains.select("id").distinct()
