"""Source drift detection. The manifests keep each item's first-seen state, so the sync misses later changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead

from docferry.functions.times import parse_timestamp
from docferry.operators.listings import filter_files_and_folders
from docferry.operators.manifests import flag_new
from docferry.operators.rows import build_sort_key
from docferry.operators.walk import Tree
from docferry.runtime import materialize


def find_drifted_files(tree: Tree, file_manifest: DataFrame) -> DataFrame:
    """Return manifest rows whose file is now ``missing`` from the tree, or was ``renamed``, ``moved`` or ``edited``.

    Adds these flags as columns, along with the file's ``current_name``, ``current_path``, ``current_size`` and
    ``current_modified_at``.
    """
    current = tree.files().select(
        "item_id", "name", "path", "size", parse_timestamp("modified_at")
    )
    current = current.toDF(
        "document_id",
        "current_name",
        "current_path",
        "current_size",
        "current_modified_at",
    )
    return (
        file_manifest.join(current, "document_id", "left")
        .selectExpr(
            "*",
            "current_name IS NULL AS missing",
            "(current_name != filename) IS TRUE AS renamed",
            "(current_path != folder_path) IS TRUE AS moved",
            "(current_size != size_bytes OR current_modified_at > modified_at) IS TRUE AS edited",
        )
        .filter("missing OR renamed OR moved OR edited")
    )


def find_drifted_folders(
    tree: Tree, folder_manifest: DataFrame, file_manifest: DataFrame
) -> DataFrame:
    """Return staged folders with a stale path. New files in them will reference a folder that was never created."""
    current = tree.folders.selectExpr("item_id AS folder_id", "path")
    file_counts = (
        flag_new(tree.files(), file_manifest, "document_id")
        .groupBy(col("parent_id").alias("folder_id"))
        .agg(count("*").alias("files_inside"), count_if("is_new").alias("new_files"))
    )
    return (
        folder_manifest.join(current, "folder_id", "left")
        .filter("NOT path <=> folder_path")
        .join(file_counts, "folder_id", "left")
        .selectExpr(
            "folder_id",
            "folder_path AS stored_path",
            "path AS current_path",
            "files_inside",
            "new_files",
        )
        .fillna(0)
    )


def build_change_feed(source_items: DataFrame) -> DataFrame:
    """Return the items added, removed, moved, renamed or edited between consecutive listings.

    Each item's state is emitted as ``now`` for its own listing and as ``before`` for the next one, so all
    consecutive listings are compared in a single aggregation.
    """
    # This unpartitioned window only spans one row per listing.
    window = Window.orderBy("listed_at")
    adjacent_times = {
        "previous_at": lag("listed_at").over(window),
        "next_at": lead("listed_at").over(window),
    }
    listings = materialize(
        source_items.select("listed_at").distinct().withColumns(adjacent_times),
        "listings",
    )

    item_state = build_sort_key(["parent_id", "name", "size", "modified_at"])
    item_snapshots = filter_files_and_folders(source_items).withColumn(
        "seen", item_state
    )
    stack_expr = """
        stack(2,
            if(previous_at IS NULL, NULL, listed_at), seen, NULL,
            next_at, NULL, seen
        ) AS (night, now, before)
    """
    change_expr = """
        CASE WHEN before IS NULL THEN 'added'
             WHEN now IS NULL THEN 'removed'
             WHEN now.parent_id != before.parent_id THEN 'moved'
             WHEN now.name != before.name THEN 'renamed'
             ELSE 'edited' END
    """
    return (
        item_snapshots.join(listings, "listed_at")
        .selectExpr("type", "item_id", stack_expr)
        .filter("night IS NOT NULL")
        .groupBy("night", "type", "item_id")
        .agg(F.min("now").alias("now"), F.min("before").alias("before"))
        .filter("NOT now <=> before")
        .selectExpr(
            "night AS listed_at",
            "type",
            "item_id",
            f"{change_expr} AS change",
            "before.parent_id AS old_parent_id",
            "now.parent_id AS new_parent_id",
            "before.name AS old_name",
            "now.name AS new_name",
        )
    )
