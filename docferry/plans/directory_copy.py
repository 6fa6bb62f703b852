"""One-off copy of a directory tree, without manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from docferry.locations import Location
from docferry.operators.store_folders import create_folders
from docferry.operators.transfer import transfer_files
from docferry.runtime import materialize, new_scratch_path
from docferry.settings import ROOT_ID
from docferry.sources.destination import Destination
from docferry.sources.directory import DirectorySource
from docferry.sources.stores import open_store


def copy_tree(
    spark: SparkSession, source_root: str, destination_root: str
) -> DataFrame:
    """Copy every directory and regular file from ``source_root`` to ``destination_root``, preserving names.

    Rerunning overwrites existing files and deletes nothing.

    Returns:
        One row per entry with its ``path`` relative to the root and its ``kind``. Copied files have their
        ``stored_bytes``, ``stored_md5`` and detected ``content_type``; entries that could not be
        listed or copied have a ``cause``.
    """
    source = DirectorySource(spark, source_root)
    destination_store = open_store(Location(spark, destination_root).qualified())
    destination = Destination(
        spark, new_scratch_path(spark, "receipts"), store=destination_store
    )

    listing = source.listing(ROOT_ID)
    entries = listing.items.selectExpr(
        "item_id", "type", "size", "substring(item_id, 2) AS path"
    )
    entries = materialize(
        entries.withColumn("id", monotonically_increasing_id()), "entries"
    )
    folders = entries.filter("type = 'folder'").selectExpr(
        "id", "item_id AS folder_id", "path AS folder_path"
    )
    files = entries.filter("type = 'file'").selectExpr(
        "id",
        "item_id AS document_id",
        "'' AS folder_path",
        "path AS filename",
        "size AS size_bytes",
    )

    folder_outcomes = create_folders(folders, destination).selectExpr(
        "substring(folder_id, 2) AS path", "'folder' AS kind", "cause"
    )
    file_outcomes = transfer_files(files, source, destination).selectExpr(
        "object_key AS path",
        "'file' AS kind",
        "stored_bytes",
        "stored_md5",
        "detected_type AS content_type",
        "cause",
    )
    unreadable = listing.issues.selectExpr(
        "substring(item_id, 2) AS path", "'unreadable' AS kind", "cause"
    )
    return file_outcomes.unionByName(
        folder_outcomes.union(unreadable), allowMissingColumns=True
    )
