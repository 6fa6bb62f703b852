"""Operators for the file and folder manifests and the checkpoint, which track discovered and copied items.

A manifest records an item as it was first seen. Later renames, moves and edits don't change it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from docferry.functions.paths import folder_key, object_key, slash_count
from docferry.functions.times import parse_timestamp
from docferry.operators.numbering import number_rows
from docferry.operators.rows import build_lookup_table

CHECKPOINT_KEY = "last_sync_completed_at"


def filter_pending(manifest: DataFrame) -> DataFrame:
    """Return the files not yet copied, or the folders not yet created."""
    return manifest.filter("NOT processed")


def split_pending_files(file_manifest: DataFrame, n_batches: int) -> list[DataFrame]:
    """Hash-partition pending files into ``n_batches`` batches. Files with the same object key share a batch."""
    files = filter_pending(file_manifest)
    batch_id = pmod(xxhash64(object_key()), lit(n_batches))
    return (
        [files]
        if n_batches == 1
        else [files.filter(batch_id == i) for i in range(n_batches)]
    )


def get_creatable_folders(
    folder_manifest: DataFrame, store_errors: DataFrame
) -> DataFrame:
    """Return the pending folders that have no known store error, with their ``depth``."""
    rejected_keys = build_lookup_table(store_errors, ["object_key"])
    folders = filter_pending(folder_manifest).join(
        rejected_keys, folder_key() == col("object_key"), "left_anti"
    )
    return folders.select(
        "id", "folder_path", slash_count("folder_path").alias("depth")
    )


def file_records(files: DataFrame) -> DataFrame:
    """Map a source tree's files to the file manifest's columns."""
    renamed = files.selectExpr(
        "item_id AS document_id",
        "name AS filename",
        "path AS folder_path",
        "size AS size_bytes",
        "content_type",
        "modified_at",
    )
    return renamed.withColumn("modified_at", parse_timestamp("modified_at"))


def folder_records(folders: DataFrame) -> DataFrame:
    """Map a source tree's folders to the folder manifest's columns."""
    return folders.selectExpr("item_id AS folder_id", "path AS folder_path")


def flag_new(items: DataFrame, manifest: DataFrame, source_key: str) -> DataFrame:
    """Add ``is_new``, which is true if the ``item_id`` is not in the manifest."""
    existing_ids = (
        manifest.selectExpr(f"{source_key} AS item_id")
        .distinct()
        .withColumn("is_new", lit(False))
    )
    return items.join(existing_ids, "item_id", "left").fillna(True, "is_new")


def build_pending_rows(
    records: DataFrame, manifest: DataFrame, source_key: str, run_at: datetime
) -> DataFrame:
    """Build timestamped pending rows, with sequential ids in path order starting after the manifest's maximum id."""
    max_id = manifest.agg(expr("greatest(max(id), 0)")).scalar()
    numbered = number_rows(records, ["folder_path", source_key], "id")
    return numbered.withColumns(
        {"id": col("id") + max_id, "exported_at": lit(run_at), "processed": lit(False)}
    )


def apply_folder_outcomes(folders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the outcome columns to pending folders and mark those that now exist as processed."""
    joined = folders.join(outcomes.drop("folder_id"), "id", "left")
    return joined.withColumn("processed", expr("(outcome != 'failed') IS TRUE"))


def apply_file_outcomes(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update pending files: mark copied ones as processed, set their detected type, and drop ``gone`` ones."""
    joined = files.join(outcomes.select("id", "outcome", "detected_type"), "id", "left")
    updated = joined.filter("NOT outcome <=> 'gone'").withColumns(
        {
            "processed": expr("outcome <=> 'copied'"),
            "content_type": expr("if(outcome = 'copied', detected_type, content_type)"),
        }
    )
    return updated.select(*files.columns)


def set_checkpoint(sync_state: DataFrame, run_at: datetime) -> DataFrame:
    """Upsert the run's start time. It is informational: no job filters by it, so older work is never skipped."""
    checkpoint = sync_state.sparkSession.range(1, numPartitions=1).select(
        lit(CHECKPOINT_KEY).alias("key"),
        lit(run_at.astimezone(timezone.utc).isoformat()).alias("value"),
        lit(run_at).alias("updated_at"),
    )
    return sync_state.filter(col("key") != CHECKPOINT_KEY).unionByName(checkpoint)
