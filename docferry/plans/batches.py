"""Split a backlog into ordered batches for incremental, resumable processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, sort_array

from docferry.operators.manifests import get_creatable_folders, filter_pending
from docferry.operators.numbering import number_rows
from docferry.operators.registry import lacks_folder, wanted_path, with_staging_metadata
from docferry.runtime import run_concurrently, materialize

FILE_BATCH_SIZE = 20
FOLDER_BATCH_SIZE = 100
BACKFILL_BATCH_SIZE = 500


def build_file_batches(
    file_manifest: DataFrame, after_id: int = 0, batch_size: int = FILE_BATCH_SIZE
) -> DataFrame:
    """Batch the pending files after the ``after_id`` cursor in id order. Each batch has a start and end cursor."""
    numbered = number_rows(
        filter_pending(file_manifest)
        .filter(col("id") > after_id)
        .select("id", "size_bytes"),
        ["id"],
    )
    # The last file id of each batch is also the start cursor of the next batch.
    batch_items = numbered.select(_batch_no("row_no", batch_size), "id", "size_bytes")
    last_files = numbered.filter(col("row_no") % batch_size == 0)
    cursors = last_files.select(
        _batch_no("row_no + 1", batch_size), col("id").alias("cursor")
    )
    return (
        batch_items.unionByName(cursors, allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            coalesce(F.max("cursor"), lit(after_id)).alias("after_id"),
            F.max("id").alias("last_id"),
            sort_array(collect_list("id")).alias("ids"),
            expr("sum(coalesce(size_bytes, 0)) AS total_bytes"),
        )
        .filter("last_id IS NOT NULL")
    )


def build_folder_batches(
    folder_manifest: DataFrame,
    store_errors: DataFrame,
    batch_size: int = FOLDER_BATCH_SIZE,
) -> DataFrame:
    """Assign each creatable folder a batch and position. Each batch covers a single depth, shallowest first."""
    numbered = number_rows(
        get_creatable_folders(folder_manifest, store_errors), ["depth", "id"]
    )
    levels = numbered.groupBy("depth").agg(
        F.min("row_no").alias("first_row"), _batch_no("count(*)", batch_size)
    )
    # The unpartitioned window only processes one row per depth.
    batch_offset = F.sum("batch_no").over(Window.orderBy("depth")) - col("batch_no")
    levels = materialize(
        levels.select("depth", "first_row", batch_offset.alias("batches_before")),
        "levels",
    )
    return numbered.join(levels, "depth").selectExpr(
        "id",
        "folder_path",
        "depth",
        f"batches_before + (row_no - first_row) div {batch_size} + 1 AS batch_no",
        f"int((row_no - first_row) % {batch_size} + 1) AS position",
    )


def backfill_batches(
    folder_manifest: DataFrame,
    doc_registry: DataFrame,
    file_manifest: DataFrame,
    batch_size: int = BACKFILL_BATCH_SIZE,
) -> DataFrame:
    """Batch the ids for each backfill job: all staged ``folders``, and unfiled ``documents`` with a target path."""

    def build_job_batches(job: str, df: DataFrame) -> DataFrame:
        grouped = number_rows(df.select("id"), ["id"]).groupBy(
            lit(job).alias("job"), _batch_no("row_no", batch_size)
        )
        batches = grouped.agg(
            sort_array(collect_list("id")).cast("array<string>").alias("ids")
        )
        return batches.selectExpr(
            "*", "element_at(ids, -1) AS last_id", "size(ids) AS row_count"
        )

    unfiled = with_staging_metadata(
        doc_registry.filter(lacks_folder()), file_manifest
    ).filter(wanted_path().isNotNull())
    folder_batches, document_batches = run_concurrently(
        doc_registry.sparkSession,
        lambda: build_job_batches("folders", folder_manifest.filter("id > 0")),
        lambda: build_job_batches("documents", unfiled),
    )
    return folder_batches.union(document_batches)


def _batch_no(row_no_expr: str, batch_size: int) -> Column:
    return expr(f"({row_no_expr} - 1) div {batch_size} + 1 AS batch_no")
